"""Jobs over the nested archive export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.operators import index, mining
from chronoset.plans.log_inputs import pattern_sql
from chronoset.schemas import SEQUENCES, check_threshold
from chronoset.session import fresh_dir, scalar
from chronoset.sources import archive
from chronoset.sources.sinks import write_table
from chronoset.sources.tables import read_table


def _archive_n(spark: SparkSession, data_dir: str):
    return scalar(read_table(spark, data_dir, "seq_archive"), F.count_distinct("seq_id"))


def load_sequences_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed nested sequences, one per distinct seq_id, read with the declared schema."""
    return archive.load_sequences_nested(spark, data_dir)


def flatten_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive as the flat instance table, with each element's list position."""
    return archive.flatten_sequences(archive.archive_sequences(spark, data_dir))


def mine_archive_patterns(spark: SparkSession, data_dir: str, min_support: float = 0.6,
                          min_confidence: float | None = None, out_dir: str | None = None) -> DataFrame:
    """Two-level patterns of the archive; every archived sequence counts, empty ones too."""
    check_threshold("min_support", min_support)
    check_threshold("min_confidence", min_confidence, allow_none=True)
    b = archive.archive_baskets(spark, data_dir)
    patterns = mining.mine_patterns(b, _archive_n(spark, data_dir), min_support, min_confidence)
    return write_table(patterns, out_dir or fresh_dir(spark, "archive_patterns"))


def all_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label pair of the archive, met or not, with support and confidence."""
    b = archive.archive_baskets(spark, data_dir)
    pairs = mining.frequent_pairs(b, _archive_n(spark, data_dir), 0.0)
    return pairs.select("event_a", "event_b", F.col("seq_count").cast("bigint"), "support", "confidence")


def _archive_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    flat = archive.flatten_sequences(archive.archive_sequences(spark, data_dir))
    return flat.filter(F.col("event").isNotNull()).select("seq_id", "event", "t_start", "t_end")


def event_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive label: a map from each sequence holding it to its intervals."""
    return index.event_database(_archive_instances(spark, data_dir))


def event_database_blocked(spark: SparkSession, data_dir: str, block_size: int = 100000) -> DataFrame:
    """The archive's event database split into one bounded map per label and id block."""
    return index.event_database(_archive_instances(spark, data_dir), block_size).select(
        "event", "block_id", "occurrences")


def map_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive's event database, in blocks, unpacked to one row per (label, sequence)."""
    return index.map_to_rows(event_database_blocked(spark, data_dir))


def export_event_database_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive's event database as text, one JSON line per label, and read it back."""
    lines = index.event_database_lines(index.event_database(_archive_instances(spark, data_dir)))
    path = out_dir or fresh_dir(spark, "event_database_json")
    lines.select("line").write.mode("overwrite").text(path)
    back = spark.read.text(path).select(F.col("value").alias("line"))
    # Only the label at the start is parsed: the line of a common label can be very long.
    label = F.regexp_extract("line", r'^\[("(?:[^"\\]|\\.)*+")', 1)
    return back.select(F.from_json(F.concat(F.lit("["), label, F.lit("]")), "array<string>")[0].alias("event"), "line")


def write_sequences_json(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the archive's sequences as JSON lines with named fields and read them back."""
    seqs = archive.load_sequences_nested(spark, data_dir).select("seq_id", "instances")
    return write_json_lines(seqs, out_dir or fresh_dir(spark, "sequences_json"))


def write_json_lines(sequences: DataFrame, path: str) -> DataFrame:
    """Write a nested sequence table to a folder of JSON lines (replacing it) and read it
    back with the declared schema; doubles are written in round-trip form."""
    sequences.select("seq_id", "instances").write.mode("overwrite").json(path)
    return sequences.sparkSession.read.schema(SEQUENCES).json(path)


# Expected-result SQL (DuckDB) for the archive jobs.
ARCHIVE_CTE = """
arc AS (SELECT DISTINCT ON (seq_id) seq_id, instances FROM seq_archive),
flat AS (
  SELECT seq_id, i - 1 AS pos, instances[i].event AS event, instances[i].t_start AS t_start,
         instances[i].t_end AS t_end
  FROM arc, range(1, coalesce(len(instances), 0) + 1) t(i)
),
presence AS (SELECT DISTINCT seq_id, event FROM flat WHERE event IS NOT NULL)"""

ARCHIVE_N = "(SELECT count(DISTINCT seq_id) FROM seq_archive)::DOUBLE"

FLATTEN_SEQUENCES_SQL = f"""WITH {ARCHIVE_CTE}
SELECT seq_id, pos::INT AS pos, event, t_start, t_end FROM flat
"""

MAP_TO_ROWS_SQL = f"""WITH {ARCHIVE_CTE}
SELECT event, seq_id, count(*)::INT AS n_intervals FROM flat WHERE event IS NOT NULL GROUP BY 1, 2
"""

ALL_PAIR_SCORES_SQL = f"""WITH {ARCHIVE_CTE},
singles AS (SELECT event, count(*) AS seq_count FROM presence GROUP BY event),
pairs AS (
  SELECT a.event AS event_a, b.event AS event_b, count(*) AS seq_count
  FROM presence a JOIN presence b ON a.seq_id = b.seq_id AND a.event <= b.event GROUP BY 1, 2
)
SELECT a.event AS event_a, b.event AS event_b, coalesce(p.seq_count, 0) AS seq_count,
       coalesce(p.seq_count, 0) / {ARCHIVE_N} AS support,
       coalesce(p.seq_count, 0) / greatest(a.seq_count, b.seq_count)::DOUBLE AS confidence
FROM singles a JOIN singles b ON a.event <= b.event
LEFT JOIN pairs p ON p.event_a = a.event AND p.event_b = b.event
"""

ARCHIVE_PATTERNS_SQL = pattern_sql(ARCHIVE_CTE, ARCHIVE_N, 0.6)


def write_positional_lines(sequences: DataFrame, path: str) -> DataFrame:
    """Write sequences as positional JSON text lines (replacing the folder) and read them
    back through the positional parser."""
    from chronoset.sources import json_lines

    json_lines.positional_lines(sequences).select("body").write.mode("overwrite").text(path)
    back = sequences.sparkSession.read.text(path).select(F.lit(None).cast("bigint").alias("line_id"),
                                                         F.lit(path).alias("file_name"), F.col("value").alias("body"))
    return json_lines.parse_lines(back)

# Expected-result SQL (DuckDB): the typed nested sequences of the archive.
LOAD_SEQUENCES_NESTED_SQL = """
WITH arc AS (SELECT DISTINCT ON (seq_id) seq_id, instances FROM seq_archive)
SELECT seq_id, len(coalesce(instances, []))::INT AS n_instances, coalesce(instances, []) AS instances FROM arc
"""

# Expected-result SQL (DuckDB): the archive's event database as label -> sequence -> intervals.
EVENT_DATABASE_SQL = f"""WITH {ARCHIVE_CTE},
per AS (
  SELECT event, seq_id, list({{'t_start': t_start, 't_end': t_end}}
                             ORDER BY t_start NULLS FIRST, t_end NULLS FIRST) AS intervals
  FROM flat WHERE event IS NOT NULL GROUP BY event, seq_id
)
SELECT event, map_from_entries(list({{'k': seq_id, 'v': intervals}})) AS occurrences FROM per GROUP BY event
"""
