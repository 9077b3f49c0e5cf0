"""Log jobs that reshape, index, profile and check the current instances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.operators import bitmaps, index, profiles, quality, sequences
from chronoset.operators.current import current_instances, distinct_revisions
from chronoset.operators.mining import frequent_events
from chronoset.operators.ranking import dense_positions
from chronoset.plans.log_inputs import (CURRENT_LOG_CTE, EPISODE_N, current_log, episode_baskets, episode_count, episode_ids,
                                        episode_instances)
from chronoset.schemas import check_threshold
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table
from chronoset.sources.tables import read_table

TIMES = ["seq_id", "event", "t_start", "t_end"]


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interval_log")


def sort_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """All current instances in (event, seq_id, t_start, t_end) order, numbered from 1."""
    return sequences.sort_instances(current_log(spark, data_dir, TIMES))


def assemble_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each episode's time-ordered current instances (null labels kept; empty episodes too)."""
    cur = current_log(spark, data_dir, TIMES).filter(F.col("seq_id").isNotNull())
    eps = episode_ids(spark, data_dir)
    cur = cur.join(eps, "seq_id", "left_semi")
    return sequences.assemble_sequences(cur, all_ids=eps)


def collect_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intervals of each label within each sequence id of the current log."""
    cur = current_log(spark, data_dir, TIMES).filter(
        F.col("seq_id").isNotNull() & F.col("event").isNotNull())
    return index.collect_intervals(cur).select("event", "seq_id", "intervals")


def build_event_database_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the log's event database (label -> episode -> intervals) and return it."""
    edb = index.event_database(episode_instances(spark, data_dir, TIMES))
    edb = edb.select("event", F.size("occurrences").cast("bigint").alias("n_sequences"), "occurrences")
    return write_table(edb, out_dir or fresh_dir(spark, "event_database"))


def episode_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each episode's 0-based place ``i`` in ascending seq_id order."""
    return dense_positions(episode_ids(spark, data_dir), "seq_id", out="i")


def event_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence bitmaps of labels over episodes, 32 episodes per word."""
    presence = episode_baskets(spark, data_dir).select("seq_id", F.explode("labels").alias("event"))
    return bitmaps.event_bitmaps(presence, episode_index(spark, data_dir))


def intersect_bitmaps(spark: SparkSession, data_dir: str, min_support: float = 0.6) -> DataFrame:
    """Word-wise AND of the bitmaps of every pair of level-1 labels."""
    check_threshold("min_support", min_support)
    b = episode_baskets(spark, data_dir)
    level1 = frequent_events(b, episode_count(spark, data_dir), min_support)
    presence = b.select("seq_id", F.explode("labels").alias("event")).join(
        level1.select("event"), "event", "left_semi")
    bm = bitmaps.event_bitmaps(presence, episode_index(spark, data_dir))
    return bitmaps.intersect_bitmaps(bm)


def ingest_interval_log(spark: SparkSession, data_dir: str, clean_dir: str | None = None,
                        quarantine_dir: str | None = None) -> DataFrame:
    """Validate each record revision; write good ones to the clean table and bad ones,
    with their status, to the quarantine table (both replaced, so reruns add nothing)."""
    revs = distinct_revisions(_log(spark, data_dir))
    checked = quality.validate_revisions(revs, read_table(spark, data_dir, "episodes"),
                                         read_table(spark, data_dir, "label_catalog"))
    stored = write_table(checked, fresh_dir(spark, "validated_log"))
    write_table(stored.filter(F.col("status") == "ok").drop("status"), clean_dir or fresh_dir(spark, "clean_log"))
    write_table(stored.filter(F.col("status") != "ok"), quarantine_dir or fresh_dir(spark, "log_quarantine"))
    return stored.select("inst_id", "rev", "status")


def upsert_current_instances(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the log into a stored current-state table keyed by inst_id (insert, update,
    delete); merging the same rows again leaves the table unchanged."""
    from chronoset.operators.merge import merge_current_state

    path = table_dir or fresh_dir(spark, "current_instances")
    return merge_current_state(spark, _log(spark, data_dir), path)


def orphan_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current instances pointing to a seq_id that is no episode, counted per seq_id."""
    return quality.orphan_instances(current_log(spark, data_dir, ["seq_id"]),
                                    read_table(spark, data_dir, "episodes"))


def late_arrivals(spark: SparkSession, data_dir: str, max_delay_s: float = 3600.0) -> DataFrame:
    """First revisions that reached the log long after their interval ended."""
    revs = distinct_revisions(_log(spark, data_dir).select("inst_id", "rev", "seq_id", "t_end", "arrived_at"))
    return quality.late_arrivals(revs, read_table(spark, data_dir, "episodes"), max_delay_s)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record revisions delivered more than once."""
    return quality.duplicate_deliveries(_log(spark, data_dir).select("inst_id", "rev"))


def self_overlap_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a label's intervals within one sequence overlap each other."""
    return quality.self_overlaps(current_log(spark, data_dir, TIMES)).select(
        "seq_id", "event", "n_instances", "n_overlaps")


def sequence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per episode: current instances, distinct labels and time range."""
    cur = current_log(spark, data_dir, TIMES).filter(F.col("seq_id").isNotNull())
    eps = episode_ids(spark, data_dir)
    return profiles.sequence_profile(cur.join(eps, "seq_id", "left_semi"), eps)


def event_occurrence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: occurrences, episodes, most per episode and mean duration."""
    return profiles.event_occurrence_stats(episode_instances(spark, data_dir, TIMES))


def fit_generator_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label occurrence ranges over all episodes, to parameterise stand-in data."""
    return profiles.fit_generator_spec(episode_instances(spark, data_dir), episode_count(spark, data_dir))


# Expected-result SQL (DuckDB) for the reshaping, indexing and checking jobs.
SORT_INSTANCES_SQL = f"""WITH {CURRENT_LOG_CTE}
SELECT row_number() OVER (ORDER BY event NULLS FIRST, seq_id NULLS FIRST, t_start NULLS FIRST,
                                   t_end NULLS FIRST) AS pos, event, seq_id, t_start, t_end
FROM cur
"""

EVENT_BITMAPS_SQL = f"""WITH {CURRENT_LOG_CTE},
idx AS (SELECT seq_id, row_number() OVER (ORDER BY seq_id) - 1 AS i FROM episodes)
SELECT p.event, i // 32 AS word_id, sum(1::BIGINT << (i % 32)::INT)::BIGINT AS bits
FROM presence p JOIN idx USING (seq_id) GROUP BY 1, 2
"""

INTERSECT_BITMAPS_SQL = f"""WITH {CURRENT_LOG_CTE},
idx AS (SELECT seq_id, row_number() OVER (ORDER BY seq_id) - 1 AS i FROM episodes),
level1 AS (SELECT event FROM presence GROUP BY event HAVING count(*) / {EPISODE_N} >= 0.6),
bm AS (
  SELECT p.event, i // 32 AS word_id, sum(1::BIGINT << (i % 32)::INT)::BIGINT AS bits
  FROM presence p JOIN idx USING (seq_id) WHERE p.event IN (SELECT event FROM level1) GROUP BY 1, 2
)
SELECT a.event AS event_a, b.event AS event_b, a.word_id, a.bits & b.bits AS bits
FROM bm a JOIN bm b ON a.word_id = b.word_id AND a.event <= b.event
WHERE a.bits & b.bits <> 0
"""

INGEST_INTERVAL_LOG_SQL = """
WITH revs AS (SELECT DISTINCT inst_id, rev, seq_id, event, t_start, t_end FROM interval_log)
SELECT r.inst_id, r.rev, CASE
  WHEN r.seq_id IS NULL THEN 'null_seq'
  WHEN e.seq_id IS NULL THEN 'unknown_seq'
  WHEN r.event IS NULL THEN 'null_event'
  WHEN r.event NOT IN (SELECT event FROM label_catalog) THEN 'unknown_event'
  WHEN (NOT isfinite(r.t_start) AND NOT isinf(r.t_start)) OR r.t_start < 0 THEN 'bad_start'
  WHEN r.t_end IS NULL THEN 'null_end'
  WHEN (NOT isfinite(r.t_end) AND NOT isinf(r.t_end)) OR r.t_end < r.t_start OR r.t_end > e.horizon THEN 'bad_end'
  ELSE 'ok' END AS status
FROM revs r LEFT JOIN episodes e ON e.seq_id = r.seq_id
"""

UPSERT_CURRENT_INSTANCES_SQL = f"""WITH {CURRENT_LOG_CTE}
SELECT inst_id, rev, seq_id, event, t_start, t_end, arrived_at AT TIME ZONE 'UTC' AS arrived_at FROM cur
"""

ORPHAN_INSTANCES_SQL = f"""WITH {CURRENT_LOG_CTE}
SELECT seq_id, count(*) AS n_instances FROM cur
WHERE seq_id IS NOT NULL AND seq_id NOT IN (SELECT seq_id FROM episodes) GROUP BY seq_id
"""

LATE_ARRIVALS_SQL = """
WITH firsts AS (SELECT DISTINCT inst_id, seq_id, t_end, arrived_at FROM interval_log
                WHERE rev = 1 AND t_end IS NOT NULL AND NOT (NOT isfinite(t_end) AND NOT isinf(t_end)))
SELECT f.inst_id, f.seq_id,
       (epoch_us(f.arrived_at) - epoch_us(e.opened_at)) / 1e6 - f.t_end AS lateness_s
FROM firsts f JOIN episodes e ON e.seq_id = f.seq_id
WHERE (epoch_us(f.arrived_at) - epoch_us(e.opened_at)) / 1e6 - f.t_end > 3600
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT inst_id, rev, count(*) AS copies FROM interval_log GROUP BY 1, 2 HAVING count(*) > 1
"""

SELF_OVERLAP_INSTANCES_SQL = f"""WITH {CURRENT_LOG_CTE},
ok AS (
  SELECT seq_id, event, t_start, t_end,
         lag(t_end) OVER (PARTITION BY seq_id, event ORDER BY t_start, t_end) AS prev_end
  FROM cur WHERE seq_id IS NOT NULL AND event IS NOT NULL AND t_start IS NOT NULL
    AND t_end IS NOT NULL AND NOT (NOT isfinite(t_start) AND NOT isinf(t_start)) AND NOT (NOT isfinite(t_end) AND NOT isinf(t_end)) AND t_start <= t_end
)
SELECT seq_id, event, count(*) AS n_instances,
       sum(CASE WHEN t_start < prev_end THEN 1 ELSE 0 END)::BIGINT AS n_overlaps
FROM ok GROUP BY 1, 2 HAVING sum(CASE WHEN t_start < prev_end THEN 1 ELSE 0 END) > 0
"""

SEQUENCE_PROFILE_SQL = f"""WITH {CURRENT_LOG_CTE}
SELECT e.seq_id, count(c.seq_id) AS n_instances, count(DISTINCT c.event) AS n_events,
       min(CASE WHEN NOT (NOT isfinite(c.t_start) AND NOT isinf(c.t_start)) THEN c.t_start END) AS first_start,
       max(CASE WHEN NOT (NOT isfinite(c.t_end) AND NOT isinf(c.t_end)) THEN c.t_end END) AS last_end
FROM episodes e LEFT JOIN cur c ON c.seq_id = e.seq_id GROUP BY e.seq_id
"""

EVENT_OCCURRENCE_STATS_SQL = f"""WITH {CURRENT_LOG_CTE},
per AS (SELECT event, seq_id, count(*) AS n FROM ep_inst GROUP BY 1, 2)
SELECT p.event, sum(n)::BIGINT AS n_instances, count(*) AS n_sequences, max(n) AS max_per_sequence,
  (SELECT avg(t_end - t_start) FROM ep_inst i WHERE i.event = p.event AND NOT (NOT isfinite(t_start) AND NOT isinf(t_start))
     AND NOT (NOT isfinite(t_end) AND NOT isinf(t_end)) AND t_start >= 0 AND t_end >= t_start) AS mean_duration
FROM per p GROUP BY p.event
"""

FIT_GENERATOR_SPEC_SQL = f"""WITH {CURRENT_LOG_CTE},
per AS (SELECT event, seq_id, count(*) AS n FROM ep_inst GROUP BY 1, 2)
SELECT event,
  CASE WHEN count(*) < (SELECT count(*) FROM episodes) THEN 0 ELSE min(n) END AS min_occ,
  max(n) AS max_occ, sum(n) / {EPISODE_N} AS mean_occ
FROM per GROUP BY event
"""

# Expected-result SQL (DuckDB) for nested results: each episode's ordered instances.
ASSEMBLE_SEQUENCES_SQL = f"""WITH {CURRENT_LOG_CTE},
lists AS (
  SELECT seq_id, list({{'event': event, 't_start': t_start, 't_end': t_end}}
                      ORDER BY t_start NULLS FIRST, event NULLS FIRST, t_end NULLS FIRST) AS instances
  FROM cur WHERE seq_id IN (SELECT seq_id FROM episodes) GROUP BY seq_id
)
SELECT e.seq_id, coalesce(l.instances, []) AS instances FROM episodes e LEFT JOIN lists l USING (seq_id)
"""

# Expected-result SQL (DuckDB): each label's intervals per sequence id, ordered.
COLLECT_INTERVALS_SQL = f"""WITH {CURRENT_LOG_CTE}
SELECT event, seq_id, list({{'t_start': t_start, 't_end': t_end}}
                           ORDER BY t_start NULLS FIRST, t_end NULLS FIRST) AS intervals
FROM cur WHERE seq_id IS NOT NULL AND event IS NOT NULL GROUP BY event, seq_id
"""
