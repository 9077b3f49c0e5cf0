"""Declared schemas of the data model, and argument checks."""

from __future__ import annotations

from pyspark.sql import types as T

# One labelled interval inside a nested sequence.
INSTANCE = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("t_start", T.DoubleType()),
        T.StructField("t_end", T.DoubleType()),
    ]
)

# Nested sequence database: one row per sequence.
SEQUENCES = T.StructType(
    [
        T.StructField("seq_id", T.LongType()),
        T.StructField("instances", T.ArrayType(INSTANCE)),
    ]
)

# Flat instance table, the canonical form that mining reads.
INSTANCES = T.StructType(
    [
        T.StructField("seq_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("t_start", T.DoubleType()),
        T.StructField("t_end", T.DoubleType()),
    ]
)

INTERVAL = T.StructType(
    [T.StructField("t_start", T.DoubleType()), T.StructField("t_end", T.DoubleType())]
)

# Event database: per label, sequence id -> intervals of the label there.
OCCURRENCES = T.MapType(T.LongType(), T.ArrayType(INTERVAL))

# Raw ingest log of instance revisions.
INTERVAL_LOG = T.StructType(
    [
        T.StructField("inst_id", T.LongType()),
        T.StructField("rev", T.IntegerType()),
        T.StructField("seq_id", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("t_start", T.DoubleType()),
        T.StructField("t_end", T.DoubleType()),
        T.StructField("deleted", T.BooleanType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("origin", T.StringType()),
    ]
)

EPISODES = T.StructType(
    [
        T.StructField("seq_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("opened_at", T.TimestampType()),
        T.StructField("horizon", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

SEQ_ARCHIVE = T.StructType(
    [
        T.StructField("seq_id", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("instances", T.ArrayType(INSTANCE)),
    ]
)

SEQ_JSON = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

LABEL_CATALOG = T.StructType(
    [
        T.StructField("event", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("introduced_at", T.TimestampType()),
    ]
)

MINING_SETTINGS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("target", T.StringType()),
        T.StructField("min_support", T.DoubleType()),
        T.StructField("min_confidence", T.DoubleType()),
        T.StructField("self_pairs", T.BooleanType()),
    ]
)

SYNTH_SPECS = T.StructType(
    [
        T.StructField("spec_id", T.LongType()),
        T.StructField("n_sequences", T.LongType()),
        T.StructField("min_occ", T.IntegerType()),
        T.StructField("max_occ", T.IntegerType()),
        T.StructField("horizon", T.DoubleType()),
        T.StructField("seed", T.LongType()),
        T.StructField("labels", T.ArrayType(T.StringType())),
    ]
)

# Two-level pattern table: level 1 rows have a null event_b.
PATTERNS = T.StructType(
    [
        T.StructField("level", T.IntegerType()),
        T.StructField("event_a", T.StringType()),
        T.StructField("event_b", T.StringType()),
        T.StructField("seq_count", T.LongType()),
        T.StructField("support", T.DoubleType()),
        T.StructField("confidence", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "interval_log": INTERVAL_LOG,
    "episodes": EPISODES,
    "seq_archive": SEQ_ARCHIVE,
    "seq_json": SEQ_JSON,
    "label_catalog": LABEL_CATALOG,
    "mining_settings": MINING_SETTINGS,
    "synth_specs": SYNTH_SPECS,
}


def check_threshold(name: str, value: float | None, allow_none: bool = False) -> None:
    """Raise ValueError unless ``value`` is a number in [0, 1] (or None when allowed)."""
    if value is None:
        if allow_none:
            return
        raise ValueError(f"{name} must be given")
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        raise ValueError(f"{name} must be a number, got {value!r}")
    if not 0.0 <= float(value) <= 1.0:
        raise ValueError(f"{name} must lie in [0, 1], got {value!r}")
