"""The inverted index: intervals per (label, sequence) and the per-label event database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_intervals(instances: DataFrame) -> DataFrame:
    """One row per (event, seq_id): its (t_start, t_end) intervals, ascending, nulls first,
    NaN after numbers; equal intervals all stay."""
    return instances.groupBy("event", "seq_id").agg(
        F.sort_array(F.collect_list(F.struct("t_start", "t_end"))).alias("intervals")
    )


def event_database(instances: DataFrame, block_size: int | None = None) -> DataFrame:
    """Per label, a map from each sequence holding it to its intervals there.

    With ``block_size`` there is one map per label and block of sequence ids
    (``block_id = floor(seq_id / block_size)``), so no row grows with the number of
    sequences; merging a label's blocks gives its unblocked row.
    """
    per_seq = collect_intervals(instances)
    keys = ["event"]
    if block_size is not None:
        if int(block_size) <= 0:
            raise ValueError("block_size must be a positive integer")
        per_seq = per_seq.withColumn("block_id", F.floor(F.col("seq_id") / F.lit(int(block_size))).cast("bigint"))
        keys.append("block_id")
    return per_seq.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("seq_id", "intervals"))).alias("occurrences")
    )


def map_to_rows(edb: DataFrame) -> DataFrame:
    """Unpack each per-label map into one row per (event, seq_id) with its interval count."""
    return edb.select("event", F.explode("occurrences").alias("seq_id", "intervals")).select(
        "event", "seq_id", F.size("intervals").cast("int").alias("n_intervals"))


def event_database_lines(edb: DataFrame) -> DataFrame:
    """Each label's event database row as JSON text ``[label, {"seq_id": [[s, e], ...]}]``."""
    obj = F.to_json(F.transform_keys(
        F.transform_values("occurrences", lambda k, v: F.transform(v, lambda i: F.array(i["t_start"], i["t_end"]))),
        lambda k, v: k.cast("string"),
    ))
    label = F.regexp_replace(F.to_json(F.array(F.col("event"))), r"^\[|\]$", "")
    return edb.select("event", F.concat(F.lit("["), label, F.lit(","), obj, F.lit("]")).alias("line"))
