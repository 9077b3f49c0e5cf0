"""Descriptive statistics of sequences and labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _finite(c: str) -> Column:
    return F.when(F.col(c).isNotNull() & ~F.isnan(c), F.col(c))


def sequence_profile(instances: DataFrame, all_ids: DataFrame) -> DataFrame:
    """Per sequence (empty ones included): instances, distinct labels, time range covered."""
    per = instances.groupBy("seq_id").agg(
        F.count(F.lit(1)).alias("n_instances"),
        F.size(F.collect_set("event")).cast("bigint").alias("n_events"),
        F.min(_finite("t_start")).alias("first_start"),
        F.max(_finite("t_end")).alias("last_end"),
    )
    return all_ids.select("seq_id").join(per, "seq_id", "left").select(
        "seq_id",
        F.coalesce("n_instances", F.lit(0)).cast("bigint").alias("n_instances"),
        F.coalesce("n_events", F.lit(0)).cast("bigint").alias("n_events"),
        "first_start", "last_end",
    )


def event_occurrence_stats(instances: DataFrame) -> DataFrame:
    """Per label: instances, sequences holding it, most in one sequence, mean duration.

    Two aggregation levels, both combining map-side: per (label, sequence), then per label.
    Durations count only well-formed intervals (0 <= t_start <= t_end, no NaN).
    """
    good = (
        F.col("t_start").isNotNull() & F.col("t_end").isNotNull() & ~F.isnan("t_start")
        & ~F.isnan("t_end") & (F.col("t_start") >= 0) & (F.col("t_end") >= F.col("t_start"))
    )
    dur = F.when(good, F.col("t_end") - F.col("t_start"))
    per_seq = instances.groupBy("event", "seq_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(dur).alias("_dur"), F.count(dur).alias("_nd"))
    return per_seq.groupBy("event").agg(
        F.sum("_n").cast("bigint").alias("n_instances"),
        F.count(F.lit(1)).cast("bigint").alias("n_sequences"),
        F.max("_n").cast("bigint").alias("max_per_sequence"),
        (F.sum("_dur") / F.sum("_nd")).alias("mean_duration"),
    )


def fit_generator_spec(instances: DataFrame, n: Column) -> DataFrame:
    """Per label: least, greatest and mean count per sequence over all N sequences.

    Sequences without the label count 0, which makes the least count 0 unless the label is
    in every sequence; no sequence-by-label grid is built.
    """
    per_seq = instances.groupBy("event", "seq_id").agg(F.count(F.lit(1)).alias("_n"))
    stats = per_seq.groupBy("event").agg(
        F.min("_n").alias("_min"), F.max("_n").alias("_max"), F.sum("_n").alias("_sum"),
        F.count(F.lit(1)).alias("_seqs"))
    return stats.select(
        "event",
        F.when(F.col("_seqs") < n, F.lit(0)).otherwise(F.col("_min")).cast("bigint").alias("min_occ"),
        F.col("_max").cast("bigint").alias("max_occ"),
        (F.col("_sum") / n).alias("mean_occ"),
    )
