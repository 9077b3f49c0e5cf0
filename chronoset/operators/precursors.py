"""Which labels start shortly before others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preceded_counts(starts: DataFrame, window_ms: int) -> DataFrame:
    """Per label ``event`` and label ``before``: how many instances of the first the second precedes.

    ``starts`` has ``seq_id``, ``event`` and ``t_ms``, the start in whole milliseconds. An instance is preceded by a
    label if one of its instances in the same episode started earlier, by at most ``window_ms``; several count once.

    Time is cut into buckets as long as the window. Of the starts of a label, only the first in an instance's own
    bucket and the last in the one before can matter, so each instance meets one row per label there instead of
    all earlier instances, and a long episode spreads over many tasks.
    """
    placed = starts.withColumn("bucket", F.expr(f"t_ms div {window_ms}"))
    own = placed.groupBy("seq_id", "bucket", F.col("event").alias("before")).agg(F.min("t_ms").alias("first"), F.max("t_ms").alias("last"))
    none = F.lit(None).cast("bigint")
    near = own.select("seq_id", "bucket", "before", "first", none.alias("last")).unionByName(
        own.select("seq_id", (F.col("bucket") + 1).alias("bucket"), "before", none.alias("first"), "last"))
    near = near.groupBy("seq_id", "bucket", "before").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    hit = F.coalesce(F.col("first") < F.col("t_ms"), F.lit(False)) | F.coalesce(F.col("last") >= F.col("t_ms") - window_ms, F.lit(False))
    return placed.join(near, ["seq_id", "bucket"]).where(hit).groupBy("event", "before").agg(F.count("*").alias("n_preceded"))


def precursors(starts: DataFrame, targets: DataFrame, window_ms: int) -> DataFrame:
    """Labels that precede the ``targets`` (column ``event``), and how much more often than they precede any instance.

    Returns ``severe_event``, ``event``, ``n_preceded``, ``share`` (of the target's instances), ``base_share`` (of all
    instances) and ``lift``, the first share over the second. A label is no precursor of itself.
    """
    counts = preceded_counts(starts, window_ms)
    totals = starts.groupBy("event").agg(F.count("*").alias("n"))
    base = counts.groupBy("before").agg(F.sum("n_preceded").alias("base"))
    share, base_share = F.col("n_preceded") / F.col("n"), F.col("base") / totals.agg(F.sum("n")).scalar()
    found = counts.join(targets.select("event").distinct(), "event", "left_semi").where("event <> before").join(totals, "event").join(base, "before")
    return found.select(F.col("event").alias("severe_event"), F.col("before").alias("event"), "n_preceded",
                        share.alias("share"), base_share.alias("base_share"), (share / base_share).alias("lift"))
