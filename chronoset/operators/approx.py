"""Approximate counting for logs too large for exact distinct and pair counts.

* Label support uses HyperLogLog++ (``approx_count_distinct``): one small sketch per label,
  merged map-side, no distinct shuffle of (sequence, label).
* Pair support counts a hash-seeded Bernoulli sample of sequences, whose ``fraction`` the
  caller states. A pair held by h sampled sequences has a relative standard error of about
  1/sqrt(h); the default fraction of 1 counts all sequences, at any size of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoset.operators import mining

_UNIT = float(1 << 53)


def unit_hash(key: Column, seed: int) -> Column:
    """A repeatable uniform value in [0, 1) for ``key``, the same on any cluster layout."""
    return F.xxhash64(key, F.lit(int(seed))).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def approx_event_support(instances: DataFrame, n: Column, rsd: float = 0.01) -> DataFrame:
    """Per label: estimated number of sequences holding it, and that over N."""
    est = instances.groupBy("event").agg(F.approx_count_distinct("seq_id", rsd).cast("double").alias("est_count"))
    return est.withColumn("est_support", F.col("est_count") / n)


def approx_pair_support(baskets: DataFrame, all_ids: DataFrame, min_support: float = 0.01,
                        fraction: float = 1.0, seed: int = 0) -> DataFrame:
    """Pairs a <= b whose estimated support reaches 0.95 * min_support.

    The cut-off sits between the two promises: pairs at ``min_support`` are kept and pairs
    below 0.9 * min_support are dropped, as long as estimates are within 5%.
    """
    chosen = unit_hash(F.col("seq_id"), seed) < F.lit(float(fraction))
    n_kept = all_ids.filter(chosen).select(F.count(F.lit(1))).scalar()
    pairs = mining.pair_counts(baskets.filter(chosen))
    return pairs.select("event_a", "event_b", (F.col("seq_count") / n_kept).alias("est_support")).filter(
        F.col("est_support") >= F.lit(0.95 * float(min_support)))


def top_pairs(baskets: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pairs of distinct labels held together by the most sequences.

    Counting every pair combines map-side into one row per pair of labels, which costs less
    than ranking a sample first and counting its best pairs afterwards.
    """
    ranked = mining.pair_counts(baskets, self_pairs=False).orderBy(F.col("seq_count").desc(), "event_a", "event_b")
    return ranked.limit(k).select("event_a", "event_b", F.col("seq_count").cast("double").alias("est_count"))
