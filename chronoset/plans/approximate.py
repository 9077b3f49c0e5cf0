"""Approximate and sampled mining jobs over the ingest log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.operators import approx, mining
from chronoset.plans.log_inputs import episode_baskets, episode_count, episode_ids, episode_instances
from chronoset.schemas import check_threshold
from chronoset.session import scalar


def approx_event_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated episode count and support of every label, within about 1% (HLL++)."""
    return approx.approx_event_support(episode_instances(spark, data_dir), episode_count(spark, data_dir))


def approx_pair_support(spark: SparkSession, data_dir: str, min_support: float = 0.01, fraction: float = 1.0,
                        seed: int = 0) -> DataFrame:
    """Support of label pairs, estimated from the stated fraction of episodes."""
    check_threshold("min_support", min_support)
    check_threshold("fraction", fraction)
    return approx.approx_pair_support(episode_baskets(spark, data_dir), episode_ids(spark, data_dir),
                                      min_support, fraction, seed)


def approx_top_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most co-occurring pairs of distinct labels."""
    return approx.top_pairs(episode_baskets(spark, data_dir), k)


def sampled_mining(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0,
                   min_support: float = 0.3) -> DataFrame:
    """Mine a repeatable Bernoulli sample of episodes, each kept with probability ``fraction``.

    N is the number of kept episodes; there is no confidence test.
    """
    check_threshold("fraction", fraction)
    check_threshold("min_support", min_support)
    kept = episode_ids(spark, data_dir).filter(approx.unit_hash(F.col("seq_id"), seed) < F.lit(float(fraction)))
    b = episode_baskets(spark, data_dir).join(kept, "seq_id", "left_semi")
    return mining.mine_patterns(b, scalar(kept, F.count(F.lit(1))), min_support)
