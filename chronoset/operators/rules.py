"""Apply association rules to baskets: which labels are missing where they would be expected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoset.operators.mining import frequent_events, frequent_pairs
from chronoset.schemas import check_threshold


def directed_rules(b: DataFrame, n, min_support: float, min_confidence: float) -> DataFrame:
    """Rules a -> b (``event``, ``expected``, ``confidence``): of the baskets with a, the share that also hold b."""
    check_threshold("min_confidence", min_confidence)
    level1 = frequent_events(b, n, min_support)
    pairs = frequent_pairs(b, n, min_support, self_pairs=False, level1=level1, prune=True)
    turned = pairs.select(F.col("event_a").alias("event"), F.col("event_b").alias("expected"), F.col("seq_count").alias("_both")).unionByName(
        pairs.select(F.col("event_b").alias("event"), F.col("event_a").alias("expected"), F.col("seq_count").alias("_both")))
    rules = turned.join(level1.select("event", "seq_count"), "event")
    return rules.select("event", "expected", (F.col("_both") / F.col("seq_count")).alias("confidence")).where(F.col("confidence") >= F.lit(float(min_confidence)))


def broken_rules(b: DataFrame, rules: DataFrame) -> DataFrame:
    """Per basket and label it lacks although a rule expects it: how many rules do, and the strongest.

    Returns ``seq_id``, ``missing_event``, ``because_event``, ``confidence`` and ``n_rules``. Of equally
    strong rules the one from the smallest label counts.
    """
    rules = rules.groupBy("event").agg(F.collect_list(F.struct("expected", "confidence")).alias("rules"))
    broken = b.select("seq_id", "labels", F.explode("labels").alias("event")).join(rules, "event").select("seq_id", "labels", "event", F.inline("rules"))
    return broken.where(~F.array_contains("labels", F.col("expected"))).groupBy("seq_id", F.col("expected").alias("missing_event")).agg(
        F.min(F.struct((-F.col("confidence")).alias("c"), "event")).alias("best"), F.count("*").alias("n_rules")).select(
        "seq_id", "missing_event", F.col("best.event").alias("because_event"), (-F.col("best.c")).alias("confidence"), "n_rules")


def set_counts(b: DataFrame, sets: DataFrame, group: str, values: list[str]) -> DataFrame:
    """How many baskets of each group hold all labels of a set: ``events`` and ``n_<value>`` for each of ``values``.

    A basket meets only the sets whose first label it holds.
    """
    sets = sets.where(F.size("events") > 0)
    held = b.select(group, "labels", F.explode("labels").alias("_first")).join(sets.withColumn("_first", F.col("events")[0]), "_first")
    held = held.where(F.size(F.array_intersect("events", "labels")) == F.size("events"))
    return held.groupBy("events").agg(*[F.count_if(F.col(group) == v).alias(f"n_{v}") for v in values])
