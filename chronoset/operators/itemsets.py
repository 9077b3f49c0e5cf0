"""Frequent label sets of any size (the pattern hierarchy above pairs), level by level.

Level k+1 is grown from level k Apriori-style, but counted without a candidate product:
each sequence keeps a *frontier* of the frequent k-sets it holds, and extends each of them
by its own labels that sort after the set's last label and form a frequent pair with it.
Counting the extensions aggregates map-side; the extensions whose set turned out frequent
become the next frontier. The frontier is written out at every level, which bounds lineage;
a sequence's labels are stored once, not with each of its sets.

Confidence here is the set's count over the largest single-label count among its members
(all-confidence). It can only fall as a set grows, so pruning by it is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoset.operators.mining import event_support
from chronoset.schemas import check_threshold
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table


def frequent_itemsets(b: DataFrame, n, min_support: float, min_confidence: float | None = None,
                      max_level: int | None = None, keep_frontier: bool = False) -> DataFrame:
    """All frequent label sets up to ``max_level``: level, events, seq_count, support, confidence.

    Self-pairs are not sets here: a set holds distinct labels.
    """
    check_threshold("min_support", min_support)
    check_threshold("min_confidence", min_confidence, allow_none=True)
    spark = b.sparkSession
    s = F.lit(float(min_support))
    singles = event_support(b, n).filter(F.col("support") >= s)
    singles = write_table(singles, fresh_dir(spark, "itemsets_level1"))
    counts = singles.select("event", "seq_count")
    levels = [singles.select(F.lit(1).alias("level"), F.array("event").alias("events"),
                             "seq_count", "support", F.lit(1.0).alias("confidence"))]
    presence = b.select("seq_id", F.explode("labels").alias("event")).join(counts.select("event"), "event", "left_semi")
    basket = presence.groupBy("seq_id").agg(F.sort_array(F.collect_list("event")).alias("labels"))
    basket = write_table(basket, fresh_dir(spark, "itemsets_baskets"))
    held = basket.select("seq_id", "labels", F.explode(F.transform("labels", lambda e: F.array(e))).alias("events"))
    followers = None
    k = 1
    while max_level is None or k < max_level:
        ext = held.select(
            "seq_id", "events", F.element_at("events", -1).alias("_last"),
            F.explode(F.filter("labels", lambda x: x > F.element_at(F.col("events"), -1))).alias("_next"))
        if followers is not None:
            ext = ext.join(followers, ["_last", "_next"], "left_semi")
        ext = ext.select("seq_id", F.concat("events", F.array("_next")).alias("events"))
        level = ext.groupBy("events").agg(F.count(F.lit(1)).alias("seq_count"))
        level = level.withColumn("support", F.col("seq_count") / n).filter(F.col("support") >= s)
        biggest = (
            level.select("events", F.explode("events").alias("event"))
            .join(counts, "event")
            .groupBy("events").agg(F.max("seq_count").alias("_max"))
        )
        level = level.join(biggest, "events").withColumn(
            "confidence", F.col("seq_count") / F.col("_max")).drop("_max")
        if min_confidence is not None:
            level = level.filter(F.col("confidence") >= F.lit(float(min_confidence)))
        level = write_table(level.withColumn("level", F.lit(k + 1)), fresh_dir(spark, f"itemsets_level{k + 1}"))
        if level.isEmpty():
            break
        levels.append(level.select("level", "events", "seq_count", "support", "confidence"))
        k += 1
        if max_level is not None and k >= max_level:
            break
        if followers is None:
            followers = level.select(F.col("events")[0].alias("_last"), F.col("events")[1].alias("_next"))
        frontier = ext.join(level.select("events"), "events", "left_semi")
        held = write_table(frontier, fresh_dir(spark, f"itemsets_frontier{k}")).join(basket, "seq_id")
    out = levels[0]
    for extra in levels[1:]:
        out = out.unionByName(extra)
    return out.select(
        F.col("level").cast("int").alias("level"), "events", F.col("seq_count").cast("bigint").alias("seq_count"),
        F.col("support").cast("double").alias("support"), F.col("confidence").cast("double").alias("confidence"))


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Frequent sets that no larger frequent set contains.

    By anti-monotonicity a set is contained in a larger frequent set exactly when it is
    one of the (k-1)-subsets of some frequent k-set, so each set only checks one level up.
    """
    subsets = itemsets.filter(F.col("level") >= 2).select(
        F.explode(F.transform("events", lambda e: F.array_remove(F.col("events"), e))).alias("events"))
    return itemsets.join(subsets.distinct(), "events", "left_anti")
