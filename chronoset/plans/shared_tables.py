"""Mining over the shared order and event tables, projected to sequences of labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.operators import mining
from chronoset.schemas import check_threshold
from chronoset.session import scalar
from chronoset.sources.tables import read_table


def user_day_pairs(spark: SparkSession, data_dir: str, min_support: float = 0.14) -> DataFrame:
    """Which event types occur together within one user's calendar day.

    A sequence is (user_id, date of ts as stored); rows without either are ignored. A row
    with a null event type still counts its sequence in N but adds no label.
    """
    check_threshold("min_support", min_support)
    ev = read_table(spark, data_dir, "events").select("user_id", "ts", "event_type")
    ev = ev.filter(F.col("user_id").isNotNull() & F.col("ts").isNotNull()).select(
        F.struct("user_id", F.to_date("ts").alias("day")).alias("seq"),
        F.col("event_type").alias("event"),
    )
    b = mining.baskets(ev, seq="seq")
    n = scalar(b, F.count(F.lit(1)))
    level2 = mining.frequent_pairs(b, n, min_support)
    return level2.select("event_a", "event_b", "seq_count", "support", "confidence")


def order_brand_patterns(spark: SparkSession, data_dir: str, min_support: float = 0.02,
                         min_confidence: float | None = 0.15) -> DataFrame:
    """Frequent brands and brand pairs bought together in one order.

    N counts every order, those without lines included. A line's label is its part's brand;
    lines whose order or part does not exist, or whose brand is null, add nothing.
    """
    orders = read_table(spark, data_dir, "orders").select(F.col("o_orderkey").alias("seq_id"))
    lines = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("seq_id"), F.col("l_partkey").alias("p_partkey"))
    part = read_table(spark, data_dir, "part").select("p_partkey", F.col("p_brand").alias("event"))
    inst = lines.join(part, "p_partkey").join(orders, "seq_id", "left_semi")
    n = scalar(orders, F.count_distinct("seq_id"))
    return mining.mine_patterns(mining.baskets(inst), n, min_support, min_confidence)


def order_part_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of distinct parts, the number of orders holding both."""
    lines = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("seq_id"), F.col("l_partkey").alias("event"))
    lines = lines.filter(F.col("seq_id").isNotNull() & F.col("event").isNotNull())
    pairs = mining.pair_counts(mining.baskets(lines), self_pairs=False)
    return pairs.select(F.col("event_a").alias("part_a"), F.col("event_b").alias("part_b"), "seq_count")


# Expected-result SQL (DuckDB): pairs of event types within one user's day at support 0.14.
USER_DAY_PAIRS_SQL = """
WITH presence AS (
  SELECT DISTINCT user_id, CAST(ts AS DATE) AS day, event_type AS event
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), total AS (
  SELECT count(*)::DOUBLE AS n FROM (SELECT DISTINCT user_id, day FROM presence)
), singles AS (
  SELECT event, count(*) AS seq_count FROM presence WHERE event IS NOT NULL GROUP BY event
), pairs AS (
  SELECT a.event AS event_a, b.event AS event_b, count(*) AS seq_count
  FROM presence a JOIN presence b
    ON a.user_id = b.user_id AND a.day = b.day AND a.event <= b.event
  GROUP BY 1, 2
)
SELECT p.event_a, p.event_b, p.seq_count, p.seq_count / (SELECT n FROM total) AS support,
       p.seq_count / greatest(a.seq_count, b.seq_count)::DOUBLE AS confidence
FROM pairs p JOIN singles a ON a.event = p.event_a JOIN singles b ON b.event = p.event_b
WHERE p.seq_count / (SELECT n FROM total) >= 0.14
"""

# Expected-result SQL (DuckDB): brand patterns at support 0.02 and confidence 0.15.
ORDER_BRAND_PATTERNS_SQL = """
WITH presence AS (
  SELECT DISTINCT l.l_orderkey AS seq_id, p.p_brand AS event
  FROM lineitem l JOIN part p ON p.p_partkey = l.l_partkey
  WHERE p.p_brand IS NOT NULL AND l.l_orderkey IN (SELECT o_orderkey FROM orders)
), total AS (SELECT count(DISTINCT o_orderkey)::DOUBLE AS n FROM orders),
singles AS (
  SELECT event, count(*) AS seq_count, count(*) / (SELECT n FROM total) AS support
  FROM presence GROUP BY event
), level1 AS (SELECT * FROM singles WHERE support >= 0.02),
pairs AS (
  SELECT a.event AS event_a, b.event AS event_b, count(*) AS seq_count
  FROM presence a JOIN presence b ON a.seq_id = b.seq_id AND a.event <= b.event GROUP BY 1, 2
)
SELECT 1 AS level, event AS event_a, NULL AS event_b, seq_count, support, 1.0 AS confidence
FROM level1
UNION ALL
SELECT 2, p.event_a, p.event_b, p.seq_count, p.seq_count / (SELECT n FROM total),
       p.seq_count / greatest(a.seq_count, b.seq_count)::DOUBLE
FROM pairs p JOIN level1 a ON a.event = p.event_a JOIN level1 b ON b.event = p.event_b
WHERE p.seq_count / (SELECT n FROM total) >= 0.02
  AND p.seq_count / greatest(a.seq_count, b.seq_count)::DOUBLE >= 0.15
"""

# Expected-result SQL (DuckDB): orders holding both parts, for every pair of distinct parts.
ORDER_PART_PAIR_COUNTS_SQL = """
WITH presence AS (
  SELECT DISTINCT l_orderkey AS seq_id, l_partkey AS part FROM lineitem
  WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL
)
SELECT a.part AS part_a, b.part AS part_b, count(*) AS seq_count
FROM presence a JOIN presence b ON a.seq_id = b.seq_id AND a.part < b.part
GROUP BY 1, 2
"""
