"""Pattern jobs beyond two levels: itemsets, maximal sets, temporal relations, sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.operators import itemsets, mining, temporal
from chronoset.plans.log_inputs import CURRENT_LOG_CTE, EPISODE_N, episode_baskets, episode_count, episode_instances
from chronoset.schemas import check_threshold


def frequent_patterns_all_levels(spark: SparkSession, data_dir: str, min_support: float = 0.1,
                                 min_confidence: float | None = None) -> DataFrame:
    """Every frequent set of distinct labels, of any size."""
    return itemsets.frequent_itemsets(episode_baskets(spark, data_dir), episode_count(spark, data_dir),
                                      min_support, min_confidence)


def frequent_triples(spark: SparkSession, data_dir: str, min_support: float = 0.1,
                     min_confidence: float | None = None) -> DataFrame:
    """Level 3: frequent sets of three distinct labels."""
    sets = itemsets.frequent_itemsets(episode_baskets(spark, data_dir), episode_count(spark, data_dir),
                                      min_support, min_confidence, max_level=3)
    return sets.filter(F.col("level") == 3).select(
        F.col("events")[0].alias("event_a"), F.col("events")[1].alias("event_b"),
        F.col("events")[2].alias("event_c"), "seq_count", "support", "confidence")


def maximal_patterns(spark: SparkSession, data_dir: str, min_support: float = 0.1) -> DataFrame:
    """Frequent sets not contained in a larger frequent set."""
    sets = itemsets.frequent_itemsets(episode_baskets(spark, data_dir), episode_count(spark, data_dir),
                                      min_support)
    return itemsets.maximal_itemsets(sets).select("level", "events", "seq_count", "support")


def pattern_sequences(spark: SparkSession, data_dir: str, min_support: float = 0.6) -> DataFrame:
    """For each two-level pattern, one row per episode holding it."""
    check_threshold("min_support", min_support)
    b = episode_baskets(spark, data_dir)
    n = episode_count(spark, data_dir)
    level1 = mining.frequent_events(b, n, min_support)
    level2 = mining.frequent_pairs(b, n, min_support, level1=level1, prune=True)
    kept = mining.restrict_baskets(b, level1, [])
    ones = kept.select(F.lit(1).alias("level"), F.explode("labels").alias("event_a"),
                       F.lit(None).cast("string").alias("event_b"), "seq_id")
    twos = kept.select("seq_id", F.inline(mining.pair_triangle(F.col("labels"), True))).join(
        level2.select("event_a", "event_b"), ["event_a", "event_b"], "left_semi"
    ).select(F.lit(2).alias("level"), "event_a", "event_b", "seq_id")
    return ones.unionByName(twos).select(F.col("level").cast("int"), "event_a", "event_b", "seq_id")


def follows_pairs(spark: SparkSession, data_dir: str, min_support: float = 0.05) -> DataFrame:
    """Ordered pairs (a, b): episodes where an instance of a ends before one of b starts."""
    check_threshold("min_support", min_support)
    inst = temporal.well_formed(episode_instances(spark, data_dir, ["inst_id", "t_start", "t_end"]))
    pres = temporal.follows_presence(inst)
    counts = pres.groupBy("event_a", "event_b").agg(F.count(F.lit(1)).alias("seq_count"))
    return counts.withColumn("support", F.col("seq_count") / episode_count(spark, data_dir)).filter(
        F.col("support") >= F.lit(float(min_support)))


def temporal_relation_pairs(spark: SparkSession, data_dir: str, min_support: float = 0.05) -> DataFrame:
    """Share of episodes in which label a stands in each interval relation to label b."""
    check_threshold("min_support", min_support)
    inst = temporal.well_formed(episode_instances(spark, data_dir, ["t_start", "t_end"]))
    pres = temporal.relation_presence(inst)
    counts = pres.groupBy("event_a", "relation", "event_b").agg(F.count(F.lit(1)).alias("seq_count"))
    return counts.withColumn("support", F.col("seq_count") / episode_count(spark, data_dir)).filter(
        F.col("support") >= F.lit(float(min_support)))


_WELL_FORMED = f"""{CURRENT_LOG_CTE},
wf AS (SELECT * FROM ep_inst WHERE t_end IS NOT NULL AND NOT (NOT isfinite(t_start) AND NOT isinf(t_start)) AND NOT (NOT isfinite(t_end) AND NOT isinf(t_end))
       AND t_start >= 0 AND t_start <= t_end)"""

# Expected-result SQL (DuckDB): ordered follows pairs at support 0.05, by brute force over instance pairs.
FOLLOWS_PAIRS_SQL = f"""WITH {_WELL_FORMED},
hits AS (
  SELECT DISTINCT x.seq_id, x.event AS event_a, y.event AS event_b
  FROM wf x JOIN wf y ON x.seq_id = y.seq_id AND x.inst_id <> y.inst_id AND x.t_end <= y.t_start
)
SELECT event_a, event_b, count(*) AS seq_count, count(*) / {EPISODE_N} AS support
FROM hits GROUP BY 1, 2 HAVING count(*) / {EPISODE_N} >= 0.05
"""

# Expected-result SQL (DuckDB): interval relations at support 0.05, by brute force over instance pairs.
TEMPORAL_RELATION_PAIRS_SQL = f"""WITH {_WELL_FORMED},
hits AS (
  SELECT DISTINCT x.seq_id, x.event AS event_a, y.event AS event_b, CASE
    WHEN x.t_start = y.t_start AND x.t_end = y.t_end THEN 'equals'
    WHEN x.t_start = y.t_start THEN 'starts'
    WHEN x.t_end < y.t_start THEN 'before'
    WHEN x.t_end = y.t_start THEN 'meets'
    WHEN x.t_end < y.t_end THEN 'overlaps'
    WHEN x.t_end = y.t_end THEN 'finished_by'
    ELSE 'contains' END AS relation
  FROM wf x JOIN wf y ON x.seq_id = y.seq_id AND x.event <> y.event
   AND (x.t_start < y.t_start OR (x.t_start = y.t_start AND x.t_end <= y.t_end))
)
SELECT event_a, relation, event_b, count(*) AS seq_count, count(*) / {EPISODE_N} AS support
FROM hits GROUP BY 1, 2, 3 HAVING count(*) / {EPISODE_N} >= 0.05
"""

# Expected-result SQL (DuckDB): frequent triples at support 0.1, by a three-way self-join.
FREQUENT_TRIPLES_SQL = f"""WITH {CURRENT_LOG_CTE},
singles AS (SELECT event, count(*) AS seq_count FROM presence GROUP BY event),
tri AS (
  SELECT a.event AS event_a, b.event AS event_b, c.event AS event_c, count(*) AS seq_count
  FROM presence a JOIN presence b ON a.seq_id = b.seq_id AND a.event < b.event
  JOIN presence c ON c.seq_id = a.seq_id AND b.event < c.event GROUP BY 1, 2, 3
)
SELECT t.event_a, t.event_b, t.event_c, t.seq_count, t.seq_count / {EPISODE_N} AS support,
       t.seq_count / greatest(sa.seq_count, sb.seq_count, sc.seq_count)::DOUBLE AS confidence
FROM tri t JOIN singles sa ON sa.event = t.event_a JOIN singles sb ON sb.event = t.event_b
JOIN singles sc ON sc.event = t.event_c
WHERE t.seq_count / {EPISODE_N} >= 0.1
"""

# Expected-result SQL (DuckDB): the episodes holding each two-level pattern at support 0.6.
PATTERN_SEQUENCES_SQL = f"""WITH {CURRENT_LOG_CTE},
level1 AS (SELECT event FROM presence GROUP BY event HAVING count(*) / {EPISODE_N} >= 0.6),
p1 AS (SELECT * FROM presence WHERE event IN (SELECT event FROM level1)),
pairs AS (SELECT a.seq_id, a.event AS event_a, b.event AS event_b
          FROM p1 a JOIN p1 b ON a.seq_id = b.seq_id AND a.event <= b.event),
level2 AS (SELECT event_a, event_b FROM pairs GROUP BY 1, 2 HAVING count(*) / {EPISODE_N} >= 0.6)
SELECT 1 AS level, event AS event_a, NULL AS event_b, seq_id FROM p1
UNION ALL
SELECT 2, p.event_a, p.event_b, p.seq_id FROM pairs p JOIN level2 USING (event_a, event_b)
"""


def temporal_chains(spark: SparkSession, data_dir: str, min_support: float = 0.05,
                    max_level: int | None = None) -> DataFrame:
    """Frequent chains of distinct labels in time order.

    Level k lists k labels, each of which has an instance ending no later than an instance
    of the next starts, in at least ``min_support`` of the episodes.
    """
    check_threshold("min_support", min_support)
    inst = temporal.well_formed(episode_instances(spark, data_dir, ["t_start", "t_end"]))
    return temporal.chain_hierarchy(inst, episode_count(spark, data_dir), min_support, max_level)


def temporal_pattern_hierarchy(spark: SparkSession, data_dir: str, min_support: float = 0.05,
                               max_level: int | None = None) -> DataFrame:
    """The multi-level pattern graph over time: sets of labels with the relation of every two members.

    Level 1 is the frequent labels; each further level adds a label and how its interval stands to all earlier ones.
    """
    check_threshold("min_support", min_support)
    inst = temporal.well_formed(episode_instances(spark, data_dir, ["t_start", "t_end"]))
    return temporal.relation_hierarchy(inst, episode_count(spark, data_dir), min_support, max_level)


# Expected-result SQL (DuckDB): chains of two distinct labels, by brute force over instance pairs;
# the level-2 rows of the chains at support 0.05.
TEMPORAL_CHAINS_LEVEL2_SQL = f"""WITH {_WELL_FORMED},
hits AS (
  SELECT DISTINCT x.seq_id, x.event AS a, y.event AS b
  FROM wf x JOIN wf y ON x.seq_id = y.seq_id AND x.event <> y.event AND x.t_end <= y.t_start
)
SELECT 2 AS level, [a, b] AS chain, count(*) AS seq_count, count(*) / {EPISODE_N} AS support
FROM hits GROUP BY a, b HAVING count(*) / {EPISODE_N} >= 0.05
"""
