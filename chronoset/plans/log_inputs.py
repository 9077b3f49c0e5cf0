"""The inputs most log jobs share: current instances of real episodes, and N."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.operators.current import current_instances
from chronoset.operators.mining import baskets
from chronoset.session import scalar
from chronoset.sources.tables import read_table


def current_log(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Current instances of the ingest log (highest revision, tombstones removed)."""
    return current_instances(read_table(spark, data_dir, "interval_log"), columns=columns)


def episode_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "episodes").select("seq_id")


def episode_instances(spark: SparkSession, data_dir: str,
                      columns: list[str] | None = None) -> DataFrame:
    """Current instances with a non-null label whose seq_id is an episode.

    The semi-join to ``episodes`` shuffles on ``seq_id`` (or broadcasts, when the adaptive
    planner measures the episode ids as small), which is the partitioning the per-sequence
    grouping after it needs.
    """
    columns = columns or ["seq_id", "event"]
    cur = current_log(spark, data_dir, list(dict.fromkeys(["seq_id", "event", *columns])))
    cur = cur.filter(F.col("seq_id").isNotNull() & F.col("event").isNotNull())
    return cur.join(episode_ids(spark, data_dir), "seq_id", "left_semi")


def episode_count(spark: SparkSession, data_dir: str) -> Column:
    """N: the number of episodes, empty ones included, as a scalar subquery."""
    return scalar(read_table(spark, data_dir, "episodes"), F.count(F.lit(1)))


def episode_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per episode holding any current instance: its sorted distinct labels."""
    return baskets(episode_instances(spark, data_dir))


# Expected-result SQL (DuckDB) building blocks: current instances, episode instances, presence
# and N, as common table expressions over the stored tables.
CURRENT_LOG_CTE = """
cur AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, row_number() OVER (PARTITION BY inst_id ORDER BY rev DESC) AS rk FROM interval_log
  ) WHERE rk = 1 AND NOT deleted
),
ep_inst AS (
  SELECT * FROM cur
  WHERE seq_id IS NOT NULL AND event IS NOT NULL AND seq_id IN (SELECT seq_id FROM episodes)
),
presence AS (SELECT DISTINCT seq_id, event FROM ep_inst)"""

EPISODE_N = "(SELECT count(*) FROM episodes)::DOUBLE"


def pattern_sql(ctes: str, n_expr: str, min_support: float, min_confidence: float | None = None,
                presence: str = "presence") -> str:
    """Expected-result SQL for the two-level pattern table over a (seq_id, event) presence table."""
    conf = "" if min_confidence is None else f" AND p.seq_count / greatest(a.seq_count, b.seq_count)::DOUBLE >= {min_confidence!r}"
    return f"""WITH {ctes},
singles AS (
  SELECT event, count(*) AS seq_count, count(*) / {n_expr} AS support FROM {presence} GROUP BY event
), level1 AS (SELECT * FROM singles WHERE support >= {min_support!r}),
pairs AS (
  SELECT a.event AS event_a, b.event AS event_b, count(*) AS seq_count
  FROM {presence} a JOIN {presence} b ON a.seq_id = b.seq_id AND a.event <= b.event GROUP BY 1, 2
), cands AS (
  SELECT a.event AS event_a, b.event AS event_b, coalesce(p.seq_count, 0) AS seq_count,
         a.seq_count AS ca, b.seq_count AS cb
  FROM level1 a JOIN level1 b ON a.event <= b.event
  LEFT JOIN pairs p ON p.event_a = a.event AND p.event_b = b.event
)
SELECT 1 AS level, event AS event_a, NULL AS event_b, seq_count, support, 1.0 AS confidence FROM level1
UNION ALL
SELECT 2, p.event_a, p.event_b, p.seq_count, p.seq_count / {n_expr},
       p.seq_count / greatest(p.ca, p.cb)::DOUBLE
FROM cands p JOIN level1 a ON a.event = p.event_a JOIN level1 b ON b.event = p.event_b
WHERE p.seq_count / {n_expr} >= {min_support!r}{conf}
"""
