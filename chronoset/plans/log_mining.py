"""Mining jobs over the ingest log: patterns, supports, candidates, previews, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.operators import mining
from chronoset.plans.log_inputs import CURRENT_LOG_CTE, EPISODE_N, episode_baskets, episode_count, pattern_sql
from chronoset.schemas import check_threshold
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table


def mine_log_patterns(spark: SparkSession, data_dir: str, min_support: float = 0.6,
                      min_confidence: float | None = None, out_dir: str | None = None) -> DataFrame:
    """Frequent events and pairs of the log's current state over all episodes.

    Thresholds outside [0, 1] are rejected before any work. Revisions and tombstones are
    resolved first; the two-level table is written to ``out_dir`` (replacing it, so a rerun
    gives the same table) and returned as read back.
    """
    check_threshold("min_support", min_support)
    check_threshold("min_confidence", min_confidence, allow_none=True)
    patterns = mining.mine_patterns(episode_baskets(spark, data_dir), episode_count(spark, data_dir),
                                    min_support, min_confidence)
    return write_table(patterns, out_dir or fresh_dir(spark, "log_patterns"))


def event_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label's episode count and support, without a threshold."""
    return mining.event_support(episode_baskets(spark, data_dir), episode_count(spark, data_dir)).select(
        "event", "seq_count", "support")


def pair_support(spark: SparkSession, data_dir: str, min_support: float = 0.6) -> DataFrame:
    """Support of every co-occurring pair of level-1 labels; no test on the pair itself."""
    check_threshold("min_support", min_support)
    b = episode_baskets(spark, data_dir)
    n = episode_count(spark, data_dir)
    level1 = mining.frequent_events(b, n, min_support)
    pairs = mining.pair_counts(b, labels=level1)
    return mining.score_pairs(pairs, level1, n).select("event_a", "event_b", "seq_count", "support")


def candidate_pairs(spark: SparkSession, data_dir: str, min_support: float = 0.6) -> DataFrame:
    """The F(F+1)/2 ordered pairs of level-1 labels that level-2 mining must score."""
    check_threshold("min_support", min_support)
    b = episode_baskets(spark, data_dir)
    level1 = mining.frequent_events(b, episode_count(spark, data_dir), min_support)
    return mining.candidate_pairs(level1)


def preview_patterns(spark: SparkSession, data_dir: str, min_support: float = 0.6,
                     n: int = 20) -> DataFrame:
    """The first ``n`` level-2 patterns, best supported first, ties by label."""
    check_threshold("min_support", min_support)
    b = episode_baskets(spark, data_dir)
    level2 = mining.frequent_pairs(b, episode_count(spark, data_dir), min_support)
    return mining.preview_patterns(level2, n).select(
        "pos", "event_a", "event_b", "seq_count", "support", "confidence")


def threshold_profile(spark: SparkSession, data_dir: str, steps: int = 20) -> DataFrame:
    """Frequent label and pair counts at support thresholds 0, 1/steps, ..., 1."""
    return mining.threshold_profile(episode_baskets(spark, data_dir), episode_count(spark, data_dir), steps)


# Expected-result SQL (DuckDB) for the two-level pattern table at the default thresholds.
LOG_PATTERNS_SQL = pattern_sql(CURRENT_LOG_CTE, EPISODE_N, 0.6)

# Expected-result SQL (DuckDB): every label's episode count and support.
EVENT_SUPPORT_SQL = f"""WITH {CURRENT_LOG_CTE}
SELECT event, count(*) AS seq_count, count(*) / {EPISODE_N} AS support FROM presence GROUP BY event
"""

_SINGLES = f"""singles AS (
  SELECT event, count(*) AS seq_count, count(*) / {EPISODE_N} AS support FROM presence GROUP BY event
), pairs AS (
  SELECT a.event AS event_a, b.event AS event_b, count(*) AS seq_count,
         count(*) / {EPISODE_N} AS support
  FROM presence a JOIN presence b ON a.seq_id = b.seq_id AND a.event <= b.event GROUP BY 1, 2
)"""

# Expected-result SQL (DuckDB): support of co-occurring pairs of labels at support >= 0.6.
PAIR_SUPPORT_SQL = f"""WITH {CURRENT_LOG_CTE}, {_SINGLES}
SELECT p.event_a, p.event_b, p.seq_count, p.support FROM pairs p
JOIN singles a ON a.event = p.event_a AND a.support >= 0.6
JOIN singles b ON b.event = p.event_b AND b.support >= 0.6
"""

# Expected-result SQL (DuckDB): candidate pairs of level-1 labels at support 0.6.
CANDIDATE_PAIRS_SQL = f"""WITH {CURRENT_LOG_CTE}, {_SINGLES}
SELECT a.event AS event_a, b.event AS event_b FROM singles a JOIN singles b
  ON a.event <= b.event WHERE a.support >= 0.6 AND b.support >= 0.6
"""

# Expected-result SQL (DuckDB): the first 20 level-2 patterns at support 0.6.
PREVIEW_PATTERNS_SQL = f"""WITH {CURRENT_LOG_CTE}, {_SINGLES},
level2 AS (
  SELECT p.event_a, p.event_b, p.seq_count, p.support,
         p.seq_count / greatest(a.seq_count, b.seq_count)::DOUBLE AS confidence
  FROM pairs p JOIN singles a ON a.event = p.event_a JOIN singles b ON b.event = p.event_b
  WHERE p.support >= 0.6 AND a.support >= 0.6 AND b.support >= 0.6
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY support DESC, event_a, event_b)::INT AS pos,
         event_a, event_b, seq_count, support, confidence FROM level2
) WHERE pos <= 20
"""

# Expected-result SQL (DuckDB): labels and pairs passing each threshold k/20.
THRESHOLD_PROFILE_SQL = f"""WITH {CURRENT_LOG_CTE}, {_SINGLES},
grid AS (SELECT k / 20.0 AS min_support FROM range(0, 21) t(k))
SELECT g.min_support,
  (SELECT count(*) FROM singles s WHERE s.support >= g.min_support) AS n_events,
  (SELECT count(*) FROM singles a JOIN singles b ON a.event <= b.event
     LEFT JOIN pairs p ON p.event_a = a.event AND p.event_b = b.event
   WHERE a.support >= g.min_support AND b.support >= g.min_support
     AND coalesce(p.support, 0.0) >= g.min_support) AS n_pairs
FROM grid g
"""


def pair_lift(spark: SparkSession, data_dir: str, min_support: float = 0.01) -> DataFrame:
    """Lift and directional rule confidences of label pairs over the log's episodes."""
    return mining.pair_lift(episode_baskets(spark, data_dir), episode_count(spark, data_dir), min_support)


# Expected-result SQL (DuckDB): lift and rule confidences of pairs at support 0.01.
PAIR_LIFT_SQL = f"""WITH {CURRENT_LOG_CTE}, {_SINGLES}
SELECT p.event_a, p.event_b, p.seq_count, p.support, p.support / (a.support * b.support) AS lift,
       p.seq_count / a.seq_count::DOUBLE AS confidence_a_to_b,
       p.seq_count / b.seq_count::DOUBLE AS confidence_b_to_a
FROM pairs p JOIN singles a ON a.event = p.event_a JOIN singles b ON b.event = p.event_b
WHERE p.event_a < p.event_b AND p.support >= 0.01
"""
