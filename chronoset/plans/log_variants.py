"""Mining the log under other views of its labels and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.functions.labels import normalize_labels, suggest_labels
from chronoset.operators import mining
from chronoset.plans.log_inputs import CURRENT_LOG_CTE, EPISODE_N, current_log, episode_count, episode_instances, pattern_sql
from chronoset.schemas import check_threshold
from chronoset.sources.tables import read_table


def _checked(min_support, min_confidence):
    check_threshold("min_support", min_support)
    check_threshold("min_confidence", min_confidence, allow_none=True)


def family_patterns(spark: SparkSession, data_dir: str, min_support: float = 0.6,
                    min_confidence: float | None = None) -> DataFrame:
    """Patterns of label families: each label replaced by its catalogue family first."""
    _checked(min_support, min_confidence)
    cat = read_table(spark, data_dir, "label_catalog").select("event", "family")
    inst = episode_instances(spark, data_dir).join(cat, "event").select(
        "seq_id", F.col("family").alias("event"))
    return mining.mine_patterns(mining.baskets(inst), episode_count(spark, data_dir),
                                min_support, min_confidence)


def mine_normalized_patterns(spark: SparkSession, data_dir: str, min_support: float = 0.6,
                             min_confidence: float | None = None) -> DataFrame:
    """Patterns after mapping dirty log labels onto catalogue labels."""
    _checked(min_support, min_confidence)
    inst = normalize_labels(episode_instances(spark, data_dir), read_table(spark, data_dir, "label_catalog"))
    return mining.mine_patterns(mining.baskets(inst), episode_count(spark, data_dir),
                                min_support, min_confidence)


def label_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw current labels that are not catalogue labels, their counts and likely meaning."""
    cur = current_log(spark, data_dir, ["event"]).filter(F.col("event").isNotNull())
    counts = cur.groupBy("event").agg(F.count(F.lit(1)).alias("n_instances"))
    sugg = suggest_labels(counts, read_table(spark, data_dir, "label_catalog"))
    return counts.join(sugg.filter(~F.col("exact")), "event").select("event", "n_instances", "suggestion")


def patterns_by_source(spark: SparkSession, data_dir: str, min_support: float = 0.3) -> DataFrame:
    """Patterns mined separately per episode source, each against its own episode count."""
    check_threshold("min_support", min_support)
    eps = read_table(spark, data_dir, "episodes").select("seq_id", "source")
    return _grouped(spark, data_dir, eps, "source", min_support)


def weekly_patterns(spark: SparkSession, data_dir: str, min_support: float = 0.3) -> DataFrame:
    """Patterns per week of episode opening (weeks start on Monday, UTC)."""
    check_threshold("min_support", min_support)
    eps = read_table(spark, data_dir, "episodes").select("seq_id", _utc_monday(F.col("opened_at")).alias("week_start"))
    return _grouped(spark, data_dir, eps, "week_start", min_support)


def _utc_monday(ts):
    """The Monday on or before the UTC date of ``ts``, whatever the session time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def _grouped(spark: SparkSession, data_dir: str, eps: DataFrame, group: str, min_support: float) -> DataFrame:
    """Mine within each group of episodes; null is a group of its own.

    Group keys are made null-safe by wrapping them in a struct, so joins on the key match
    the null group too.
    """
    key = F.struct(F.col(group).alias("g")).alias("_grp")
    eps = eps.select("seq_id", key)
    totals = eps.groupBy("_grp").agg(F.count(F.lit(1)).alias("n"))
    inst = episode_instances(spark, data_dir).join(eps, "seq_id")
    b = mining.baskets(inst, groups=["_grp"])
    out = mining.mine_patterns(b, totals, min_support, groups=["_grp"])
    return out.select(F.col("_grp.g").alias(group), *mining.PATTERN_COLUMNS)


_CATALOG_KEYS = """
cat_keys AS (
  SELECT lower(regexp_replace(nfc_normalize(event), '^\\s+|\\s+$', '', 'g')) AS k,
         CASE WHEN count(*) = 1 THEN min(event) END AS suggestion
  FROM label_catalog GROUP BY 1
)"""

# Expected-result SQL (DuckDB): family patterns at support 0.6.
FAMILY_PATTERNS_SQL = pattern_sql(
    CURRENT_LOG_CTE + """,
fam AS (SELECT DISTINCT p.seq_id, c.family AS event FROM presence p JOIN label_catalog c ON c.event = p.event)""",
    EPISODE_N, 0.6, presence="fam")

# Expected-result SQL (DuckDB): patterns after mapping labels onto the catalogue, support 0.6.
NORMALIZED_PATTERNS_SQL = pattern_sql(
    CURRENT_LOG_CTE + "," + _CATALOG_KEYS + """,
mapped AS (
  SELECT DISTINCT p.seq_id, CASE WHEN p.event IN (SELECT event FROM label_catalog) THEN p.event
                            ELSE k.suggestion END AS event
  FROM presence p
  LEFT JOIN cat_keys k ON k.k = lower(regexp_replace(nfc_normalize(p.event), '^\\s+|\\s+$', '', 'g'))
),
norm AS (SELECT * FROM mapped WHERE event IS NOT NULL)""",
    EPISODE_N, 0.6, presence="norm")

# Expected-result SQL (DuckDB): non-catalogue labels, their counts and suggestions.
LABEL_QUALITY_REPORT_SQL = f"""WITH {CURRENT_LOG_CTE}, {_CATALOG_KEYS}
SELECT c.event, count(*) AS n_instances, any_value(k.suggestion) AS suggestion
FROM cur c
LEFT JOIN cat_keys k ON k.k = lower(regexp_replace(nfc_normalize(c.event), '^\\s+|\\s+$', '', 'g'))
WHERE c.event IS NOT NULL AND c.event NOT IN (SELECT event FROM label_catalog)
GROUP BY c.event
"""


def _grouped_sql(group_expr: str, name: str, min_support: float) -> str:
    return f"""WITH {CURRENT_LOG_CTE},
grp AS (SELECT seq_id, {group_expr} AS g FROM episodes),
totals AS (SELECT g, count(*)::DOUBLE AS n FROM grp GROUP BY g),
gp AS (SELECT p.seq_id, p.event, grp.g FROM presence p JOIN grp USING (seq_id)),
singles AS (
  SELECT gp.g, event, count(*) AS seq_count FROM gp GROUP BY gp.g, event
), level1 AS (
  SELECT s.*, s.seq_count / t.n AS support FROM singles s JOIN totals t ON t.g IS NOT DISTINCT FROM s.g
  WHERE s.seq_count / t.n >= {min_support!r}
), pairs AS (
  SELECT a.g, a.event AS event_a, b.event AS event_b, count(*) AS seq_count
  FROM gp a JOIN gp b ON a.seq_id = b.seq_id AND a.event <= b.event GROUP BY 1, 2, 3
)
SELECT g AS {name}, 1 AS level, event AS event_a, NULL AS event_b, seq_count, support, 1.0 AS confidence
FROM level1
UNION ALL
SELECT p.g, 2, p.event_a, p.event_b, p.seq_count, p.seq_count / t.n,
       p.seq_count / greatest(a.seq_count, b.seq_count)::DOUBLE
FROM pairs p JOIN totals t ON t.g IS NOT DISTINCT FROM p.g
JOIN level1 a ON a.g IS NOT DISTINCT FROM p.g AND a.event = p.event_a
JOIN level1 b ON b.g IS NOT DISTINCT FROM p.g AND b.event = p.event_b
WHERE p.seq_count / t.n >= {min_support!r}
"""


# Expected-result SQL (DuckDB): per-source patterns at support 0.3.
PATTERNS_BY_SOURCE_SQL = _grouped_sql("source", "source", 0.3)

# Expected-result SQL (DuckDB): per-week patterns at support 0.3.
WEEKLY_PATTERNS_SQL = _grouped_sql("CAST(date_trunc('week', opened_at AT TIME ZONE 'UTC') AS DATE)",
                                   "week_start", 0.3)
