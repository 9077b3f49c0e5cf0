"""Jobs that look into how episodes run: activity, precursors, missing labels, a common time axis, plain readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoset.operators import coverage, history, itemsets, precursors, readings, rules
from chronoset.plans.log_inputs import CURRENT_LOG_CTE, EPISODE_N, current_log, episode_baskets, episode_count, episode_instances
from chronoset.schemas import check_threshold
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table
from chronoset.sources.tables import read_table


def _timed_instances(spark: SparkSession, data_dir: str, *of_episode: str) -> DataFrame:
    """Current instances whose interval lies within its episode's time axis, with columns of the episode."""
    log = current_log(spark, data_dir, ["inst_id", "seq_id", "event", "t_start", "t_end"]).where("event is not null and seq_id is not null")
    episodes = read_table(spark, data_dir, "episodes").select("seq_id", "horizon", *of_episode)
    valid = "0 <= t_start and t_start <= t_end and t_end <= horizon and not isnan(t_start) and not isnan(t_end)"
    return log.join(episodes, "seq_id").where(valid).drop("rev", "horizon")


def pair_active_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each two labels are active at the same time, in seconds and as a share of the time either is.

    Support can't tell two labels that run side by side from two that merely occur in the same episodes.
    """
    return coverage.pair_active_time(_timed_instances(spark, data_dir).select("seq_id", "event", "t_start", "t_end"))


def timeline_sequences(spark: SparkSession, data_dir: str, window_s: int = 3600) -> DataFrame:
    """Each source's instances on one continuous time axis, cut into equal windows.

    A source and window make a sequence for the miner that doesn't depend on where episodes begin.
    """
    opened = F.unix_micros("opened_at")
    at = lambda t: opened + F.round(F.col(t) * 1_000_000).cast("bigint")
    rows = _timed_instances(spark, data_dir, "source", "opened_at").select(
        "source", "inst_id", "event", at("t_start").alias("begin_us"), at("t_end").alias("finish_us"))
    cut = coverage.cut_into_windows(rows, window_s * 1_000_000)
    return cut.select("source", F.timestamp_micros("window_us").alias("window_start"), "inst_id", "event", "t_start", "t_end")


def severe_event_precursors(spark: SparkSession, data_dir: str, window_s: float = 60, min_severity: int = 4) -> DataFrame:
    """Labels that start shortly before severe ones more often than before instances in general.

    Starts count in whole milliseconds; ends play no part.
    """
    log = episode_instances(spark, data_dir, ["t_start"]).where("t_start >= 0 and not isnan(t_start)")
    # Beyond 285 years every start counts as one moment, so an infinite one has a place too.
    starts = log.select("seq_id", "event", F.round(F.least("t_start", F.lit(9e9)) * 1000).cast("bigint").alias("t_ms"))
    severe = read_table(spark, data_dir, "label_catalog").where(F.col("severity") >= min_severity)
    return precursors.precursors(starts, severe, round(window_s * 1000))


def missing_expected_events(spark: SparkSession, data_dir: str, min_support: float = 0.05, min_confidence: float = 0.6) -> DataFrame:
    """Episodes that lack a label which the labels they hold make likely: unusual runs, or lost records."""
    check_threshold("min_support", min_support)
    b = episode_baskets(spark, data_dir)
    return rules.broken_rules(b, rules.directed_rules(b, episode_count(spark, data_dir), min_support, min_confidence))


def series_to_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn readings into labelled intervals: per user and event type, the runs of high and of low values.

    A value is high if at least half of its event type's readings are smaller. Readings that are equal
    in every column count once; those without a user, time, type or proper value don't count.
    """
    events = read_table(spark, data_dir, "events").where(
        "user_id is not null and ts is not null and event_type is not null and value is not null and not isnan(value)").distinct()
    found = events.select(F.col("user_id").alias("seq_id"), F.col("event_type").alias("kind"), "ts", F.col("event_id").alias("order_id"), "value")
    limits = readings.upper_half_limits(found)
    state = F.when(F.col("value") >= F.col("limit"), "high").otherwise("low")
    runs = readings.state_runs(found.join(limits, "kind", "left").withColumn("state", state).drop("limit"))
    return runs.select("seq_id", F.concat_ws(":", "kind", "state").alias("event"), "t_start", "t_end", "n_readings")


def unusual_durations(spark: SparkSession, data_dir: str, factor: float = 3) -> DataFrame:
    """Instances that last far longer than is usual for their label: stuck states and missed end signals.

    Durations count in whole milliseconds. The limit is the label's upper quartile plus ``factor`` times the range
    between its quartiles.
    """
    duration = F.round((F.col("t_end") - F.col("t_start")) * 1000).cast("bigint")
    rows = _timed_instances(spark, data_dir).select("inst_id", "seq_id", "event", duration.alias("duration_ms"))
    usual = readings.exact_quantiles(rows.select(F.col("event").alias("kind"), F.col("duration_ms").alias("value")), [0.25, 0.5, 0.75])
    low, middle, high = (F.col("quantiles")[i] for i in range(3))
    limits = usual.select(F.col("kind").alias("event"), middle.alias("usual_ms"), (high + F.lit(float(factor)) * (high - low)).alias("limit_ms"))
    return rows.join(limits, "event").where("duration_ms > limit_ms").select("inst_id", "seq_id", "event", "duration_ms", "usual_ms", "limit_ms")


def support_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label's support as the log showed it at the end of each day, beside today's count.

    It shows how long results take to settle: late rows make early counts too low, later revisions and tombstones
    may have made them too high.
    """
    log = read_table(spark, data_dir, "interval_log").select("inst_id", "rev", "deleted", "seq_id", "event", "arrived_at")
    return history.support_by_day(log, read_table(spark, data_dir, "episodes").select("seq_id", "opened_at"))


def forecast_open_episodes(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For each episode still running, the ``k`` labels most likely to start next and how soon.

    What followed the label of its last instance in closed episodes decides.
    """
    log = current_log(spark, data_dir, ["inst_id", "seq_id", "event", "t_start"])
    log = log.where("seq_id is not null and event is not null and t_start >= 0 and t_start < double('infinity')")
    status = read_table(spark, data_dir, "episodes").where("status in ('open', 'closed')").select("seq_id", "status")
    log = log.join(status, "seq_id")
    following = following_labels(log.where("status = 'closed'"), k)
    last = log.where("status = 'open'").groupBy("seq_id").agg(F.max(F.struct("t_start", "event", "inst_id"))["event"].alias("last_event"))
    return last.join(following, "last_event").select("seq_id", "rank", "last_event", "next_event", "share", "wait_s")


def following_labels(log: DataFrame, k: int) -> DataFrame:
    """Per label the ``k`` labels that follow it most often, with their share and the median wait (the lower of two)."""
    order = Window.partitionBy("seq_id").orderBy("t_start", "event", "inst_id")
    steps = log.select(F.col("event").alias("last_event"), F.lead("event").over(order).alias("next_event"),
                       (F.lead("t_start").over(order) - F.col("t_start")).alias("wait_s")).where("next_event is not null")
    counts = steps.groupBy("last_event", "next_event").agg(F.count("*").alias("n"), F.expr("percentile_disc(0.5) within group (order by wait_s)").alias("wait_s"))
    label = Window.partitionBy("last_event")
    ranked = counts.withColumn("share", F.col("n") / F.sum("n").over(label)).withColumn("rank", F.row_number().over(label.orderBy(F.col("n").desc(), "next_event")))
    return ranked.where(F.col("rank") <= k).drop("n")


def aborted_episode_patterns(spark: SparkSession, data_dir: str, min_support: float = 0.15) -> DataFrame:
    """Label sets and how much more common they are in aborted episodes than in closed ones.

    A set is listed if it reaches ``min_support`` in either; chi2 tells how clearly the two differ.
    """
    check_threshold("min_support", min_support)
    episodes = read_table(spark, data_dir, "episodes").where("status in ('aborted', 'closed')").select("seq_id", "status")
    b = write_table(episode_baskets(spark, data_dir).join(episodes, "seq_id"), fresh_dir(spark, "finished-episodes"))
    total = {s: episodes.where(F.col("status") == s).count() for s in ("aborted", "closed")}
    sets = None
    for s, n in total.items():
        if n:
            found = itemsets.frequent_itemsets(b.where(F.col("status") == s).drop("status"), F.lit(n), min_support).select("events")
            sets = found if sets is None else sets.union(found)
    if sets is None:
        sets = spark.createDataFrame([], "events array<string>")
    counts = rules.set_counts(b, sets.distinct(), "status", list(total))
    a, c = (F.lit(float(total[s])) for s in ("aborted", "closed"))
    held = F.col("n_aborted") + F.col("n_closed")
    share = lambda s: (F.col(f"n_{s}") / F.nullif(F.lit(total[s]), F.lit(0))).alias(f"share_{s}")
    chi2 = F.try_divide((a + c) * F.pow(F.col("n_aborted") * c - F.col("n_closed") * a, 2), a * c * held * (a + c - held))
    return counts.select("events", "n_aborted", "n_closed", share("aborted"), share("closed"), chi2.alias("chi2"))


_TIMED = f"""{CURRENT_LOG_CTE},
timed AS (
  SELECT c.*, e.source, e.opened_at FROM ep_inst c JOIN episodes e USING (seq_id)
  WHERE isfinite(t_start) AND isfinite(t_end) AND 0 <= t_start AND t_start <= t_end AND t_end <= horizon
)"""

# Expected-result SQL (DuckDB): joint activity, by testing every label on every stretch between two boundaries.
PAIR_ACTIVE_TIME_SQL = f"""WITH {_TIMED},
edges AS (SELECT seq_id, t_start AS t FROM timed UNION SELECT seq_id, t_end FROM timed),
stretches AS (SELECT seq_id, t AS a, lead(t) OVER (PARTITION BY seq_id ORDER BY t) AS b FROM edges),
active AS (
  SELECT DISTINCT s.seq_id, s.a, s.b - s.a AS len, i.event
  FROM stretches s JOIN timed i ON i.seq_id = s.seq_id AND i.t_start <= s.a AND i.t_end >= s.b WHERE s.b > s.a
),
alone AS (SELECT event, sum(len) AS s FROM active GROUP BY 1),
shared AS (
  SELECT x.event AS event_a, y.event AS event_b, sum(x.len) AS together_s
  FROM active x JOIN active y ON x.seq_id = y.seq_id AND x.a = y.a AND x.event < y.event GROUP BY 1, 2
)
SELECT event_a, event_b, together_s, p.s + q.s - together_s AS either_s, together_s / (p.s + q.s - together_s) AS share
FROM shared JOIN alone p ON p.event = event_a JOIN alone q ON q.event = event_b
"""

# Expected-result SQL (DuckDB): instances per aligned hour, over every hour that could hold a piece.
TIMELINE_SEQUENCES_SQL = f"""WITH {_TIMED},
placed AS (
  SELECT source, inst_id, event, epoch_us(opened_at) + round(t_start * 1000000)::BIGINT AS a,
         epoch_us(opened_at) + round(t_end * 1000000)::BIGINT AS b FROM timed
),
cut AS (SELECT *, unnest(range(a // 3600000000, b // 3600000000 + 1)) * 3600000000 AS w FROM placed)
SELECT source, make_timestamp(w) AS window_start, inst_id, event,
       (greatest(a, w) - w) / 1000000 AS t_start, (least(b, w + 3600000000) - w) / 1000000 AS t_end
FROM cut WHERE w <= a OR w < b
"""

# Expected-result SQL (DuckDB): precursors within 60 seconds of labels of severity 4, over all pairs of instances.
SEVERE_EVENT_PRECURSORS_SQL = f"""WITH {CURRENT_LOG_CTE},
starts AS (
  SELECT inst_id, seq_id, event, round(least(t_start, 9e9) * 1000)::BIGINT AS t FROM ep_inst
  WHERE t_start >= 0 AND (isfinite(t_start) OR isinf(t_start))
),
hits AS (
  SELECT DISTINCT y.inst_id, y.event AS f, x.event AS a
  FROM starts y JOIN starts x ON x.seq_id = y.seq_id AND x.t < y.t AND x.t >= y.t - 60000
),
counts AS (SELECT f, a, count(*) AS n FROM hits GROUP BY 1, 2),
base AS (SELECT a, sum(n) / (SELECT count(*) FROM starts) AS share FROM counts GROUP BY 1),
own AS (SELECT event, count(*) AS n FROM starts GROUP BY 1)
SELECT f AS severe_event, c.a AS event, c.n AS n_preceded, c.n / own.n AS share, base.share AS base_share, c.n / own.n / base.share AS lift
FROM counts c JOIN own ON own.event = f JOIN base ON base.a = c.a
WHERE f <> c.a AND f IN (SELECT event FROM label_catalog WHERE severity >= 4)
"""

# Expected-result SQL (DuckDB): broken rules at support 0.05 and confidence 0.6.
MISSING_EXPECTED_EVENTS_SQL = f"""WITH {CURRENT_LOG_CTE},
singles AS (SELECT event, count(*) AS n FROM presence GROUP BY 1),
pairs AS (
  SELECT a.event AS a, b.event AS b, count(*) AS n
  FROM presence a JOIN presence b ON a.seq_id = b.seq_id AND a.event <> b.event GROUP BY 1, 2
),
rules AS (
  SELECT a, b, pairs.n / singles.n AS confidence FROM pairs JOIN singles ON event = a
  WHERE pairs.n / {EPISODE_N} >= 0.05 AND pairs.n / singles.n >= 0.6
),
broken AS (
  SELECT p.seq_id, r.* FROM presence p JOIN rules r ON r.a = p.event
  WHERE NOT EXISTS (SELECT 1 FROM presence q WHERE q.seq_id = p.seq_id AND q.event = r.b)
)
SELECT seq_id, b AS missing_event, a AS because_event, confidence, count(*) OVER (PARTITION BY seq_id, b) AS n_rules
FROM broken QUALIFY row_number() OVER (PARTITION BY seq_id, b ORDER BY confidence DESC, a) = 1
"""

# Expected-result SQL (DuckDB): runs of high and low readings.
SERIES_TO_INTERVALS_SQL = """WITH readings AS (
  SELECT DISTINCT * FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL AND (isfinite(value) OR isinf(value))
),
ranked AS (
  SELECT *, CASE WHEN 2 * (rank() OVER (PARTITION BY event_type ORDER BY value) - 1) >= count(*) OVER (PARTITION BY event_type)
                 THEN 'high' ELSE 'low' END AS state FROM readings
),
marked AS (
  SELECT *, state IS DISTINCT FROM lag(state) OVER w AS new FROM ranked
  WINDOW w AS (PARTITION BY user_id, event_type ORDER BY ts, event_id, value, props)
),
numbered AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY user_id, event_type ORDER BY ts, event_id, value, props ROWS UNBOUNDED PRECEDING) AS run FROM marked
),
runs AS (SELECT user_id, event_type, state, run, min(ts) AS a, max(ts) AS b, count(*) AS n FROM numbered GROUP BY ALL)
SELECT user_id AS seq_id, event_type || ':' || state AS event, a AS t_start,
       coalesce(lead(a) OVER (PARTITION BY user_id, event_type ORDER BY run), b) AS t_end, n AS n_readings FROM runs
"""

# Expected-result SQL (DuckDB): instances beyond the upper quartile plus three times the range between quartiles.
UNUSUAL_DURATIONS_SQL = f"""WITH {_TIMED},
lasting AS (SELECT inst_id, seq_id, event, round((t_end - t_start) * 1000)::BIGINT AS d FROM timed),
usual AS (SELECT event, quantile_disc(d, 0.25) AS a, quantile_disc(d, 0.5) AS b, quantile_disc(d, 0.75) AS c FROM lasting GROUP BY 1)
SELECT inst_id, seq_id, event, d AS duration_ms, b AS usual_ms, (c + 3 * (c - a))::DOUBLE AS limit_ms
FROM lasting JOIN usual USING (event) WHERE d > c + 3 * (c - a)
"""

# Expected-result SQL (DuckDB): the three labels that most often follow an open episode's last one.
FORECAST_OPEN_EPISODES_SQL = f"""WITH {CURRENT_LOG_CTE},
placed AS (
  SELECT seq_id, status, event, t_start, lead(event) OVER w AS next_event, lead(t_start) OVER w - t_start AS wait
  FROM ep_inst JOIN episodes USING (seq_id) WHERE isfinite(t_start) AND t_start >= 0
  WINDOW w AS (PARTITION BY seq_id ORDER BY t_start, event, inst_id)
),
steps AS (
  SELECT event, next_event, count(*) AS n, quantile_disc(wait, 0.5) AS wait_s FROM placed
  WHERE status = 'closed' AND next_event IS NOT NULL GROUP BY 1, 2
),
ranked AS (
  SELECT *, n / sum(n) OVER (PARTITION BY event) AS share, row_number() OVER (PARTITION BY event ORDER BY n DESC, next_event) AS rank FROM steps
)
SELECT p.seq_id, r.rank, p.event AS last_event, r.next_event, r.share, r.wait_s
FROM placed p JOIN ranked r USING (event) WHERE p.status = 'open' AND p.next_event IS NULL AND r.rank <= 3
"""

# Expected-result SQL (DuckDB): the log is resolved anew for every day.
SUPPORT_HISTORY_SQL = f"""WITH {CURRENT_LOG_CTE},
days AS (SELECT DISTINCT arrived_at::DATE AS day FROM interval_log),
as_of AS (
  SELECT day, inst_id, arg_max_null(seq_id, rev) AS seq_id, arg_max_null(event, rev) AS event, max(rev) AS rev,
         arg_max(deleted, rev) AS deleted
  FROM days JOIN interval_log ON arrived_at::DATE <= day GROUP BY 1, 2
),
shown AS (
  SELECT day, event, count(DISTINCT seq_id) AS n FROM as_of JOIN episodes USING (seq_id)
  WHERE NOT deleted AND event IS NOT NULL AND opened_at::DATE <= day GROUP BY 1, 2
),
final AS (
  SELECT day, event, count(*) AS n FROM presence JOIN episodes USING (seq_id) JOIN days ON opened_at::DATE <= day GROUP BY 1, 2
)
SELECT day, event, coalesce(shown.n, 0) AS seq_count,
       coalesce(shown.n, 0) / (SELECT count(*) FROM episodes WHERE opened_at::DATE <= day) AS support, coalesce(final.n, 0) AS final_count
FROM shown FULL JOIN final USING (day, event)
"""
