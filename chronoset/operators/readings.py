"""Turn numeric time series into labelled intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoset.operators.ranking import dense_positions
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table


def upper_half_limits(readings: DataFrame) -> DataFrame:
    """Per kind the least value that at least half of its readings lie below (``kind``, ``limit``).

    The readings of all kinds are ranked in one distributed sort, so a kind that holds most of them spreads over
    many tasks. A kind in which more than half of the readings share the highest value has no row.
    """
    ranked = dense_positions(readings.select("kind", "value"), ["kind", "value"])
    values = ranked.groupBy("kind", "value").agg(F.min("pos").alias("at"))
    kinds = ranked.groupBy("kind").agg(F.min("pos").alias("first"), F.count("*").alias("n"))
    return values.join(kinds, "kind").where("2 * (at - first) >= n").groupBy("kind").agg(F.min("value").alias("limit"))


def exact_quantiles(readings: DataFrame, shares: list[float]) -> DataFrame:
    """Per kind and share q the least value that at least q of its readings don't exceed (``kind``, ``quantiles``).

    The values stand at known places of one distributed sort, however many readings a kind has.
    """
    ranked = dense_positions(readings.select("kind", "value"), ["kind", "value"])
    kinds = ranked.groupBy("kind").agg(F.min("pos").alias("first"), F.count("*").alias("n"))
    asked = F.array(*[F.struct(F.lit(i).alias("i"), (F.col("first") + F.greatest(F.ceil(F.col("n") * q), F.lit(1)) - 1).alias("pos")) for i, q in enumerate(shares)])
    found = kinds.select("kind", F.inline(asked)).join(ranked, ["kind", "pos"])
    return found.groupBy("kind").agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "value"))), lambda x: x["value"]).alias("quantiles"))


def state_runs(readings: DataFrame) -> DataFrame:
    """Runs of equal ``state`` within each series, from one change to the next.

    ``readings`` has ``seq_id``, ``kind``, ``state``, ``ts``, ``order_id`` and ``value``; the last three order a series.
    Returns ``seq_id``, ``kind``, ``state``, ``t_start``, ``t_end`` (the start of the next run, or the series' last
    reading) and ``n_readings``.

    A reading's place among all readings, less its place among those of its series and state, stays the same
    within a run and grows from run to run. Both places come from distributed sorts and a run's successor
    from a join on places, so no series has to fit one task.
    """
    series, order = ["seq_id", "kind"], ["ts", "order_id", "value"]
    tied = readings.groupBy(*series, "state", *order).agg(F.count("*").alias("n"))
    placed = dense_positions(dense_positions(tied, [*series, *order], out="place"), [*series, "state", *order], out="own")
    runs = placed.groupBy(*series, "state", (F.col("place") - F.col("own")).alias("_run")).agg(
        F.min("ts").alias("t_start"), F.max("ts").alias("_last"), F.sum("n").alias("n_readings"), F.min("place").alias("_first_place"), F.max("place").alias("_last_place"))
    runs = write_table(runs.drop("_run"), fresh_dir(readings.sparkSession, "state-runs"))
    following = runs.select(*series, (F.col("_first_place") - 1).alias("_last_place"), F.col("t_start").alias("_next"))
    return runs.join(following, [*series, "_last_place"], "left").select(
        *series, "state", "t_start", F.coalesce("_next", "_last").alias("t_end"), "n_readings")
