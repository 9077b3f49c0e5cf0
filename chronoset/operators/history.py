"""How each label's support looked at the end of each day, from one pass over all revisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoset.session import parts, scalar

#: Stands for "until today" where a day ends a period.
OPEN_END = date(9999, 12, 31)


def utc_date(column: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(column) / 86_400_000_000).cast("int"))


def valid_periods(log: DataFrame) -> DataFrame:
    """The days on which each revision was the current one: from ``since`` up to, but without, ``until``.

    A revision is replaced on the first day a higher one has arrived. Redelivered copies change nothing.
    """
    higher = Window.partitionBy("inst_id").orderBy("rev").rangeBetween(1, Window.unboundedFollowing)
    periods = log.repartition(parts(log), "inst_id").withColumn("since", utc_date("arrived_at")).withColumn("until", F.coalesce(F.min("since").over(higher), F.lit(OPEN_END)))
    return periods.where("not deleted and event is not null and since < until").select("seq_id", "event", "since", "until")


def support_by_day(log: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per day on which rows arrived and label: ``seq_count`` and ``support`` as the log stood, and today's ``final_count``.

    All three count episodes opened by that day. ``log`` has ``inst_id``, ``rev``, ``deleted``, ``seq_id``, ``event`` and
    ``arrived_at``; ``episodes`` has ``seq_id`` and ``opened_at``. Each episode and label is turned into the few days on
    which it starts or stops to count, so the work doesn't grow with the number of days looked back on. What is kept
    per label, and the calendar that goes to all tasks, have a row for each day at most.
    """
    opened = episodes.select("seq_id", utc_date("opened_at").alias("opened"))
    n = parts(log)
    held = valid_periods(log).repartition(n, "seq_id").join(opened.repartition(n, "seq_id"), "seq_id").withColumn("since", F.greatest("since", "opened")).where("since < until").distinct()
    earlier = Window.partitionBy("seq_id", "event").orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    apart = held.withColumn("since", F.greatest("since", F.max("until").over(earlier))).where("since < until")

    change = lambda day, now, final: F.struct(F.col(day).alias("day"), F.lit(now).alias("now"), F.lit(final).alias("final"))
    lasts = F.col("until") == OPEN_END
    changes = apart.select("event", F.inline(F.array(
        change("since", 1, 0), F.when(lasts, change("opened", 0, 1)).otherwise(change("until", -1, 0)))))
    by_day = Window.partitionBy("event").orderBy("day")
    counts = changes.groupBy("event", "day").agg(F.sum("now").alias("now"), F.sum("final").alias("final")).select(
        "event", F.col("day").alias("since"), F.coalesce(F.lead("day").over(by_day), F.lit(OPEN_END)).alias("until"),
        F.sum("now").over(by_day).alias("seq_count"), F.sum("final").over(by_day).alias("final_count"))

    dates = log.groupBy(utc_date("arrived_at").alias("day")).agg(F.lit(0).alias("n"), F.lit(True).alias("arrivals")).union(
        opened.groupBy("opened").agg(F.count("*"), F.lit(False)))
    dates = dates.groupBy("day").agg(F.sum("n").alias("n"), F.max("arrivals").alias("arrivals"))
    dates = dates.select("day", "arrivals", F.sum("n").over(Window.orderBy("day")).alias("n")).where("arrivals")
    counts = counts.where("seq_count > 0 or final_count > 0").withColumn("calendar", scalar(dates, F.collect_list(F.struct("day", "n"))))
    shown = F.filter("calendar", lambda d: (d["day"] >= F.col("since")) & (d["day"] < F.col("until")))
    return counts.select("*", F.inline(shown)).select("day", "event", "seq_count", (F.col("seq_count") / F.col("n")).alias("support"), "final_count")
