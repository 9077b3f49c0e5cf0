"""How long labels are active, alone and together, and where their intervals lie on a common time axis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Instances of an episode in one time slice, about.
SLICE_INSTANCES = 1000


def time_slices(instances: DataFrame, per_slice: int = SLICE_INSTANCES) -> DataFrame:
    """Cut intervals at the edges of equal time slices of their episode; adds ``slice``.

    An episode gets a slice for every ``per_slice`` instances, so most have one, and a very long one spreads over
    many tasks. Lengths add up over the pieces.
    """
    spans = instances.groupBy("seq_id").agg(F.max("t_end").alias("_end"), (F.floor(F.count("*") / per_slice) + 1).alias("_n"))
    cut = instances.join(spans, "seq_id").withColumn("_width", F.col("_end") / F.col("_n"))
    place = lambda t: F.when(F.col("_n") == 1, 0).otherwise(F.least(F.floor(F.col(t) / F.col("_width")), F.col("_n") - 1))
    cut = cut.withColumn("slice", F.explode(F.sequence(place("t_start"), place("t_end"))))
    first, last = F.col("slice") == place("t_start"), F.col("slice") == place("t_end")
    return cut.select(
        "seq_id", "slice", "event", F.when(first, F.col("t_start")).otherwise(F.col("slice") * F.col("_width")).alias("t_start"),
        F.when(last, F.col("t_end")).otherwise((F.col("slice") + 1) * F.col("_width")).alias("t_end"))


def active_pieces(instances: DataFrame, per_slice: int = SLICE_INSTANCES) -> DataFrame:
    """Pieces without overlap that cover exactly the times at which each label is active.

    In start order, an interval adds what lies beyond the latest end so far.
    """
    cut = time_slices(instances, per_slice).where("t_start < t_end").repartition("seq_id", "slice")
    earlier = Window.partitionBy("seq_id", "slice", "event").orderBy("t_start", "t_end").rowsBetween(Window.unboundedPreceding, -1)
    begun = F.greatest("t_start", F.max("t_end").over(earlier))
    return cut.withColumn("t_start", begun).where("t_start < t_end")


def pair_active_time(instances: DataFrame, per_slice: int = SLICE_INSTANCES) -> DataFrame:
    """Per pair of labels a < b: seconds with both active, with one at least, and the first as a share of the second.

    ``instances`` has ``seq_id``, ``event``, ``t_start``, ``t_end``, with 0 <= start <= end. Pairs that are never
    active together have no row.
    """
    pieces = active_pieces(instances, per_slice)
    one, two = (pieces.select("seq_id", "slice", F.col("event").alias(f"event_{x}"), F.col("t_start").alias(f"_s{x}"), F.col("t_end").alias(f"_e{x}")) for x in "ab")
    shared = F.least("_ea", "_eb") - F.greatest("_sa", "_sb")
    together = one.join(two, ["seq_id", "slice"]).where((F.col("event_a") < F.col("event_b")) & (shared > 0)).groupBy("event_a", "event_b").agg(F.sum(shared).alias("together_s"))
    alone = pieces.groupBy("event").agg(F.sum(F.col("t_end") - F.col("t_start")).alias("_s"))
    for x in "ab":
        together = together.join(alone.select(F.col("event").alias(f"event_{x}"), F.col("_s").alias(f"_{x}")), f"event_{x}")
    either = F.greatest(F.col("_a") + F.col("_b") - F.col("together_s"), F.col("together_s"))
    return together.select("event_a", "event_b", "together_s", either.alias("either_s"), (F.col("together_s") / either).alias("share"))


def cut_into_windows(intervals: DataFrame, window_us: int, begin: str = "begin_us", finish: str = "finish_us") -> DataFrame:
    """One row for each interval and time window it touches, cut to the window.

    ``begin`` and ``finish`` are microseconds since 1970; windows start at multiples of ``window_us`` and exclude
    their end. An interval belongs to the window of its begin and to later ones that start before its finish. Both
    columns are replaced by ``window_us``, ``t_start`` and ``t_end``, in seconds from the window's start.
    """
    place = lambda t: F.expr(f"({t} - pmod({t}, {window_us})) div {window_us}")
    last = F.greatest(place(f"({finish} - 1)"), place(begin))
    start = F.col("_window") * F.lit(window_us)
    seconds = lambda us: us / F.lit(1_000_000.0)
    rows = intervals.withColumn("_window", F.explode(F.sequence(place(begin), last)))
    return rows.select(
        *[c for c in intervals.columns if c not in (begin, finish)], start.alias("window_us"),
        seconds(F.greatest(F.col(begin), start) - start).alias("t_start"),
        seconds(F.least(F.col(finish), start + F.lit(window_us)) - start).alias("t_end"))
