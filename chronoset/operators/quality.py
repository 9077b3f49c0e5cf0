"""Data-quality checks on the ingest log: validation, orphans, lateness, copies, overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table

# Validation rules in the order they are tested; the first that fails names the status.
RULES = ["null_seq", "unknown_seq", "null_event", "unknown_event", "bad_start", "null_end", "bad_end"]


def validate_revisions(revisions: DataFrame, episodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``status``: the first failing rule of ``RULES``, else 'ok'.

    ``revisions`` holds one row per (inst_id, rev). Labels must equal a catalogue label
    exactly.
    """
    eps = episodes.select("seq_id", F.col("horizon").alias("_horizon"), F.lit(True).alias("_is_episode"))
    labels = catalog.select("event", F.lit(True).alias("_known")).dropDuplicates(["event"])
    j = revisions.join(eps, "seq_id", "left").join(labels, "event", "left")
    t0, t1 = F.col("t_start"), F.col("t_end")
    status = (
        F.when(F.col("seq_id").isNull(), "null_seq")
        .when(F.col("_is_episode").isNull(), "unknown_seq")
        .when(F.col("event").isNull(), "null_event")
        .when(F.col("_known").isNull(), "unknown_event")
        .when(F.isnan(t0) | (t0 < 0), "bad_start")
        .when(t1.isNull(), "null_end")
        .when(F.isnan(t1) | (t1 < t0) | (t1 > F.col("_horizon")), "bad_end")
        .otherwise("ok")
    )
    return j.withColumn("status", status).drop("_horizon", "_is_episode", "_known")


def orphan_instances(instances: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per non-null seq_id that is no episode: the number of its instances."""
    return (
        instances.filter(F.col("seq_id").isNotNull())
        .join(episodes.select("seq_id"), "seq_id", "left_anti")
        .groupBy("seq_id").agg(F.count(F.lit(1)).alias("n_instances"))
    )


def late_arrivals(revisions: DataFrame, episodes: DataFrame, max_delay_s: float = 3600.0) -> DataFrame:
    """First revisions that arrived more than ``max_delay_s`` after their interval ended.

    Lateness is measured from the episode's opening plus ``t_end`` seconds.
    """
    j = revisions.filter(
        (F.col("rev") == 1) & F.col("t_end").isNotNull() & ~F.isnan("t_end")
    ).join(episodes.select("seq_id", "opened_at"), "seq_id")
    lateness = (F.unix_micros("arrived_at") - F.unix_micros("opened_at")) / F.lit(1e6) - F.col("t_end")
    return j.select("inst_id", "seq_id", lateness.alias("lateness_s")).filter(
        F.col("lateness_s") > F.lit(float(max_delay_s)))


def duplicate_deliveries(log: DataFrame) -> DataFrame:
    """Record revisions delivered more than once, with their number of copies."""
    return log.groupBy("inst_id", "rev").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


_SCAN = ("kind string, part int, seq_id long, event string, n long, n_overlaps long, "
         "first_start double, last_seq long, last_event string, last_end double")


def _partition_scan():
    # Built inside a function so it ships by value to the Python workers.
    import numpy as np
    import pandas as pd

    def scan(batches):
        """Per partition: one 'group' row per (seq_id, event) with its instances and the
        overlaps between neighbours inside the partition, and one 'edge' row with the
        partition's first and last rows."""
        parts = list(batches)
        if not parts:
            return
        pdf = pd.concat(parts, ignore_index=True)
        if pdf.empty:
            return
        seq, ev = pdf["seq_id"].to_numpy(), pdf["event"].to_numpy(dtype=object)
        same = np.zeros(len(pdf), dtype=bool)
        same[1:] = (seq[1:] == seq[:-1]) & (ev[1:] == ev[:-1])
        over = np.zeros(len(pdf), dtype=np.int64)
        over[1:] = same[1:] & (pdf["t_start"].to_numpy()[1:] < pdf["t_end"].to_numpy()[:-1])
        groups = pd.DataFrame({"seq_id": seq, "event": ev, "n": 1, "n_overlaps": over}).groupby(
            ["seq_id", "event"], sort=False, as_index=False).sum()
        groups["kind"] = "group"
        first, last = pdf.iloc[0], pdf.iloc[-1]
        edge = pd.DataFrame({"kind": ["edge"], "part": [int(first["_part"])], "seq_id": [first["seq_id"]],
                             "event": [first["event"]], "first_start": [first["t_start"]],
                             "last_seq": [last["seq_id"]], "last_event": [last["event"]],
                             "last_end": [last["t_end"]]}).astype({"part": "Int64", "last_seq": "Int64"})
        groups = groups.assign(**{c: pd.array([None] * len(groups), "Int64") for c in ("part", "last_seq")})
        yield pd.concat([groups, edge], ignore_index=True)

    return scan


def self_overlaps(instances: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Per (seq_id, event): instances and consecutive overlaps in (t_start, t_end) order.

    Only well-formed intervals take part. Touching intervals do not overlap.

    The rows are range partitioned and sorted on (seq_id, event, t_start, t_end), so a
    label with a large share of all rows is spread over several tasks. Each task compares
    neighbouring rows of its partition; the only neighbours it cannot see are the last row
    of the previous non-empty partition, which a one-row-per-partition table of partition
    edges supplies.
    """
    ok = instances.filter(
        F.col("seq_id").isNotNull() & F.col("event").isNotNull()
        & F.col("t_start").isNotNull() & F.col("t_end").isNotNull()
        & ~F.isnan("t_start") & ~F.isnan("t_end") & (F.col("t_start") <= F.col("t_end"))
    ).select("seq_id", "event", "t_start", "t_end")
    n = num_partitions or int(ok.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["seq_id", "event", "t_start", "t_end"]
    ranged = ok.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn(
        "_part", F.spark_partition_id())
    # One pass writes both kinds of rows, so group partials and partition edges come from
    # the same partitioning by construction.
    scanned = write_table(ranged.mapInPandas(_partition_scan(), _SCAN), fresh_dir(ok.sparkSession, "overlap_scan"))
    inner = scanned.filter(F.col("kind") == "group").select("seq_id", "event", "n", "n_overlaps")
    edge = scanned.filter(F.col("kind") == "edge").select(
        "part", F.col("seq_id").alias("first_seq"), F.col("event").alias("first_event"), "first_start",
        "last_seq", "last_event", "last_end")
    prev = Window.orderBy("part")
    seams = edge.select(
        "first_seq", "first_event", "first_start",
        F.lag("last_seq").over(prev).alias("p_seq"), F.lag("last_event").over(prev).alias("p_event"),
        F.lag("last_end").over(prev).alias("p_end"),
    ).filter((F.col("first_seq") == F.col("p_seq")) & (F.col("first_event") == F.col("p_event"))
             & (F.col("first_start") < F.col("p_end")))
    fixes = seams.select(F.col("first_seq").alias("seq_id"), F.col("first_event").alias("event"),
                         F.lit(0).cast("long").alias("n"), F.lit(1).cast("long").alias("n_overlaps"))
    return (
        inner.unionByName(fixes)
        .groupBy("seq_id", "event")
        .agg(F.sum("n").cast("bigint").alias("n_instances"), F.sum("n_overlaps").cast("bigint").alias("n_overlaps"))
        .filter(F.col("n_overlaps") > 0)
    )
