"""Streaming jobs over the ingest log: dedup, current state, supports, assembly, monitor."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoset.operators import mining, sequences
from chronoset.plans.log_inputs import CURRENT_LOG_CTE, EPISODE_N
from chronoset.schemas import INTERVAL_LOG
from chronoset.session import fresh_dir, scalar
from chronoset.sources.tables import read_table, table_glob
from chronoset.streaming.runner import batch_sink, latest_by_key, read_arriving, read_sink, run_available

RECORD = T.StructType([f for f in INTERVAL_LOG.fields if f.name != "origin"])


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The log as a file stream with the declared schema, oldest files first."""
    return read_arriving(spark, INTERVAL_LOG, path, max_files_per_trigger).select(*RECORD.fieldNames())


def batch_top_revisions(batch: DataFrame) -> DataFrame:
    """Per inst_id, its highest revision in ``batch``; a tombstone is kept like any revision."""
    fields = [c for c in RECORD.fieldNames() if c != "inst_id"]
    top = Window.partitionBy("inst_id").orderBy(*[F.col(c).desc() for c in fields])
    return batch.withColumn("_rk", F.row_number().over(top)).filter(F.col("_rk") == 1).select(*RECORD.fieldNames())


def _dirs(spark: SparkSession, name: str, work_dir: str | None) -> tuple[str, str]:
    base = work_dir or fresh_dir(spark, name)
    return os.path.join(base, "sink"), os.path.join(base, "checkpoint")


def maintain_current_state(spark: SparkSession, source: str, work_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the revision-resolving stream and return the current instances it maintains.

    Copies and revisions that arrive after a newer one change nothing.
    """
    sink, checkpoint = _dirs(spark, "current_state_stream", work_dir)
    store = batch_sink(sink)
    run_available(read_log_stream(spark, source, max_files_per_trigger),
                  lambda batch, batch_id: store(batch_top_revisions(batch), batch_id), checkpoint)
    rows = read_sink(spark, sink, RECORD)
    latest = latest_by_key(rows, ["inst_id"], order="rev")
    return latest.filter(~F.col("deleted")).drop("deleted", "batch_id")


def new_records_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function that stores the record revisions which no earlier batch has stored.

    What is stored is also what later batches are compared with, so nothing has to stay in memory between them.
    """
    store = batch_sink(path)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates(["inst_id", "rev"])
        if batch_id > 0:
            seen = read_sink(batch.sparkSession, path, batch.select("inst_id", "rev").schema).filter(F.col("batch_id") < batch_id)
            seen = seen.select(F.col("inst_id").alias("_inst_id"), F.col("rev").alias("_rev"))
            new = new.join(seen, F.col("inst_id").eqNullSafe(F.col("_inst_id")) & F.col("rev").eqNullSafe(F.col("_rev")), "left_anti")
        store(new, batch_id)

    return write


def stream_dedup_instances(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           source: str | None = None) -> DataFrame:
    """Each record revision passed on exactly once (redelivered copies dropped), in any order of files."""
    sink, checkpoint = _dirs(spark, "dedup_stream", work_dir)
    run_available(read_log_stream(spark, source or table_glob(data_dir, "interval_log")), new_records_sink(sink), checkpoint)
    return read_sink(spark, sink, RECORD).drop("batch_id")


def maintain_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                    source: str | None = None) -> dict[str, DataFrame]:
    """Keep label and pair episode counts up to date as log files arrive.

    Each micro-batch is merged into a count store (see ``operators.refresh``): only the
    episodes its rows touch are re-derived, and their change is added to the stored
    counts. A replayed batch finds its rows already merged and adds nothing, so a restart
    on the same checkpoint neither loses nor double-counts a batch; late rows are merged
    like any other.
    """
    from chronoset.operators.refresh import refresh_counts, stored_counts

    base = work_dir or fresh_dir(spark, "count_stream")
    store = os.path.join(base, "store")
    episodes = read_table(spark, data_dir, "episodes").select("seq_id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            refresh_counts(spark, store, batch, episodes)

    stream = read_log_stream(spark, source or table_glob(data_dir, "interval_log"))
    run_available(stream, on_batch, os.path.join(base, "checkpoint"))
    return stored_counts(spark, store)


def stream_event_support(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Label episode counts and support, maintained batch by batch from the log stream."""
    counts = maintain_counts(spark, data_dir, work_dir, source)["events"]
    n = scalar(read_table(spark, data_dir, "episodes"), F.count(F.lit(1)))
    return counts.withColumn("support", F.col("seq_count") / n).select("event", "seq_count", "support")


def stream_pair_support(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        source: str | None = None) -> DataFrame:
    """Pair co-occurrence counts and support, maintained batch by batch from the log stream."""
    counts = maintain_counts(spark, data_dir, work_dir, source)["pairs"]
    n = scalar(read_table(spark, data_dir, "episodes"), F.count(F.lit(1)))
    return counts.withColumn("support", F.col("seq_count") / n).select("event_a", "event_b", "seq_count", "support")


SEQUENCE_ROW = T.StructType([
    T.StructField("seq_id", T.LongType()),
    T.StructField("instances", T.ArrayType(T.StructType([
        T.StructField("inst_id", T.LongType()), T.StructField("event", T.StringType()),
        T.StructField("t_start", T.DoubleType()), T.StructField("t_end", T.DoubleType())]))),
])


def stream_sequence_assembly(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                             source: str | None = None) -> DataFrame:
    """Episodes' time-ordered instance lists, re-emitted whenever a batch changes them.

    Each micro-batch stores its revision changes, then rebuilds only the episodes those
    changes touch from the stored state and upserts them into the sequence table (a new
    row per episode and batch; the latest wins). Empty episodes read as empty lists.
    """
    base = work_dir or fresh_dir(spark, "assembly_stream")
    changes_dir = os.path.join(base, "changes")
    seq_dir = os.path.join(base, "sequences")
    episodes = read_table(spark, data_dir, "episodes").select("seq_id")
    store_changes = batch_sink(changes_dir)
    touched_dir = os.path.join(base, "touched")
    store_sequences, store_touched = batch_sink(seq_dir), batch_sink(touched_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store_changes(batch_top_revisions(batch), batch_id)
        state = read_sink(spark, changes_dir, RECORD).filter(F.col("batch_id") <= batch_id)
        added, earlier = state.filter(F.col("batch_id") == batch_id), state.filter(F.col("batch_id") < batch_id)
        touched, latest = added.select("seq_id"), added
        if batch_id > 0:
            # A revision may move an instance, so the episodes it was in before change as well.
            moved = earlier.join(added.select("inst_id"), "inst_id", "left_semi")
            touched = touched.union(moved.select("seq_id"))
        store_touched(touched.join(episodes, "seq_id", "left_semi").distinct(), batch_id)
        touched = read_sink(spark, touched_dir, episodes.schema).filter(F.col("batch_id") == batch_id).select("seq_id")
        if batch_id > 0:
            members = state.join(touched, "seq_id", "left_semi").select("inst_id")
            latest = latest_by_key(state.join(members, "inst_id", "left_semi"), ["inst_id"], order="rev")
        cur = latest.filter(~F.col("deleted")).join(touched, "seq_id", "left_semi")
        store_sequences(sequences.assemble_sequences(cur, all_ids=touched, with_inst_id=True), batch_id)

    run_available(read_log_stream(spark, source or table_glob(data_dir, "interval_log")), on_batch, os.path.join(base, "checkpoint"))
    latest = latest_by_key(read_sink(spark, seq_dir, SEQUENCE_ROW), ["seq_id"]).drop("batch_id")
    empty = F.array().cast(SEQUENCE_ROW["instances"].dataType)
    out = episodes.join(latest, "seq_id", "left").select("seq_id", F.coalesce("instances", empty).alias("instances"))
    return out.select("seq_id", F.size("instances").cast("int").alias("n_instances"), "instances")


WINDOW_ROW = T.StructType([
    T.StructField("event", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("n_records", T.LongType()), T.StructField("n_tombstones", T.LongType()),
])


def stream_windowed_event_counts(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                                 source: str | None = None) -> DataFrame:
    """Records per label and UTC hour of arrival; copies count once.

    Each batch stores the record revisions that are new and how many of them each (label, hour) has; the counts of
    all batches add up. No row is too late, so the result is exact for any order of files.
    """
    sink, checkpoint = _dirs(spark, "arrival_monitor_stream", work_dir)
    records_dir = os.path.join(os.path.dirname(sink), "records")
    store_records, store_counts = new_records_sink(records_dir), batch_sink(sink)
    stream = read_log_stream(spark, source or table_glob(data_dir, "interval_log")).select("inst_id", "rev", "event", "deleted", "arrived_at")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        store_records(batch, batch_id)
        new = read_sink(spark, records_dir, batch.schema).filter(F.col("batch_id") == batch_id)
        counts = new.groupBy("event", F.window("arrived_at", "1 hour").alias("w")).agg(
            F.count(F.lit(1)).alias("n_records"), F.sum(F.col("deleted").cast("long")).alias("n_tombstones"))
        store_counts(counts.select("event", F.col("w.start").alias("window_start"), "n_records", "n_tombstones"), batch_id)

    run_available(stream, on_batch, checkpoint)
    return read_sink(spark, sink, WINDOW_ROW).groupBy("event", "window_start").agg(
        F.sum("n_records").alias("n_records"), F.sum("n_tombstones").alias("n_tombstones"))


# Expected-result SQL (DuckDB) for the final state of the log streams.
STREAM_DEDUP_INSTANCES_SQL = """
SELECT DISTINCT inst_id, rev, seq_id, event, t_start, t_end, deleted,
       arrived_at AT TIME ZONE 'UTC' AS arrived_at FROM interval_log
"""

STREAM_PAIR_SUPPORT_SQL = f"""WITH {CURRENT_LOG_CTE}
SELECT a.event AS event_a, b.event AS event_b, count(*) AS seq_count, count(*) / {EPISODE_N} AS support
FROM presence a JOIN presence b ON a.seq_id = b.seq_id AND a.event <= b.event GROUP BY 1, 2
"""

STREAM_WINDOWED_EVENT_COUNTS_SQL = """
WITH recs AS (SELECT DISTINCT inst_id, rev, event, deleted, arrived_at FROM interval_log)
SELECT event, date_trunc('hour', arrived_at AT TIME ZONE 'UTC') AS window_start, count(*) AS n_records,
       sum(CASE WHEN deleted THEN 1 ELSE 0 END) AS n_tombstones
FROM recs GROUP BY 1, 2
"""
