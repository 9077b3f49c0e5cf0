"""Streaming jobs survive a stop and restart, and refreshes in batches equal full mining."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from chronoset.plans import log_mining, refresh_jobs
from chronoset.streaming import log_stream
from tests.conftest import rows


def _stage(spark, data_dir, name, parts, order):
    """Copy a table into ``parts`` files in ``order``, as if they arrived one by one."""
    root = tempfile.mkdtemp(prefix="chronoset-stage-")
    df = spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(order)))
    dirs = []
    for k in range(1, parts + 1):
        d = os.path.join(root, f"batch{k}")
        ranked.filter(F.col("_part") == k).drop("_part").coalesce(1).write.parquet(d)
        dirs.append(d)
    return root, dirs


def _arrive(dirs, inbox):
    os.makedirs(inbox, exist_ok=True)
    for d in dirs:
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                os.link(os.path.join(d, f), os.path.join(inbox, f"{os.path.basename(d)}-{f}"))


def test_event_support_stream_resumes(spark, small_dir):
    root, dirs = _stage(spark, small_dir, "interval_log", 4, "arrived_at")
    inbox, work = os.path.join(root, "inbox"), os.path.join(root, "work")
    _arrive(dirs[:2], inbox)
    log_stream.stream_event_support(spark, small_dir, work_dir=work, source=inbox)
    _arrive(dirs[2:], inbox)
    resumed = log_stream.stream_event_support(spark, small_dir, work_dir=work, source=inbox)
    assert rows(resumed) == rows(log_mining.event_support(spark, small_dir))
    again = log_stream.stream_event_support(spark, small_dir, work_dir=work, source=inbox)
    assert rows(again) == rows(resumed)


def test_sequence_assembly_stream_resumes(spark, small_dir):
    from chronoset.plans import log_tables

    root, dirs = _stage(spark, small_dir, "interval_log", 3, "arrived_at")
    inbox, work = os.path.join(root, "inbox"), os.path.join(root, "work")
    _arrive(dirs[:1], inbox)
    log_stream.stream_sequence_assembly(spark, small_dir, work_dir=work, source=inbox)
    _arrive(dirs[1:], inbox)
    got = log_stream.stream_sequence_assembly(spark, small_dir, work_dir=work, source=inbox)
    plain = got.select("seq_id", F.transform("instances", lambda x: F.struct(x["event"], x["t_start"], x["t_end"])).alias("i"))
    assert rows(plain) == rows(log_tables.assemble_sequences(spark, small_dir))


def test_dedup_stream_passes_each_revision_once(spark, small_dir):
    root, dirs = _stage(spark, small_dir, "interval_log", 3, "arrived_at")
    inbox, work = os.path.join(root, "inbox"), os.path.join(root, "work")
    _arrive(dirs[:2], inbox)
    log_stream.stream_dedup_instances(spark, small_dir, work_dir=work, source=inbox)
    _arrive(dirs[2:], inbox)
    got = log_stream.stream_dedup_instances(spark, small_dir, work_dir=work, source=inbox)
    log = spark.read.parquet(os.path.join(small_dir, "interval_log.parquet"))
    assert got.count() == log.select("inst_id", "rev").distinct().count() == got.select("inst_id", "rev").distinct().count()


def test_log_streams_take_a_backlog_of_small_files_at_once(spark, small_dir):
    root, dirs = _stage(spark, small_dir, "interval_log", 3, "arrived_at")
    _arrive(dirs, inbox := os.path.join(root, "inbox"))
    jobs = {"stream_dedup_instances": "sink", "stream_windowed_event_counts": "sink", "stream_sequence_assembly": "sequences", "stream_pair_support": "store/pairs",
            "stream_event_support": "store/events"}
    for name, stored in jobs.items():
        getattr(log_stream, name)(spark, small_dir, work_dir=os.path.join(root, name), source=inbox)
        assert len([x for x in os.listdir(os.path.join(root, name, stored)) if x[0] != "."]) == 1, name


def test_arrival_counts_resume_and_count_late_copies_once(spark):
    """Made-up log: the second file brings a copy of a record and a new revision."""
    root = tempfile.mkdtemp(prefix="chronoset-copies-")
    inbox, work = os.path.join(root, "inbox"), os.path.join(root, "work")
    for k, revisions in enumerate([[(1, 1, 10, "a", False), (2, 1, 10, "a", False)], [(1, 1, 10, "a", False), (2, 2, 10, "a", True)]]):
        _log_rows(spark, revisions).withColumn("origin", F.lit("x")).coalesce(1).write.parquet(os.path.join(root, f"f{k}"))
        _arrive([os.path.join(root, f"f{k}")], inbox)
        got = log_stream.stream_windowed_event_counts(spark, root, work_dir=work, source=inbox)
    assert [(r["event"], r["n_records"], r["n_tombstones"]) for r in got.collect()] == [("a", 3, 1)]


def test_refresh_in_any_split_equals_full_mining(spark, small_dir):
    log = spark.read.parquet(os.path.join(small_dir, "interval_log.parquet"))
    store = tempfile.mkdtemp(prefix="chronoset-refresh-")
    parts = log.randomSplit([0.3, 0.5, 0.2], seed=7)
    for p in parts:
        out = refresh_jobs.refresh_pattern_counts(spark, small_dir, new_rows=p, store_dir=store, min_support=0.05)
    want = log_mining.mine_log_patterns(spark, small_dir, min_support=0.05)
    assert rows(out) == rows(want)
    empty = log.limit(0)
    same = refresh_jobs.refresh_pattern_counts(spark, small_dir, new_rows=empty, store_dir=store, min_support=0.05)
    assert rows(same) == rows(want)


def test_half_finished_refresh_is_redone(spark, small_dir):
    from chronoset.operators.refresh import complete_version, refresh_counts, stored_counts
    from chronoset.sources import versioned

    log = spark.read.parquet(os.path.join(small_dir, "interval_log.parquet"))
    episodes = spark.read.parquet(os.path.join(small_dir, "episodes.parquet"))
    first, second = log.randomSplit([0.5, 0.5], seed=3)
    store = tempfile.mkdtemp(prefix="chronoset-refresh-")
    refresh_counts(spark, store, first, episodes)
    assert complete_version(spark, store) == 1
    # A stop after one table of the next refresh was written: a stray, committed version 2
    # of the event counts alone (made up for the test).
    versioned.commit(spark.createDataFrame([("bogus", 99)], "event string, seq_count bigint"),
                     os.path.join(store, "events"), 2)
    assert complete_version(spark, store) == 1
    refresh_counts(spark, store, second, episodes)
    whole = tempfile.mkdtemp(prefix="chronoset-refresh-")
    refresh_counts(spark, whole, log, episodes)
    assert rows(stored_counts(spark, store)["events"]) == rows(stored_counts(spark, whole)["events"])
    assert rows(stored_counts(spark, store)["pairs"]) == rows(stored_counts(spark, whole)["pairs"])


def test_streams_read_back_from_a_file_uri(spark, small_dir):
    work = "file:" + tempfile.mkdtemp(prefix="chronoset-uri-")
    got = log_stream.stream_dedup_instances(spark, small_dir, work_dir=work)
    log = spark.read.parquet(os.path.join(small_dir, "interval_log.parquet"))
    assert got.count() == log.select("inst_id", "rev").distinct().count() > 0


def test_assembly_follows_moved_and_deleted_instances(spark, small_dir):
    """Made-up log: a later file moves one instance to another episode and deletes one without naming its episode."""
    log = spark.read.parquet(os.path.join(small_dir, "interval_log.parquet"))
    one, two = (r[0] for r in spark.read.parquet(os.path.join(small_dir, "episodes.parquet")).orderBy("seq_id").limit(2).collect())
    root = tempfile.mkdtemp(prefix="chronoset-moved-")
    inbox, work = os.path.join(root, "inbox"), os.path.join(root, "work")
    files = [[(1, 1, one, False), (2, 1, one, False), (3, 1, two, False)], [(1, 2, two, False), (2, 2, None, True)]]
    for k, revisions in enumerate(files):
        made = spark.createDataFrame(revisions, "inst_id long, rev int, seq_id long, deleted boolean")
        whole = made.selectExpr("inst_id", "rev", "seq_id", "'a' event", "double(inst_id) t_start", "inst_id + 1D t_end",
                                "deleted", "timestamp'2026-03-01' arrived_at", "'x' origin").select(*log.columns)
        whole.coalesce(1).write.parquet(os.path.join(root, f"f{k}"))
        _arrive([os.path.join(root, f"f{k}")], inbox)
        got = log_stream.stream_sequence_assembly(spark, small_dir, work_dir=work, source=inbox)
    starts = {r["seq_id"]: [x["t_start"] for x in r["instances"]] for r in got.where(F.col("seq_id").isin(one, two)).collect()}
    assert starts == {one: [], two: [1.0, 3.0]}


def _log_rows(spark, revisions):
    """Log rows made up for the test from (inst_id, rev, seq_id, event, deleted)."""
    made = spark.createDataFrame(revisions, "inst_id long, rev int, seq_id long, event string, deleted boolean")
    return made.selectExpr("*", "0D t_start", "1D t_end", "timestamp'2026-03-01' arrived_at")


def test_episodes_listed_after_their_rows_are_counted(spark):
    from chronoset.operators.refresh import refresh_counts

    store = tempfile.mkdtemp(prefix="chronoset-refresh-")
    listed = lambda *ids: spark.createDataFrame([(i,) for i in ids], "seq_id long")
    log = _log_rows(spark, [(1, 1, 10, "a", False), (2, 1, 20, "a", False), (3, 1, 20, "b", False)])
    nothing = _log_rows(spark, [])
    counts = lambda rows_, *ids: rows(refresh_counts(spark, store, rows_, listed(*ids))["events"])
    assert counts(log, 10) == [("a", 1)]
    assert counts(nothing, 10, 20) == [("a", 2), ("b", 1)]
    assert counts(_log_rows(spark, [(3, 2, 10, "b", False), (2, 2, 20, "a", True)]), 10, 20) == [("a", 1), ("b", 1)]
    assert counts(nothing, 20) == []


def test_a_small_batch_writes_few_rows(spark, small_dir):
    from chronoset.operators.refresh import TABLES, refresh_counts
    from chronoset.sources.versioned import version_path

    log = spark.read.parquet(os.path.join(small_dir, "interval_log.parquet"))
    episodes = spark.read.parquet(os.path.join(small_dir, "episodes.parquet"))
    store = tempfile.mkdtemp(prefix="chronoset-refresh-")
    last = log.orderBy("inst_id").limit(3).select("inst_id")
    refresh_counts(spark, store, log.join(last, "inst_id", "left_anti"), episodes)
    refresh_counts(spark, store, log.join(last, "inst_id", "left_semi"), episodes)
    written = lambda v: {name: spark.read.parquet(version_path(os.path.join(store, name), v)).count() for name in TABLES}
    first, second = written(1), written(2)
    assert second["revisions"] <= 3 and second["baskets"] <= 3 and first["revisions"] > 1000
    assert second["events"] <= 3 and second["pairs"] < first["pairs"]
