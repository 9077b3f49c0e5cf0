"""Round trips between layouts, and the event database laws."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from chronoset.operators import index, sequences
from chronoset.plans import archive_jobs, generation, log_tables, sweeps
from chronoset.sources import archive
from tests.conftest import rows


def test_write_sequences_json_reads_back_equal(spark, odd_dir):
    back = archive_jobs.write_sequences_json(spark, odd_dir)
    want = archive.load_sequences_nested(spark, odd_dir).select("seq_id", "instances")
    assert rows(back) == rows(want)


def test_flatten_then_assemble_restores_archive_lists(spark, small_dir):
    seqs = archive.archive_sequences(spark, small_dir)
    flat = archive.flatten_sequences(seqs)
    rebuilt = flat.groupBy("seq_id").agg(F.sort_array(F.collect_list(F.struct("pos", "event", "t_start", "t_end"))).alias("l"))
    rebuilt = rebuilt.select("seq_id", F.transform("l", lambda x: F.struct(x["event"], x["t_start"], x["t_end"])).alias("i"))
    want = seqs.filter(F.size("instances") > 0).select("seq_id", "instances")
    assert rows(rebuilt) == rows(want)


def test_blocked_event_database_merges_to_unblocked(spark, small_dir):
    whole = {r.event: r.occurrences for r in archive_jobs.event_database(spark, small_dir).collect()}
    merged = {}
    for r in archive_jobs.event_database_blocked(spark, small_dir, block_size=1000).collect():
        assert all(k // 1000 == r.block_id for k in r.occurrences)
        merged.setdefault(r.event, {}).update(r.occurrences)
    assert merged == whole


def test_map_to_rows_counts_intervals(spark, small_dir):
    edb = archive_jobs.event_database(spark, small_dir)
    got = {(r.event, r.seq_id): r.n_intervals for r in index.map_to_rows(edb).collect()}
    want = {(r.event, r.seq_id): len(r.occurrences[r.seq_id]) for r in edb.select("event", F.explode("occurrences").alias("seq_id", "v")).select("event", "seq_id").join(edb, "event").collect()}
    assert got == want


def test_export_lines_parse_back(spark, small_dir):
    import json

    edb = {r.event: r.occurrences for r in archive_jobs.event_database(spark, small_dir).collect()}
    for r in archive_jobs.export_event_database_json(spark, small_dir).collect():
        label, obj = json.loads(r.line)
        assert label == r.event
        assert {int(k): [tuple(x) for x in v] for k, v in obj.items()} == {
            k: [(i.t_start, i.t_end) for i in v] for k, v in edb[r.event].items()}


def test_assembled_sequences_are_sorted_and_complete(spark, odd_dir):
    seqs = log_tables.assemble_sequences(spark, odd_dir).collect()
    eps = spark.read.parquet(os.path.join(odd_dir, "episodes.parquet")).select("seq_id").distinct().count()
    assert len(seqs) == eps
    for r in seqs:
        keys = [(x.t_start is not None, x.t_start if x.t_start == x.t_start else float("inf"),
                 x.event is not None, x.event or "", x.t_end is not None,
                 x.t_end if x.t_end == x.t_end else float("inf")) for x in r.instances]
        assert keys == sorted(keys)


def test_sort_instances_positions(spark, small_dir):
    got = log_tables.sort_instances(spark, small_dir).orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, len(got) + 1))
    events = [r.event for r in got]
    assert events == sorted(events, key=lambda e: (e is not None, e or ""))


def test_consolidated_origins(spark, small_dir):
    out = sweeps.consolidate_sequences(spark, small_dir)
    counts = {r.origin: r["count"] for r in out.groupBy("origin").count().collect()}
    assert counts["log"] == spark.read.parquet(os.path.join(small_dir, "episodes.parquet")).count()
    assert out.select("seq_id").distinct().count() == out.count()


def test_generator_laws(spark, small_dir):
    from chronoset.sources import generator

    table = spark.read.parquet(os.path.join(small_dir, "synth_specs.parquet")).filter(F.col("n_sequences") <= 1000)
    inst = generator.generate_instances(table)
    specs = {r.spec_id: r for r in table.collect()}
    off_grid = F.abs(F.col("t_start") * 100 - F.round(F.col("t_start") * 100)) > 1e-6
    bad = inst.filter((F.col("t_start") < 0) | (F.col("t_start") > F.col("t_end")) | off_grid)
    assert bad.count() == 0
    per = inst.groupBy("spec_id", "seq_id", "event").agg(
        F.count(F.lit(1)).alias("k"), F.max("t_end").alias("hi"),
        F.sort_array(F.collect_list(F.struct("t_start", "t_end"))).alias("iv")).collect()
    for r in per:
        s = specs[r.spec_id]
        assert s.min_occ <= r.k <= s.max_occ and r.hi <= s.horizon and r.event in s.labels
        assert all(a.t_end <= b.t_start for a, b in zip(r.iv, r.iv[1:]))
    again = generator.generate_instances(table.repartition(3))
    assert rows(inst) == rows(again)


def test_generated_database_roundtrip(spark, small_dir):
    flat = generation.generate_sequence_database(spark, small_dir, spec_id=6)
    got = flat.collect()
    assert len({r.seq_id for r in got}) == 3 and sorted({r.pos for r in got if r.seq_id == 0}) == list(range(15))
    assert generation.generate_sequence_database(spark, small_dir, spec_id=4).count() == 0


def test_collect_intervals_sorted(spark, odd_dir):
    for r in log_tables.collect_intervals(spark, odd_dir).collect():
        keys = [(i.t_start is not None, i.t_start if i.t_start == i.t_start else float("inf"),
                 i.t_end is not None, i.t_end if i.t_end == i.t_end else float("inf")) for i in r.intervals]
        assert keys == sorted(keys)


def test_assemble_is_inverse_of_flatten(spark):
    inst = spark.createDataFrame([(1, "B", 2.0, 3.0), (1, "A", 2.0, 3.0), (1, "A", 1.0, 9.0), (2, None, 0.0, 1.0)],
                                 "seq_id bigint, event string, t_start double, t_end double")
    ids = spark.createDataFrame([(1,), (2,), (3,)], "seq_id bigint")
    got = {r.seq_id: [tuple(x) for x in r.instances] for r in sequences.assemble_sequences(inst, ids).collect()}
    assert got == {1: [("A", 1.0, 9.0), ("A", 2.0, 3.0), ("B", 2.0, 3.0)], 2: [(None, 0.0, 1.0)], 3: []}


def test_positional_lines_round_trip(spark, odd_dir, tmp_path):
    # The positional layout holds two numbers per interval, so a missing time cannot be
    # written; such sequences come back flagged as bad lines.
    seqs = archive.load_sequences_nested(spark, odd_dir).select("seq_id", "instances")
    timed = F.forall("instances", lambda x: x["t_start"].isNotNull() & x["t_end"].isNotNull())
    back = archive_jobs.write_positional_lines(seqs, str(tmp_path / "lines"))
    assert back.filter(F.col("reason").isNotNull()).count() == seqs.filter(~timed).count()
    seqs = seqs.filter(timed)
    back = back.filter(F.col("reason").isNull())
    got = sorted((tuple(tuple(x) for x in r.instances) for r in back.collect()), key=repr)
    want = sorted((tuple(tuple(x) for x in r.instances) for r in seqs.collect()), key=repr)
    assert got == want


def test_layouts_round_trip(spark, small_dir, tmp_path):
    from chronoset.sources.layouts import load_sequences, write_sequences

    seqs = archive.load_sequences_nested(spark, small_dir).select("seq_id", "instances")
    for layout in ("named", "parquet"):
        write_sequences(seqs, str(tmp_path / layout), layout)
        assert rows(load_sequences(spark, str(tmp_path / layout), layout)) == rows(seqs)
    timed = seqs.filter(F.forall("instances", lambda x: x["t_start"].isNotNull() & x["t_end"].isNotNull()))
    write_sequences(timed, str(tmp_path / "positional"), "positional")
    back = load_sequences(spark, str(tmp_path / "positional"), "positional")
    assert back.count() == timed.count()
    assert sorted(r.seq_id for r in back.collect()) == list(range(timed.count()))
    key = lambda df: sorted((tuple(tuple(x) for x in r.instances) for r in df.collect()), key=repr)
    assert key(back) == key(timed)
