"""Presence bitmaps, their intersection, and dense numbering."""

from __future__ import annotations

from pyspark.sql import functions as F

from chronoset.operators import bitmaps
from chronoset.operators.ranking import dense_positions


def test_word_packing(spark):
    presence = spark.createDataFrame([(i, "E") for i in (0, 31, 32, 63, 64)], "seq_id bigint, event string")
    index = presence.select("seq_id", F.col("seq_id").alias("i"))
    words = {r.word_id: r.bits for r in bitmaps.event_bitmaps(presence, index).collect()}
    assert words == {0: 2147483649, 1: 2147483649, 2: 1}


def test_bitmap_pair_counts_match_sets(spark):
    rows = [(s, e) for s in range(200) for e in "ABC" if (s * (ord(e) + 3)) % 5 < 2]
    presence = spark.createDataFrame(rows, "seq_id bigint, event string")
    index = presence.select("seq_id").distinct().select("seq_id", F.col("seq_id").alias("i"))
    counts = bitmaps.bitmap_pair_counts(bitmaps.intersect_bitmaps(bitmaps.event_bitmaps(presence, index)))
    got = {(r.event_a, r.event_b): r.seq_count for r in counts.collect()}
    sets = {e: {s for s, x in rows if x == e} for e in "ABC"}
    want = {(a, b): len(sets[a] & sets[b]) for a in "ABC" for b in "ABC" if a <= b and sets[a] & sets[b]}
    assert got == want


def test_dense_positions_are_dense_and_ordered(spark):
    ids = [7 * i * i + 3 for i in range(500)]
    df = spark.createDataFrame([(i,) for i in ids], "k bigint")
    got = {r.k: r.p for r in dense_positions(df, "k", out="p", start=1, num_partitions=7).collect()}
    assert got == {k: n + 1 for n, k in enumerate(sorted(ids))}


def test_dense_positions_keep_other_columns(spark):
    df = spark.range(200_000).selectExpr("id * 3 k", "uuid() other")
    got = dense_positions(df, "k", out="p", num_partitions=5).selectExpr("count(distinct p)", "min(p)", "max(p)", "count_if(p * 3 = k)")
    assert tuple(got.first()) == (200_000, 0, 199_999, 200_000)


def test_self_overlaps_across_partition_seams(spark):
    from chronoset.operators.quality import self_overlaps

    # Made-up intervals: one long label run that range partitioning must split.
    rows = [(1, "A", float(i), float(i) + (1.5 if i % 3 == 0 else 0.5)) for i in range(300)]
    rows += [(2, "B", 0.0, 1.0), (2, "B", 1.0, 2.0), (3, "C", 0.0, 5.0), (3, "C", 1.0, 2.0), (3, "C", 1.5, 3.0)]
    rows = [((1 << 60) + s, *r) for s, *r in rows]  # ids that a double can't hold
    df = spark.createDataFrame(rows, "seq_id bigint, event string, t_start double, t_end double")
    got = {(r.seq_id, r.event): (r.n_instances, r.n_overlaps) for r in self_overlaps(df, num_partitions=7).collect()}
    want = {}
    for key in {(s, e) for s, e, _, _ in rows}:
        iv = sorted((a, b) for s, e, a, b in rows if (s, e) == key)
        over = sum(1 for x, y in zip(iv, iv[1:]) if y[0] < x[1])
        if over:
            want[key] = (len(iv), over)
    assert got == want
