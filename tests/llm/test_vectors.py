"""Searches among vectors against plain versions, with copies, ties, odd rows and large components."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chronoset.llm import hard_negatives, tree_forest, vectors

SCHEMA = "vec_id long, embedding array<double>, label int, score string, anchor int"


def rows_of(spark, table):
    """Rows with two more columns whose names clash with those used inside."""
    return spark.createDataFrame([(*r, "x", 1) for r in table], SCHEMA)


@pytest.fixture(scope="module")
def table():
    """Vectors made up for the tests: random ones, copies of one of them, and rows that take no part."""
    random = np.random.default_rng(5)
    rows = [(i, [float(x) for x in random.normal(size=6)], int(i % 3)) for i in range(120)]
    rows += [(200 + i, rows[7][1], i % 3) for i in range(60)]
    odd = [None, [], [0.0] * 6, [float("nan")] * 6, [float("inf"), *[1.0] * 5], [None, *[1.0] * 5]]
    return [*rows, *((300 + i, v, 1) for i, v in enumerate(odd)), (400, [1.0] * 6, None), (None, [1.0] * 6, 1)]


def plain_hard_negatives(table, every):
    rows = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in table
            if i is not None and label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for i, anchor, label in rows:
        if i % every:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(anchor, v, strict=True)), k, other) for k, v, other in rows if k != i)
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(k, -s) for s, k, other in ranked if other != label and 50 * -p <= 100 * -s <= 95 * -p][:3]
            out |= {(i, positive, rank + 1, k, -p, s) for rank, (k, s) in enumerate(near)}
    return out


@pytest.mark.parametrize("factor", [1.0, 3e4, 1e9])
def test_hard_negatives_equal_a_plain_search(spark, table, factor, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 50)
    # A few vectors are made large, so all three ways of scoring occur.
    table = [(i, [x * factor for x in v] if i in (4, 20, 204) else v, label) for i, v, label in table]
    got = hard_negatives.hard_negatives(rows_of(spark, table).repartition(3), F.col("vec_id") % 4 == 0).collect()
    assert {tuple(r) for r in got} == plain_hard_negatives(table, 4) and len(got) == len(set(got)) > 50


def test_hard_negatives_of_nothing(spark, table):
    rows = rows_of(spark, table)
    assert hard_negatives.hard_negatives(rows.where("false"), F.lit(True)).count() == 0
    assert hard_negatives.hard_negatives(rows, F.lit(None).cast("boolean")).count() == 0


def test_packed_scores_are_exact_at_every_width():
    random = np.random.default_rng(1)
    for size in (1, 3, 200, 20_000, 600_000):
        rows, anchors = (random.integers(-size, size, (n, 9)).astype(float) for n in (17, 4))
        want = anchors.astype(np.int64) @ rows.astype(np.int64).T
        assert (hard_negatives.PackedRows(rows).scores(anchors) == want).all()


def test_vectors_of_unequal_length_count_as_continued_by_zeros(spark):
    import pyarrow as pa

    assert vectors.matrix(pa.array([[1.0], [1.0, 2.0, 3.0], []]), 3).tolist() == [[1, 0, 0], [1, 2, 3], [0, 0, 0]]


def plain_neighbours(table, every, n=20):
    rows = [(i, v) for i, v, _ in table if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    score = lambda a, b: float(np.dot(a, b))
    return {i: sorted((-score(v, w), k) for k, w in rows if k != i)[:n] for i, v in rows if i % every == 0}


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_neighbours_equal_a_plain_search(spark, table):
    # Whole numbers keep the scores exact, so that ties between different vectors are real ones.
    table = [(i, v and [x if x is None or not np.isfinite(x) else float(round(2 * x)) for x in v], label) for i, v, label in table]
    got = tree_forest.nearest_neighbours(rows_of(spark, table).repartition(4), F.col("vec_id") % 3 == 0, recall=1.0).collect()
    assert by_query(got) == plain_neighbours(table, 3)


def test_forest_finds_most_neighbours_of_vectors_of_all_lengths(spark):
    random = np.random.default_rng(2)
    table = [(i, [float(x) for x in random.normal(size=8) * random.uniform(0.1, 9)], 0) for i in range(3000)]
    got, want = (by_query(tree_forest.nearest_neighbours(rows_of(spark, table), F.col("vec_id") % 20 == 0).collect()), plain_neighbours(table, 20))
    assert got.keys() == want.keys() and all(len(x) == 20 for x in got.values())
    assert np.mean([len({k for _, k in got[i]} & {k for _, k in want[i]}) / 20 for i in want]) > 0.9


def test_a_query_visits_few_leaves_where_vectors_lie_in_groups():
    random = np.random.default_rng(3)
    rows = (random.normal(size=(40, 16))[random.integers(0, 40, 4000)] + random.normal(size=(4000, 16)) / 50)
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    forest = tree_forest.Forest(rows, 1.0)
    assert tree_forest.needed_share(forest, rows, 20) < 0.2 and (forest.sizes.sum(axis=1).round(9) == 1).all()


def test_neighbours_of_few_rows_and_of_none(spark, table):
    rows = rows_of(spark, table)
    near = lambda df: sorted(map(tuple, tree_forest.nearest_neighbours(df, F.col("vec_id") % 2 == 0).select("query_id", "rank", "vec_id").collect()))
    few = [(i, rank + 1, k) for i, found in plain_neighbours([r for r in table if r[0] in (2, 3, 302, 400)], 2).items() for rank, (_, k) in enumerate(found)]
    assert near(rows.where("vec_id in (2, 3, 302, 400)")) == few
    assert near(rows.where("vec_id = 2")) == near(rows.where("vec_id > 299 and vec_id < 400")) == near(rows.where("false")) == []
