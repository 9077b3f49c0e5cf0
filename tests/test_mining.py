"""The two-level miner on a hand-worked fixture and its edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chronoset.operators import mining

# Five sequences; sequence 4 is empty, so N must be passed as 5.
FIXTURE = [
    (0, "A", 0.0, 5.0), (0, "B", 2.0, 4.0), (0, "A", 6.0, 9.0), (0, "C", 7.0, 8.0),
    (1, "B", 1.0, 3.0), (1, "A", 4.0, 6.0),
    (2, "A", 0.0, 2.0), (2, "B", 0.0, 2.0), (2, "C", 3.0, 3.0),
    (3, "D", 1.0, 2.0), (3, "A", 5.0, 7.0),
]
SCHEMA = "seq_id bigint, event string, t_start double, t_end double"


@pytest.fixture(scope="module")
def fixture_baskets(spark):
    return mining.baskets(spark.createDataFrame(FIXTURE, SCHEMA))


def patterns(b, n, s, c=None, self_pairs=True):
    out = mining.mine_patterns(b, F.lit(float(n)), s, c, self_pairs=self_pairs).collect()
    return {(r.level, r.event_a, r.event_b): (r.seq_count, r.support, r.confidence) for r in out}


@pytest.mark.parametrize("s,c,one,two", [
    (0.6, None, "A B", "AA AB BB"),
    (0.4, None, "A B C", "AA AB AC BB BC CC"),
    (0.4, 0.6, "A B C", "AA AB BB BC CC"),
    (0.6, 0.75, "A B", "AA AB BB"),
    (0.7, None, "A", "AA"),
    (0.0, None, "A B C D", "AA AB AC AD BB BC BD CC CD DD"),
    (0.9, None, "", ""),
])
def test_thresholds(fixture_baskets, s, c, one, two):
    got = patterns(fixture_baskets, 5, s, c)
    assert sorted(k[1] for k in got if k[0] == 1) == one.split()
    assert sorted(k[1] + k[2] for k in got if k[0] == 2) == two.split()


def test_measures(fixture_baskets):
    got = patterns(fixture_baskets, 5, 0.0)
    assert got[(1, "A", None)] == (4, 0.8, 1.0)
    assert got[(2, "A", "B")] == (3, pytest.approx(0.6), pytest.approx(0.75))
    assert got[(2, "A", "C")][2] == pytest.approx(0.5)
    assert got[(2, "B", "C")][2] == pytest.approx(2 / 3)
    assert got[(2, "B", "D")] == (0, 0.0, 0.0)
    assert got[(2, "D", "D")] == (1, pytest.approx(0.2), 1.0)


def test_self_pairs_can_be_dropped(fixture_baskets):
    got = patterns(fixture_baskets, 5, 0.4, self_pairs=False)
    assert sorted(k[1] + k[2] for k in got if k[0] == 2) == ["AB", "AC", "BC"]


def test_empty_result_keeps_columns(fixture_baskets):
    out = mining.mine_patterns(fixture_baskets, F.lit(5.0), 0.9)
    assert out.columns == mining.PATTERN_COLUMNS and out.count() == 0


def test_duplicated_rows_change_nothing(spark):
    b = mining.baskets(spark.createDataFrame(FIXTURE + FIXTURE, SCHEMA))
    assert patterns(b, 5, 0.4) == patterns(mining.baskets(spark.createDataFrame(FIXTURE, SCHEMA)), 5, 0.4)


def test_larger_n_halves_support(fixture_baskets):
    five, ten = patterns(fixture_baskets, 5, 0.0), patterns(fixture_baskets, 10, 0.0)
    for k, (cnt, sup, conf) in five.items():
        assert ten[k][1] == pytest.approx(sup / 2) and ten[k][2] == pytest.approx(conf)


def test_inclusive_threshold_seven_of_a_hundred(spark):
    rows = [(i, "X" if i < 7 else "Y", 0.0, 1.0) for i in range(100)]
    b = mining.baskets(spark.createDataFrame(rows, SCHEMA))
    level1 = mining.frequent_events(b, F.lit(100.0), 0.07).collect()
    assert {r.event for r in level1} == {"X", "Y"}


def test_code_point_order(spark):
    rows = [(0, e, 0.0, 1.0) for e in ["a", "B", "é", "10", "9"]]
    b = mining.baskets(spark.createDataFrame(rows, SCHEMA))
    got = [r.labels for r in b.collect()][0]
    assert got == ["10", "9", "B", "a", "é"]


def test_null_label_counts_sequence_only(spark):
    rows = [(0, None, 0.0, 1.0), (1, "A", 0.0, 1.0)]
    b = mining.baskets(spark.createDataFrame(rows, SCHEMA))
    n = b.select(F.count(F.lit(1))).scalar()
    got = {r.event: r.support for r in mining.event_support(b, n).collect()}
    assert got == {"A": 0.5}


def test_no_rows(spark):
    b = mining.baskets(spark.createDataFrame([], SCHEMA))
    assert mining.mine_patterns(b, F.lit(0.0), 0.5).count() == 0


def test_thresholds_outside_unit_interval_are_rejected(fixture_baskets):
    with pytest.raises(ValueError):
        mining.mine_patterns(fixture_baskets, F.lit(5.0), 1.2)
    with pytest.raises(ValueError):
        mining.mine_patterns(fixture_baskets, F.lit(5.0), 0.5, -0.5)


def test_pruned_and_unpruned_pairs_agree(fixture_baskets):
    a = mining.frequent_pairs(fixture_baskets, F.lit(5.0), 0.4, prune=True).collect()
    b = mining.frequent_pairs(fixture_baskets, F.lit(5.0), 0.4, prune=False).collect()
    key = lambda r: (r.event_a, r.event_b)
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr) and len(a) == 6 and key(a[0])


def test_candidate_pairs_count(spark):
    labels = spark.createDataFrame([(f"L{i:03d}",) for i in range(30)], "event string")
    pairs = mining.candidate_pairs(labels)
    assert pairs.count() == 30 * 31 // 2
    assert pairs.filter(F.col("event_a") > F.col("event_b")).count() == 0
    assert mining.candidate_pairs(labels, self_pairs=False).count() == 30 * 29 // 2


def test_threshold_profile_never_rises(fixture_baskets):
    rows = sorted(mining.threshold_profile(fixture_baskets, F.lit(5.0)).collect())
    assert rows[0].n_events == 4 and rows[0].n_pairs == 10
    for a, b in zip(rows, rows[1:]):
        assert b.n_events <= a.n_events and b.n_pairs <= a.n_pairs


def test_pair_strategies_agree(spark, mid_dir):
    from chronoset.plans.log_inputs import episode_baskets, episode_count

    b, n = episode_baskets(spark, mid_dir), episode_count(spark, mid_dir)
    level1 = mining.frequent_events(b, n, 0.05)
    a = mining.pair_support(b, n, level1, "basket").collect()
    c = mining.pair_support(b, n, level1, "bitmap").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, c)) and len(a) > 10
