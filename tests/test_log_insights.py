"""Jobs on how episodes run: against expected-result SQL, and their laws on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chronoset.operators import coverage, history, precursors, readings, rules
from chronoset.plans import log_insights
from chronoset.plans.log_inputs import CURRENT_LOG_CTE
from tests.conftest import assert_same, duck, rows

CASES = [
    (log_insights.timeline_sequences, log_insights.TIMELINE_SEQUENCES_SQL),
    (log_insights.severe_event_precursors, log_insights.SEVERE_EVENT_PRECURSORS_SQL),
    (log_insights.missing_expected_events, log_insights.MISSING_EXPECTED_EVENTS_SQL),
    (log_insights.series_to_intervals, log_insights.SERIES_TO_INTERVALS_SQL),
    (log_insights.unusual_durations, log_insights.UNUSUAL_DURATIONS_SQL),
    (log_insights.forecast_open_episodes, log_insights.FORECAST_OPEN_EPISODES_SQL),
    (log_insights.support_history, log_insights.SUPPORT_HISTORY_SQL),
]
INTERVALS = "seq_id long, event string, t_start double, t_end double"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_expected_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), data, sql)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_pair_active_time_expected_sql(spark, request, folder):
    """Sums of many lengths, so equal but for rounding."""
    data = request.getfixturevalue(folder)
    got = {tuple(r)[:2]: tuple(r)[2:] for r in log_insights.pair_active_time(spark, data).collect()}
    want = {r[:2]: r[2:] for r in duck(data, log_insights.PAIR_ACTIVE_TIME_SQL)}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def _intervals(n: int, seed: int = 1) -> list[tuple]:
    """Whole-second intervals of five labels in two episodes: overlapping, touching, empty and repeated ones."""
    draw = random.Random(seed)
    return [(draw.randrange(2), draw.choice("abcde"), float(s := draw.randrange(200)), float(s + draw.choice([0, 1, 3, 40]))) for _ in range(n)]


@pytest.mark.parametrize("per_slice", [3, 1000])
def test_active_time_equals_counting_seconds(spark, per_slice):
    table = _intervals(120)
    active = defaultdict(set)
    for seq, event, a, b in table:
        active[event] |= {(seq, t) for t in range(int(a), int(b))}
    want = {(x, y, float(len(active[x] & active[y])), float(len(active[x] | active[y]))) for x in active for y in active if x < y and active[x] & active[y]}
    found = lambda t: {tuple(r)[:4] for r in coverage.pair_active_time(spark.createDataFrame(t, INTERVALS), per_slice).collect()}
    assert {(a, b, round(s, 6), round(e, 6)) for a, b, s, e in found(table)} == want
    halves = [(s, e, x, y) for s, e, a, b in table for x, y in ((a, (a + b) / 2), ((a + b) / 2, b))]
    assert {(a, b, round(s, 6), round(e, 6)) for a, b, s, e in found(halves)} == want and found([]) == set()


def test_window_pieces_add_up(spark):
    draw = random.Random(2)
    table = [(i, a := draw.randrange(-5000, 5000), a + draw.choice([0, 1, 999, 1000, 7000])) for i in range(300)]
    pieces = coverage.cut_into_windows(spark.createDataFrame(table, "id long, begin_us long, finish_us long"), 1000).collect()
    length, count = defaultdict(float), defaultdict(int)
    for r in pieces:
        assert r["window_us"] % 1000 == 0 and 0 <= r["t_start"] <= r["t_end"] <= 0.001
        length[r["id"]] += r["t_end"] - r["t_start"]
        count[r["id"]] += 1
    for i, a, b in table:
        assert length[i] == pytest.approx((b - a) / 1e6) and count[i] == max(b - 1, a) // 1000 - a // 1000 + 1


def test_precursors_equal_a_search_over_all_pairs(spark):
    draw = random.Random(3)
    table = [(draw.randrange(3), draw.choice("abcd"), draw.randrange(0, 900)) for _ in range(250)]
    want = defaultdict(int)
    for seq, event, t in table:
        for before in {e for s, e, u in table if s == seq and 0 < t - u <= 50}:
            want[event, before] += 1
    starts = spark.createDataFrame(table, "seq_id long, event string, t_ms long")
    assert {(r["event"], r["before"]): r["n_preceded"] for r in precursors.preceded_counts(starts, 50).collect()} == want


def test_runs_of_a_series_alternate_without_gaps(spark):
    draw = random.Random(4)
    table = [(draw.randrange(2), draw.choice("xy"), draw.choice(["high", "low"]), draw.randrange(80), draw.randrange(3), 1.0) for _ in range(200)]
    table = [(*r[:2], "high" if (r[3] + r[4]) % 3 else "low", *r[3:]) for r in table]  # readings that tie agree in their state
    runs = readings.state_runs(spark.createDataFrame(table, "seq_id long, kind string, state string, ts long, order_id long, value double"))
    series = defaultdict(list)
    for r in runs.collect():
        series[r["seq_id"], r["kind"]].append((r["t_start"], r["t_end"], r["state"], r["n_readings"]))
    want = defaultdict(list)
    for seq, kind, state, ts, *_ in sorted(table, key=lambda r: (r[0], r[1], r[3], r[4])):
        own = want[seq, kind]
        if own and own[-1][2] == state:
            own[-1] = (own[-1][0], ts, state, own[-1][3] + 1)
        else:
            own[-1:] = [(own[-1][0], ts, *own[-1][2:])] if own else []
            own.append((ts, ts, state, 1))
    assert {k: sorted(v) for k, v in series.items()} == {k: sorted(v) for k, v in want.items()}


def test_upper_half_limits(spark):
    table = [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 3.0), ("b", 5.0), ("b", 5.0), ("b", 5.0), ("c", 1.0), ("c", float("inf"))]
    assert rows(readings.upper_half_limits(spark.createDataFrame(table, "kind string, value double"))) == [("a", 3.0), ("c", float("inf"))]


def test_equally_strong_broken_rules_go_to_the_smallest_label(spark):
    baskets = [(i, ["a", "b", "c"]) for i in range(8)] + [(8, ["a", "b"]), (9, ["d"])]
    b = spark.createDataFrame(baskets, "seq_id long, labels array<string>")
    found = rules.broken_rules(b, rules.directed_rules(b, F.lit(10), 0.5, 0.8))
    assert rows(found) == [(8, "c", "a", round(8 / 9, 9), 2)]
    assert rules.broken_rules(b, rules.directed_rules(b, F.lit(10), 1.0, 0.8)).count() == 0


def test_aborted_episode_patterns_equal_counting_all_sets(spark, odd_dir):
    status = dict(duck(odd_dir, "SELECT seq_id, status FROM episodes WHERE status IN ('aborted', 'closed')"))
    total = Counter(status.values())
    held = defaultdict(set)
    for seq, event in duck(odd_dir, f"WITH {CURRENT_LOG_CTE} SELECT seq_id, event FROM presence"):
        if seq in status:
            held[seq].add(event)
    single = Counter((event, status[seq]) for seq, events in held.items() for event in events)
    common = {event for (event, s), n in single.items() if n / total[s] >= 0.15}
    count = Counter((sets, status[seq]) for seq, events in held.items() for k in range(1, 6) for sets in combinations(sorted(events & common), k))
    want = {sets: (count[sets, "aborted"], count[sets, "closed"]) for sets, s in count if count[sets, s] / total[s] >= 0.15}
    got = {tuple(r["events"]): r for r in log_insights.aborted_episode_patterns(spark, odd_dir).collect()}
    assert {k: (r["n_aborted"], r["n_closed"]) for k, r in got.items()} == want and max(map(len, want)) in (2, 3, 4)
    a, c = total["aborted"], total["closed"]
    for n_a, n_c in want.values():
        r = next(r for r in got.values() if (r["n_aborted"], r["n_closed"]) == (n_a, n_c))
        expected = [[a * (n_a + n_c) / (a + c), c * (n_a + n_c) / (a + c)], [a * (a + c - n_a - n_c) / (a + c), c * (a + c - n_a - n_c) / (a + c)]]
        assert r["chi2"] == pytest.approx(sum((x - e) ** 2 / e for xs, es in zip(((n_a, n_c), (a - n_a, c - n_c)), expected, strict=True) for x, e in zip(xs, es, strict=True)))


def test_support_history_follows_revisions(spark):
    """Episode 1 has "a" until a tombstone comes, episode 2 opens after its rows arrive, and two instances share a label."""
    log = [(1, 1, False, 1, "a", 1), (1, 1, False, 1, "a", 1), (1, 2, True, 1, "a", 3), (2, 1, False, 2, "a", 1), (3, 1, False, 2, "a", 2),
           (4, 1, False, 1, "b", 4), (4, 2, False, 1, "c", 4), (5, 1, False, 9, "a", 1), (6, 1, False, None, "a", 1), (7, 1, False, 1, None, 1)]
    day = lambda c: F.expr(f"timestamp'2026-03-01 23:59:59' + make_interval(0, 0, 0, {c} - 1)")
    rows_of = lambda t: spark.createDataFrame(t, "inst_id long, rev int, deleted boolean, seq_id long, event string, d int").withColumn("arrived_at", day("d"))
    episodes = spark.createDataFrame([(1, 1), (2, 3)], "seq_id long, d int").withColumn("opened_at", day("d"))
    found = sorted((r["day"].day, *r[1:]) for r in history.support_by_day(rows_of(log), episodes).collect())
    assert found == [(1, "a", 1, 1.0, 0), (1, "c", 0, 0.0, 1), (2, "a", 1, 1.0, 0), (2, "c", 0, 0.0, 1), (3, "a", 1, 0.5, 1), (3, "c", 0, 0.0, 1),
                     (4, "a", 1, 0.5, 1), (4, "c", 1, 0.5, 1)]
    assert not history.support_by_day(rows_of([]), episodes).count()
