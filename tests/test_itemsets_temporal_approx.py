"""Itemset levels, temporal relations and approximations against brute force."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F

from chronoset.operators import itemsets, mining, temporal
from chronoset.plans import approximate, log_inputs, log_mining


def _random_baskets(seed=3, n=120):
    rnd = random.Random(seed)
    return [(i, sorted(set(rnd.sample("ABCDEFG", rnd.randint(0, 6))))) for i in range(n)]


def test_itemsets_match_brute_force(spark):
    data = _random_baskets()
    b = spark.createDataFrame(data, "seq_id bigint, labels array<string>")
    got = {tuple(r.events): r.seq_count for r in itemsets.frequent_itemsets(b, F.lit(120.0), 0.2).collect()}
    want = {}
    for k in range(1, 8):
        for combo in itertools.combinations("ABCDEFG", k):
            c = sum(1 for _, l in data if set(combo) <= set(l))
            if c / 120 >= 0.2:
                want[combo] = c
    assert got == want
    maximal = {tuple(r.events) for r in itemsets.maximal_itemsets(itemsets.frequent_itemsets(b, F.lit(120.0), 0.2)).collect()}
    assert maximal == {s for s in want if not any(set(s) < set(t) for t in want)}


def test_follows_handles_zero_length_and_ties(spark):
    # Made-up instances: one label with a zero-length interval sharing its point with another.
    rows = [(1, 1, "A", 5.0, 5.0), (1, 2, "A", 5.0, 7.0), (2, 3, "B", 1.0, 4.0), (2, 4, "B", 2.0, 3.0),
            (3, 5, "C", 0.0, 1.0), (3, 6, "D", 1.0, 2.0), (4, 7, "E", 3.0, 3.0)]
    inst = spark.createDataFrame(rows, "seq_id bigint, inst_id bigint, event string, t_start double, t_end double")
    got = {(r.seq_id, r.event_a, r.event_b) for r in temporal.follows_presence(inst).collect()}
    assert got == {(1, "A", "A"), (3, "C", "D")}


def test_approx_support_within_error(spark, mid_dir):
    exact = {r.event: r.seq_count for r in log_mining.event_support(spark, mid_dir).collect()}
    est = {r.event: r.est_count for r in approximate.approx_event_support(spark, mid_dir).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[e] - exact[e]) <= 0.05 * exact[e] for e in exact)


def test_approx_pairs_keep_and_drop(spark, mid_dir):
    exact = {(r.event_a, r.event_b): r.support for r in
             mining.pair_counts(log_inputs.episode_baskets(spark, mid_dir)).withColumn(
                 "support", F.col("seq_count") / log_inputs.episode_count(spark, mid_dir)).collect()}
    got = {(r.event_a, r.event_b): r.est_support for r in approximate.approx_pair_support(spark, mid_dir, 0.01).collect()}
    assert all(k in got for k, s in exact.items() if s >= 0.01)
    assert all(exact[k] >= 0.009 and abs(v - exact[k]) <= 0.05 * exact[k] for k, v in got.items())


def test_top_pairs(spark, mid_dir):
    counts = sorted((r.seq_count for r in mining.pair_counts(log_inputs.episode_baskets(spark, mid_dir), self_pairs=False).collect()), reverse=True)
    ck = counts[19]
    got = approximate.approx_top_pairs(spark, mid_dir, 20).collect()
    assert len(got) == 20 and all(r.est_count >= 0.95 * ck for r in got)


def test_chain_hierarchy_matches_brute_force(spark):
    # Made-up episodes of labelled intervals.
    rnd = random.Random(11)
    rows = []
    for s in range(40):
        for _ in range(rnd.randint(0, 6)):
            a = rnd.randint(0, 20)
            rows.append((s, rnd.choice("PQRS"), float(a), float(a + rnd.randint(0, 5))))
    inst = spark.createDataFrame(rows, "seq_id bigint, event string, t_start double, t_end double")
    got = {tuple(r.chain): r.seq_count for r in temporal.chain_hierarchy(inst, F.lit(40.0), 0.1).collect()}

    def holds(seq_rows, chain):
        end = float("-inf")
        for label in chain:
            ends = [e for (l, st, e) in seq_rows if l == label and st >= end]
            if not ends:
                return False
            end = min(ends)
        return True

    by_seq = {}
    for s, l, st, e in rows:
        by_seq.setdefault(s, []).append((l, st, e))
    want = {}
    for k in range(1, 5):
        for chain in itertools.permutations("PQRS", k):
            c = sum(1 for r in by_seq.values() if holds(r, chain))
            if c / 40 >= 0.1:
                want[chain] = c
    assert got == want
