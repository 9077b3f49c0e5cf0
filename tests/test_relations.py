"""Time relations between intervals: the whole hierarchy and dense sequences, on rows made up for the tests."""

from __future__ import annotations

import glob
import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chronoset.operators import temporal
from chronoset.session import shared_dir

SCHEMA = "seq_id long, event string, t_start double, t_end double"


def relation(x, y):
    (xs, xe, _), (ys, ye, _) = x, y
    if xs == ys:
        return "equals" if xe == ye else "starts"
    if xe <= ys:
        return "before" if xe < ys else "meets"
    return "overlaps" if xe < ye else "finished_by" if xe == ye else "contains"


def table(sequences: int, instances: int, span: int, labels: str = "abcd", seed: int = 1) -> list[tuple]:
    draw = random.Random(seed)
    return [(s, draw.choice(labels), float(a := draw.randrange(span)), float(a + draw.choice([0, 1, 2, 5, span // 3]))) for s in range(sequences) for _ in range(instances)]


def test_hierarchy_equals_a_search_over_all_tuples(spark):
    rows, n = table(12, 7, 9), 12
    sequences, held = defaultdict(set), defaultdict(set)
    for seq, event, a, b in rows:
        sequences[seq].add((a, b, event))
    for seq, own in sequences.items():
        for k in range(1, 5):
            for xs in combinations(sorted(own), k):
                events = tuple(x[2] for x in xs)
                if len(set(events)) == k:
                    held[k, events, tuple(relation(xs[i], xs[j]) for j in range(k) for i in range(j))].add(seq)
    want = {(*key, len(s)) for key, s in held.items() if len(s) >= 3}
    got = temporal.relation_hierarchy(spark.createDataFrame(rows, SCHEMA), F.lit(n), 3 / n).collect()
    assert {(r["level"], tuple(r["events"]), tuple(r["relations"]), r["seq_count"]) for r in got} == want and len(got) == len(want)
    assert max(r["level"] for r in got) >= 3
    assert temporal.relation_hierarchy(spark.createDataFrame([], SCHEMA), F.lit(0), 0.5).count() == 0


def test_occurrences_of_rare_patterns_are_not_stored(spark):
    spans = [(0.0, 9.0), (0.0, 12.0), (10.0, 12.0), (9.0, 12.0), (5.0, 12.0), (5.0, 9.0), (5.0, 8.0)]  # one for each relation
    rows = [(s, event, *span) for s, b in enumerate(spans) for event, span in (("a", (0.0, 9.0)), ("b", b))]
    stored = lambda: set(glob.glob(f"{shared_dir(spark)}/chronoset/occurrences-*"))
    earlier = stored()
    got = temporal.relation_hierarchy(spark.createDataFrame(rows, SCHEMA), F.lit(7), 0.5).collect()
    assert {(tuple(r["events"]), r["seq_count"]) for r in got} == {(("a",), 7), (("b",), 7)}
    assert sum(spark.read.parquet(folder).count() for folder in stored() - earlier) == len(rows)


@pytest.mark.parametrize("instances,span", [(1500, 900), (1200, 40), (20, 6)])
def test_relations_of_dense_sequences_equal_all_pairs(spark, instances, span):
    rows = table(2, instances, span, "abcdefg")
    want = set()
    for seq in {r[0] for r in rows}:
        own = sorted({(a, b, event) for s, event, a, b in rows if s == seq})
        want |= {(seq, x[2], relation(x, y), y[2]) for x, y in combinations(own, 2) if x[2] != y[2]}
        want |= {(seq, y[2], "equals", x[2]) for x, y in combinations(own, 2) if x[2] != y[2] and x[:2] == y[:2]}
    assert {tuple(r) for r in temporal.relation_presence(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_a_sequence_of_100000_instances_ends(spark):
    start = F.rand(1) * 86_400
    dense = spark.range(100_000).select(F.lit(1).alias("seq_id"), F.concat(F.lit("e"), F.col("id") % 20).alias("event"), start.alias("t_start"))
    found = temporal.relation_presence(dense.withColumn("t_end", F.col("t_start") + 20_000 * F.rand(2)))
    assert {r["relation"]: r["n"] for r in found.groupBy("relation").agg(F.count("*").alias("n")).collect()} == {"before": 380, "overlaps": 380, "contains": 380}


def test_short_sequences_are_dealt_out_once(spark, capsys):
    temporal._compared(spark.createDataFrame(table(5, 20, 6), SCHEMA), 3).explain()
    keys = re.findall(r"Exchange hashpartitioning\((\w+)#\w+, (\w+)", capsys.readouterr().out)
    assert keys and set(keys) == {("seq_id", "3")}
