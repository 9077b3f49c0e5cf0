"""Leaves, proofs and roots against a tree built the plain way."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from chronoset.llm import merkle


def hashed(parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf its siblings from the bottom up."""
    proofs, where, level = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(level) > 1:
        for i, at in enumerate(where):
            first = at // 3 * 3
            proofs[i] += [d for k, d in enumerate(level[first : first + 3], first) if k != at]
            where[i] = at // 3
        level = [hashed(level[k : k + 3]) for k in range(0, len(level), 3)]
    return level[0], proofs


def plain_manifest(rows):
    """doc_id -> (leaf, subroot, root, digest of the proof) for (doc_id, source, text) rows."""
    shown = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, source, text in sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), r[0])):
        groups.setdefault(source, []).append((i, hashed([shown(i), shown(source), shown(text)])))
    trees = [plain_tree([leaf for _, leaf in g]) for g in groups.values()]
    root, upper = plain_tree([t[0] for t in trees])
    return {i: (leaf, subroot, root, hashed(proof + above)) for g, (subroot, proofs), above in zip(groups.values(), trees, upper, strict=True)
            for (i, leaf), proof in zip(g, proofs, strict=True)}


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, levels):
    sizes = {None: 1, "": 4, "a": 61, "é": 9, "z": 2, "😀": 28, "Z": 3}
    rows = [(1000 * g + i, source, [None, "", "x\ny" * i, "long " * 20_000, "ß\n"][i % 5]) for g, (source, n) in enumerate(sizes.items()) for i in range(n)]
    table = spark.createDataFrame([(*r, 1, "p") for r in rows], "doc_id long, source string, text string, place int, leaf string").repartition(5)
    # Every third text is shown with its line breaks taken out, as if damaged on the way.
    damaged = F.when(F.col("doc_id") % 3 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = merkle.prove_rows(table, "doc_id", "source", ["doc_id", "source", "text"], {"text": damaged}, levels).collect()
    want = plain_manifest(rows)
    assert len(got) == len(rows) and {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in got} == want
    intact = {i: i % 3 > 0 or "\n" not in (text or "") for i, _, text in rows}
    assert {r["doc_id"]: r["verified"] for r in got} == intact and all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


def test_manifest_of_one_row_of_repeated_rows_and_of_none(spark):
    schema = "doc_id long, source string, text string"
    prove = lambda rows: merkle.prove_rows(spark.createDataFrame(rows, schema), "doc_id", "source", ["doc_id", "text"]).collect()
    one, = prove([(None, None, None)])
    assert one["leaf"] == one["subroot"] == one["root"] == hashed(["--"]) and one["proof_sha256"] == hashed([]) and one["verified"]
    assert [r["verified"] for r in prove([(1, "a", "t")] * 5 + [(1, "a", "u")])] == [True] * 6
    assert prove([]) == []


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 8, 9, 10, 26, 27])
def test_positions_address_every_node_of_a_log_once(leaves):
    levels = merkle.height(leaves)
    size = len(merkle.append_run([bytes(32)] * leaves, levels)) // 32
    counts = [-(-leaves // 3**level) for level in range(levels + 1)]
    assert sorted(merkle.position(level, k, leaves) for level, n in enumerate(counts) for k in range(n)) == list(range(size))
