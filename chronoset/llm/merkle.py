"""A Merkle manifest of a table: one root for all rows, and a proof for each of them.

The rows of a group, in order, are leaves of a tree in which every ``FAN`` consecutive nodes have one parent. Builders
take aligned runs of leaves and append each node to a log as soon as its last leaf is there (postorder). Complete
subtrees have known sizes, so the position of any node in its log follows from its level and place alone: no node
stores a link, and the siblings that make up a proof are read straight from their positions.

A run is one row of a log. Its top node is a leaf of the next, much shorter log, until each group has one node left. The groups' top nodes then go through the same steps and leave the root. Every step is a
join or grouping on runs, so no task holds more than a run, however large a group is.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoset.operators.ranking import dense_positions
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table

FAN = 3
#: Levels that a builder adds above the leaves of a run, which has up to ``FAN ** RUN_LEVELS`` leaves.
RUN_LEVELS = 7
#: Bytes of a digest.
SIZE = 32


def digest_of(values: list[Column]) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and itself; null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def position(level: int, place: int, leaves: int) -> int:
    """Where node ``place`` of a level stands in the log of a run of so many leaves.

    It is appended when leaf ``last`` is there, after all nodes that were complete before that leaf, and after those
    of lower levels that end with the same leaf.
    """
    last, before = min((place + 1) * FAN**level, leaves) - 1, level
    while last:
        before += last
        last //= FAN
    return before


def parent(digests: list[bytes]) -> bytes:
    """The digest of a parent: that of its children's digests, as hex text, one after another."""
    return sha256(b"".join(digests).hex().encode()).digest()


def height(leaves: int) -> int:
    """How many levels above its leaves a tree has."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FAN), levels + 1
    return levels


def append_run(leaves: list[bytes], levels: int) -> bytes:
    """The log of a run: its nodes in the order in which they are complete."""
    log, open_nodes = bytearray(), [[] for _ in range(levels + 1)]
    for k, node in enumerate(leaves):
        for level in range(levels + 1):
            log += node
            open_nodes[level].append(node)
            if level == levels or len(open_nodes[level]) < FAN and k + 1 < len(leaves):
                break
            node = parent(open_nodes[level])
            open_nodes[level] = []
    return bytes(log)


def siblings(log: bytes, place: int, leaves: int, levels: int) -> list[tuple[int, bytes]]:
    """Per level of a run, upwards: a node's place among its parent's children, and the others' digests."""
    path = []
    for level in range(levels):
        first, end = place // FAN * FAN, min(place // FAN * FAN + FAN, -(-leaves // FAN**level))
        others = [SIZE * position(level, k, leaves) for k in range(first, end) if k != place]
        path.append((place - first, b"".join([log[a : a + SIZE] for a in others])))
        place //= FAN
    return path


def fold(digest: bytes, path: list[tuple[int, bytes]]) -> bytes:
    """The root that follows from a node's digest and its path."""
    for at, others in path:
        cut = SIZE * at
        digest = sha256((others[:cut] + digest + others[cut:]).hex().encode()).digest()
    return digest


_PATH = "array<struct<at: int, others: binary>>"


def _build(run_levels: int):
    """One row of a log from the leaves of a run."""
    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        total, key, run = (group[c][0].as_py() for c in ("total", "grp", "run"))
        levels = min(height(total), run_levels)
        log = append_run(group["digest"].to_pylist(), levels)
        return pa.table({"grp": pa.array([key], pa.int64()), "run": pa.array([run], pa.int64()), "total": pa.array([-(-total // FAN**run_levels)], pa.int64()),
                         "leaves": pa.array([len(group)], pa.int32()), "levels": pa.array([levels], pa.int32()), "log": pa.array([log], pa.binary())})

    return build


def run_of(place: str, run_levels: int) -> Column:
    return F.expr(f"{place} div {FAN**run_levels}")


def grow(leaves: DataFrame, run_levels: int = RUN_LEVELS) -> list[DataFrame]:
    """The logs over ``leaves`` (``grp``, ``place`` from 0, ``total``, ``digest``), lowest first.

    The last one has a single run for each group, whose last node is the group's root.
    """
    logs = []
    while True:
        runs = leaves.withColumn("run", run_of("place", run_levels)).groupBy("grp", "run")
        log = runs.applyInArrow(_build(run_levels), "grp long, run long, total long, leaves int, levels int, log binary")
        logs.append(write_table(log, fresh_dir(leaves.sparkSession, "node-log")))
        if not logs[-1].where("total > 1").count():
            return logs
        leaves = logs[-1].select("grp", F.col("run").alias("place"), "total", top_node(F.col("log")).alias("digest"))


def top_node(log: Column) -> Column:
    return F.substring(log, -SIZE, SIZE)


_ARROW_PATH = pa.list_(pa.struct([("at", pa.int32()), ("others", pa.binary())]))


def _leaf_path(run: dict, place: int) -> list[tuple[int, bytes]]:
    """The path from a leaf, given by its place in the whole log, to the top node of its run."""
    return siblings(run["log"], place - run["first"], run["leaves"], run["levels"])


def _paths(nodes: pa.Table, runs: pa.Table) -> pa.Table:
    """The whole path to the root for each node that is a leaf of this run."""
    run = runs.to_pylist()[0]
    upper = [(p["at"], p["others"]) for p in run["path"]]
    found = [_leaf_path(run, p) + upper for p in nodes["place"].to_pylist()]
    return pa.table({"grp": nodes["grp"], "place": nodes["place"],
                     "path": pa.array([[{"at": at, "others": others} for at, others in path] for path in found], _ARROW_PATH)})


def paths_of(nodes: DataFrame, runs: DataFrame, run_levels: int) -> DataFrame:
    """The paths of nodes (``grp``, ``place``) through the runs that have them as leaves."""
    both = nodes.select("grp", "place", run_of("place", run_levels).alias("run")).groupBy("grp", "run").cogroup(runs.groupBy("grp", "run"))
    return both.applyInArrow(_paths, f"grp long, place long, path {_PATH}")


def runs_with_paths(logs: list[DataFrame], above: DataFrame, run_levels: int) -> DataFrame:
    """The runs of the lowest log, each with the path from its top node to the root.

    ``above`` has the path of every group's root (``grp``, ``path``). From log to log downwards, the top
    node of a run is a leaf of the log above, where its siblings have known positions.
    """
    needed = lambda runs: runs.select("grp", "run", (F.col("run") * FAN**run_levels).alias("first"), "leaves", "levels", "log", "path")
    runs = needed(logs[-1].join(above, "grp"))
    for log in reversed(logs[:-1]):
        paths = paths_of(log.select("grp", F.col("run").alias("place")), runs, run_levels)
        runs = needed(log.join(paths.withColumnRenamed("place", "run"), ["grp", "run"]))
    return runs


def _prove(rows: pa.Table, runs: pa.Table) -> pa.Table:
    """Proof and recomputed root of each row of a run."""
    run = runs.to_pylist()[0]
    upper, tops = [(p["at"], p["others"]) for p in run["path"]], {}
    upper_siblings = b"".join(others for _, others in upper)
    proofs, folded = [], []
    for place, digest, shown in zip(rows["place"].to_pylist(), rows["digest"].to_pylist(), rows["shown"].to_pylist(), strict=True):
        path = _leaf_path(run, place)
        proofs.append(sha256((b"".join([others for _, others in path]) + upper_siblings).hex().encode()).hexdigest())
        top = fold(digest if shown is None else shown, path)
        if top not in tops:  # rows as they were all reach the run's own top node
            tops[top] = fold(top, upper).hex()
        folded.append(tops[top])
    return pa.table({"key": rows["key"], "digest": rows["digest"], "proof_sha256": proofs, "folded_root": folded, "grp": rows["grp"]})


def prove_rows(rows: DataFrame, key: str, group: str, columns: list[str], changed: dict[str, Column] | None = None,
               run_levels: int = RUN_LEVELS) -> DataFrame:
    """A leaf, a proof and a check against the root for every row.

    The rows of each ``group`` (null is one) stand in the order of ``key`` (null first; equal keys by their
    digest). A leaf is the digest of the named ``columns``. ``changed`` may replace some of these columns by what is
    to be checked instead of the row itself; null there stands for a null value.

    Returns ``key``, ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256`` (digest of all siblings on
    the way up, left to right), ``folded_root`` (what the checked row and those siblings give) and ``verified``
    (whether that is the root). Digests are hex text. An empty table gives no rows.
    """
    spark = rows.sparkSession
    changed = changed or {}
    leaf, shown = digest_of([F.col(c) for c in columns]), digest_of([changed.get(c, F.col(c)) for c in columns])
    differs = F.lit(False)
    for c, value in changed.items():
        differs = differs | ~value.eqNullSafe(F.col(c))
    leaves = rows.select(F.col(key).alias("key"), F.col(group).alias("name"), leaf.alias("digest"), F.when(differs, shown).alias("shown"))
    leaves = dense_positions(leaves, ["name", "key", "digest"], out="at")
    groups = leaves.groupBy("name").agg(F.min("at").alias("first"), F.count("*").alias("total"))
    groups = write_table(dense_positions(groups, "name", out="grp"), fresh_dir(spark, "groups"))
    placed = leaves.join(groups, leaves["name"].eqNullSafe(groups["name"])).select(
        "key", "grp", (F.col("at") - F.col("first")).alias("place"), "total", "digest", "shown")
    placed = write_table(placed, fresh_dir(spark, "leaves"))

    logs = grow(placed.select("grp", "place", "total", "digest"), run_levels)
    subroots = logs[-1].select("grp", top_node(F.col("log")).alias("digest"))
    tops = subroots.select(F.lit(0).cast("long").alias("grp"), F.col("grp").alias("place"), F.lit(groups.count()).cast("long").alias("total"), "digest")
    upper = grow(tops, run_levels)
    root = F.lower(upper[-1].select(F.hex(top_node(F.col("log")))).scalar())

    start = spark.range(1).select(F.col("id").alias("grp"), F.array().cast(_PATH).alias("path"))
    to_root = paths_of(tops, runs_with_paths(upper, start, run_levels), run_levels)
    runs = runs_with_paths(logs, to_root.select(F.col("place").alias("grp"), "path"), run_levels)
    kind = rows.schema[key].dataType.simpleString()
    proofs = placed.withColumn("run", run_of("place", run_levels)).groupBy("grp", "run").cogroup(runs.groupBy("grp", "run")).applyInArrow(
        _prove, f"key {kind}, digest binary, proof_sha256 string, folded_root string, grp long")
    text = lambda digest: F.lower(F.hex(digest))
    return proofs.join(subroots.select("grp", text(F.col("digest")).alias("subroot")), "grp").select(
        F.col("key").alias(key), text(F.col("digest")).alias("leaf"), "subroot", root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))
