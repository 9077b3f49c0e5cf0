"""Nearest neighbours by inner product through a forest of random-projection trees.

A tree splits vectors by their projections on random directions at right angles to each other, each level at the
medians of a sample. A query starts in all trees at once: one priority queue holds the branches it hasn't entered, nearest
first, and leaves come out of it until they hold a given share of all vectors. What lies in those leaves is ranked by
exact inner products.

Every vector is indexed, copies once. Rows stay where they are; queries and the leaves they visit are written once
and stream past them. How large a share is needed depends on the vectors, so it is measured on the
sample against a full search there.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.llm.vectors import best, dimension, gathered, is_finite, matrix, stored_batches
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table
from chronoset.sources.tables import table_path

#: Vectors that the forest is fitted on, about; all if there are fewer. The sample goes through the driver.
SAMPLE = 16_384
TREES = 4
#: Vectors of the sample in a leaf.
LEAF_SAMPLE = 32
#: Share of the true neighbours that the searches of the sample must find, and queries that measure it.
RECALL, TRIALS = 0.96, 300
#: Vectors searched at a time in a task, queries that meet them together, and hits held before the worst go.
BLOCK_ROWS, BATCH_QUERIES, HELD_HITS = 1 << 17, 1024, 4_000_000


class Forest:
    """The trees. A vector goes right of a node if its projection isn't below the node's threshold.

    For inner products of vectors of any length, each indexed vector gets one more component, which makes all equally
    long; a query has 0 there. The nearest vectors by distance are then those of largest inner product.
    """

    def __init__(self, sample: np.ndarray, longest: float, trees: int = TREES, leaf: int = LEAF_SAMPLE, seed: int = 1):
        self.longest = longest
        dim = sample.shape[1] + 1
        self.depth = min(max(0, int(np.log2(max(1, len(sample)) / leaf))), dim)
        random = np.random.default_rng(seed)
        self.directions = np.concatenate([np.linalg.qr(random.normal(size=(dim, self.depth)))[0] for _ in range(trees)], axis=1)
        self.thresholds = np.zeros((trees, 1 << self.depth))  # of node k at place k; the root is 1, the children of k are 2k and 2k + 1
        split = self.project(sample, indexed=True)
        for tree in range(trees):
            node = np.ones(len(sample), np.int64)
            for level in range(self.depth):
                x = split[:, tree, level]
                order = np.lexsort((x, node))
                nodes, first, size = np.unique(node[order], return_index=True, return_counts=True)
                self.thresholds[tree, nodes] = x[order[first + size // 2]]
                node = 2 * node + (x >= self.thresholds[tree, node])
        self.sizes = np.stack([np.bincount(x, minlength=1 << self.depth) for x in self.leaves(sample).T]) / max(1, len(sample))

    def project(self, vectors: np.ndarray, indexed: bool) -> np.ndarray:
        """Projections by vector, tree and level."""
        vectors = vectors / self.longest
        more = np.sqrt(np.maximum(0, 1 - (vectors**2).sum(axis=1))) if indexed else np.zeros(len(vectors))
        return (np.column_stack([vectors, more]) @ self.directions).reshape(len(vectors), len(self.thresholds), self.depth)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each indexed vector in each tree, from 0."""
        x = self.project(vectors, indexed=True)
        trees = np.arange(len(self.thresholds))
        node = np.ones(x.shape[:2], np.int64)
        for level in range(self.depth):
            node = 2 * node + (x[:, :, level] >= self.thresholds[trees, node])
        return node - (1 << self.depth)

    def search(self, queries: np.ndarray, share: float) -> list[list[int]]:
        """For each query the leaves it visits, tree * leaves + leaf, nearest first, until they hold this share of all."""
        depth, leaves = self.depth, 1 << self.depth
        thresholds, sizes = self.thresholds.tolist(), self.sizes.tolist()
        out = []
        for x in self.project(queries, indexed=False).tolist():
            queue, visited, held = [(0.0, tree, 1, 0) for tree in range(len(x))], [], 0.0
            while queue and held < share:
                far, tree, node, level = heappop(queue)
                at, cuts = x[tree], thresholds[tree]
                while level < depth:
                    gap = at[level] - cuts[node]
                    node, level = 2 * node + (gap >= 0), level + 1
                    heappush(queue, (far + gap * gap, tree, node ^ 1, level))
                visited.append(tree * leaves + node - leaves)
                held += sizes[tree][node - leaves]
            out.append(visited)
        return out

    def visits(self, queries: np.ndarray, share: float) -> np.ndarray:
        """Whether each query visits each leaf, with the leaves of all trees side by side."""
        out = np.zeros((len(queries), len(self.thresholds) << self.depth), bool)
        for line, leaves in zip(out, self.search(queries, share), strict=True):
            line[leaves] = True
        return out


def needed_share(forest: Forest, sample: np.ndarray, neighbours: int, recall: float = RECALL) -> float:
    """The least share of vectors, summed over the trees, that finds ``recall`` of the true neighbours in the sample."""
    asked = sample[:: max(1, len(sample) // TRIALS)]
    truth = np.argsort(-(asked @ sample.T), axis=1, kind="stable")[:, : neighbours + 1]
    places = forest.leaves(sample)[truth] + (np.arange(len(forest.thresholds)) << forest.depth)
    share = 1 / 64
    while share < len(forest.thresholds):
        visited = forest.visits(asked, share)
        found = np.take_along_axis(visited, places.reshape(len(asked), -1), axis=1).reshape(places.shape).any(axis=2)
        if found.mean() >= recall:
            return share
        share *= 1.25
    return np.inf


class Hits:
    """The best hits of a batch of queries, found leaf by leaf."""

    def __init__(self, queries: int, most: int):
        self.most, self.limit = most, np.full(queries, -np.inf)
        self.parts, self.size = [], 0

    def add(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        line, column = np.nonzero(scores >= self.limit[queries][:, None])
        self.parts.append((queries[line], rows[column], scores[line, column]))
        self.size += len(line)
        if self.size > HELD_HITS:
            self.cut()

    def cut(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keep the best of each query (rows stand in the order that decides ties), each row once."""
        query, row, score = (np.concatenate(c) for c in zip(*self.parts, strict=True)) if self.parts else (np.empty(0, np.int64),) * 3
        key = np.unique(query * (1 << 32) + row, return_index=True)[1]
        query, row, score = query[key], row[key], score[key]
        order = np.lexsort((row, -score, query))
        query, row, score = query[order], row[order], score[order]
        first = np.searchsorted(query, np.arange(len(self.limit) + 1))
        keep = np.arange(len(query)) - first[query] < self.most
        full = np.flatnonzero(np.diff(first) >= self.most)
        self.limit[full] = score[first[full] + self.most - 1]
        self.parts, self.size = [(query[keep], row[keep], score[keep])], int(keep.sum())
        return self.parts[0]


def _rank_leaves(forest: Forest, queries: str, dim: int, most: int):
    """Per task: index each block of vectors, and rank what lies in the leaves that each stored query visits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaves = len(forest.thresholds) << forest.depth
        for table in gathered(batches, BLOCK_ROWS):
            table = table.take(pa.compute.sort_indices(pa.compute.list_element(table["members"], 0)))
            rows, members = matrix(table["vector"], dim), table["members"]
            own = forest.leaves(rows) + (np.arange(len(forest.thresholds)) << forest.depth)
            order = np.argsort(own.T.reshape(-1), kind="stable")
            held = np.searchsorted(own.T.reshape(-1)[order], np.arange(leaves + 1))
            order %= len(rows)
            for batch in stored_batches(queries, BATCH_QUERIES):
                asked, hits = matrix(batch.column("vector"), dim), Hits(len(batch), most)
                visited = batch.column("leaves")
                who, leaf = np.repeat(np.arange(len(batch)), visited.value_lengths().to_numpy()), visited.flatten().to_numpy()
                by_leaf = np.argsort(leaf, kind="stable")
                asks = np.searchsorted(leaf[by_leaf], np.arange(leaves + 1))
                for k in np.flatnonzero((np.diff(held) > 0) & (np.diff(asks) > 0)).tolist():
                    inside, askers = order[held[k] : held[k + 1]], who[by_leaf[asks[k] : asks[k + 1]]]
                    for a in range(0, len(inside), 4096):
                        part = inside[a : a + 4096]
                        hits.add(askers, part, asked[askers] @ rows[part].T)
                query, row, _ = hits.cut()
                scores = np.concatenate([(asked[query[a : a + 65536]] * rows[row[a : a + 65536]]).sum(axis=1) for a in range(0, len(query), 65536)] or [np.empty(0)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("form").take(pa.array(query)), members.take(pa.array(row)).combine_chunks(), pa.array(scores)], ["form", "members", "score"])

    return run


def nearest_neighbours(rows: DataFrame, asks: Column, neighbours: int = 20, key: str = "vec_id", vector: str = "embedding",
                       recall: float = RECALL) -> DataFrame:
    """The rows of largest inner product with each row where ``asks`` holds, itself left out.

    Returns ``query_id``, ``rank`` (from 1, best first, equal scores by the smaller key), ``vec_id`` and ``score``, a
    double; fewer than ``neighbours`` where there are fewer rows. Rows without a key, and vectors that are null,
    empty, zero or hold a null or non-finite component take no part. Copies of a vector are searched once, however
    many there are. Keys are whole numbers; other columns are ignored.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("vector"), F.coalesce(asks, F.lit(False)).alias("asks"))
    usable = usable.where(F.col("key").isNotNull() & is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
    dim, most = dimension(usable, "vector"), neighbours + 1
    if not dim:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    # Copies share a form. Of each form, the smallest keys are all that can appear in a result.
    # Adding 0.0 turns -0.0 into 0.0, so vectors that compare as equal share a form.
    even = F.transform("vector", lambda x: x + F.lit(0).cast(rows.schema[vector].dataType.elementType))
    usable = usable.withColumn("form", F.struct(F.xxhash64(even).alias("one"), F.xxhash64(F.lit(1), F.reverse(even)).alias("two")))
    forms = best(usable, ["form"], [F.col("key")], most).groupBy("form").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("key")).alias("members"))
    forms = write_table(forms, fresh_dir(spark, "vector-forms"))

    n, longest = forms.agg(F.count("*"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))).first()
    sampled = forms.where(F.pmod(F.xxhash64("form"), F.lit(max(n, 1))) < SAMPLE).select("vector").toArrow()
    sample = matrix(sampled["vector"], dim)
    forest = Forest(sample, float(np.sqrt(longest)))
    share = needed_share(forest, sample, max(1, round(neighbours * len(sample) / n)), recall)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = forest.search(matrix(batch.column("vector"), dim), share)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], ["form", "vector", "leaves"])

    askers = usable.where("asks").select("key", "form")
    folder = fresh_dir(spark, "queries")
    form = "form struct<one: long, two: long>"
    kind = rows.schema[vector].dataType.simpleString()
    asked = forms.join(askers.select("form").distinct(), "form", "left_semi").select("form", "vector")
    write_table(asked.mapInArrow(visit, f"{form}, vector {kind}, leaves array<int>"), folder)

    found = forms.select("vector", "members").mapInArrow(_rank_leaves(forest, folder, dim, most), f"{form}, members array<long>, score double")
    found = best(found, ["form"], [F.col("score").desc(), F.col("members")[0]], most)
    each = F.transform("members", lambda m: F.struct((-F.col("score")).alias("score"), m.alias("key")))
    lists = found.groupBy("form").agg(F.slice(F.sort_array(F.flatten(F.collect_list(each))), 1, most).alias("found"))
    own = askers.join(lists, "form").select(F.col("key").alias("query_id"), F.slice(F.filter("found", lambda f: f["key"] != F.col("key")), 1, neighbours).alias("found"))
    return own.select("query_id", F.posexplode("found")).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.key").alias("vec_id"), (-F.col("col.score")).alias("score"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    return nearest_neighbours(spark.read.parquet(table_path(data_dir, "embeddings")), F.col("vec_id") % 20 == 0)
