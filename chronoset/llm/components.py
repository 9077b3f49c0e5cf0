"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table

#: Edges that a task joins into stars at a time; about 100 bytes of memory each.
CHUNK_EDGES = 1_000_000


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace edges by one from each node to the smallest node it reaches over them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while len(a):
        top_a, top_b = least[a], least[b]
        apart = top_a != top_b
        a, b, top_a, top_b = a[apart], b[apart], top_a[apart], top_b[apart]
        np.minimum.at(least, np.maximum(top_a, top_b), np.minimum(top_a, top_b))
        while (further := least[least]).tobytes() != least.tobytes():
            least = further
    moved = least != np.arange(len(nodes))
    return nodes[moved], nodes[least[moved]]


def _join_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shorten the paths among the edges that a task reads; rows are (u, v) with u > v."""
    held, n = [], 0

    def joined() -> pa.RecordBatch:
        u, v = stars(*(np.concatenate([b.column(k).to_numpy() for b in held]) for k in (0, 1)))
        return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], ["u", "v"])

    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= CHUNK_EDGES:
            yield joined()
            held, n = [], 0
    if held:
        yield joined()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of its component for every node of ``edges`` (columns ``a``, ``b``).

    Each round first joins the edges that lie in one task into stars, without a shuffle. Then each node
    links its larger neighbours, and after that its smaller ones, to the smallest node it sees. It ends when every component is a star around its smallest node, so a search that
    starts from an earlier result and some new edges is short. No task gathers a component, and the
    number of edges never grows. Returns ``node``, ``component``; a component's smallest node is included.
    """
    spark = edges.sparkSession

    def relink(links: DataFrame, larger: bool) -> DataFrame:
        """links: (u, v) pairs. Point the v of each u at the smallest node around u."""
        if larger:
            links = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = links.join(least, "u")
        if larger:
            moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        else:
            moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
        return moved.where("u <> v").distinct()

    def shorten(links: DataFrame) -> DataFrame:
        return links.mapInArrow(_join_stars, "u long, v long")

    links = shorten(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))).distinct()
    links = write_table(links, fresh_dir(spark, "links"))
    while links.union(links.select("v", "v")).groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high")).where("low <> high").count():
        links = write_table(relink(relink(shorten(links), True), False), fresh_dir(spark, "links"))
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(links.select("v", "v").distinct())
