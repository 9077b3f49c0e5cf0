"""Mine hard negatives: for an anchor and each of its positives, near rows of another label.

Scores are inner products of whole numbers, several at a time: components of different rows, made
non-negative by a bias, stand in separate fields of one wide number (Kronecker substitution). One
multiplication by an anchor's component then serves all of them, and as no field can overflow into the
next, the sums unpack to exact scores. The wide numbers are doubles that hold whole numbers below 2**53, so the
products run as an ordinary matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoset.llm.vectors import best, dimension, gathered, is_finite, matrix, stored_batches
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table

#: Whole numbers that a double holds exactly have this many bits.
WIDE_BITS = 53
#: Rows scored at a time in a task, and anchors that meet them together.
BLOCK_ROWS, BATCH_ANCHORS = 1 << 17, 32
#: A vector with a component from here on is scored apart, in Python's unbounded integers.
LARGE = 1 << 20
_LONG = np.iinfo(np.int64)


class PackedRows:
    """The vectors of a block, biased and packed as far as the anchors they meet allow."""

    def __init__(self, rows: np.ndarray):
        self.size, self.dim = rows.shape
        self.low = rows.min(initial=0)
        self.rows = rows - self.low
        self.high = self.rows.max(initial=0)
        self.sums = self.rows.sum(axis=1).astype(np.int64)
        self.packed: dict[int, np.ndarray] = {}

    def fields(self, bits: int) -> np.ndarray:
        """Wide numbers of ``WIDE_BITS // bits`` fields; field f of number k belongs to row f * len + k."""
        if bits not in self.packed:
            n = WIDE_BITS // bits
            each = -(-self.size // n)
            wide = np.zeros((each, self.dim))
            for f in range(n):
                part = self.rows[f * each : (f + 1) * each]
                wide[: len(part)] += part * 2.0 ** (bits * f)
            self.packed = {bits: np.ascontiguousarray(wide.T)}
        return self.packed[bits]

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Exact inner products, one line for each anchor."""
        low = anchors.min(initial=0)
        anchors = anchors - low
        bits = max(1, int(self.dim * anchors.max(initial=0) * self.high).bit_length())
        products = (anchors @ self.fields(bits)).astype(np.int64)
        parts = [(products >> (bits * f)) & ((1 << bits) - 1) for f in range(WIDE_BITS // bits)]
        biased = np.concatenate(parts, axis=1)[:, : self.size]
        sums = anchors.sum(axis=1).astype(np.int64)
        return biased + int(low) * self.sums + (int(self.low) * sums + self.dim * int(low) * int(self.low))[:, None]


class ScoredBlock:
    """A block of rows in ascending order of their keys, ready to be scored and ranked."""

    def __init__(self, block: pa.Table, dim: int, scale: int):
        block = block.sort_by("key")
        self.keys, self.labels = block["key"].to_numpy(), block["label"].to_numpy()
        rows = np.floor(scale * matrix(block["vector"], dim))
        large = np.abs(rows).max(axis=1, initial=0) >= LARGE
        self.small_at, self.large_at = np.flatnonzero(~large), np.flatnonzero(large)
        self.small, self.rows = PackedRows(rows[~large]), rows

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        large = np.abs(anchors).max(axis=1, initial=0) >= LARGE
        out = np.empty((len(anchors), len(self.keys)), np.int64)
        out[np.ix_(~large, self.small_at)] = self.small.scores(anchors[~large])
        for lines, columns in ((large, np.arange(len(self.keys))), (~large, self.large_at)):
            if lines.any() and len(columns):
                whole = _integers(anchors[lines]) @ _integers(self.rows[columns]).T
                out[np.ix_(lines, columns)] = np.clip(whole, _LONG.min, _LONG.max).astype(np.int64)
        return out


def _integers(values: np.ndarray) -> np.ndarray:
    return np.array([[int(x) for x in line] for line in values], object)


def _order(scores: np.ndarray) -> np.ndarray:
    """Places from the highest score down, equal scores by place."""
    return np.argsort(-1 - scores, kind="stable")  # -1 - x turns the order around without overflow


def _highest(scores: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` highest scores, highest first, equal ones by place."""
    if len(scores) > n:
        limit = np.partition(scores, len(scores) - n)[len(scores) - n]
        above, equal = np.flatnonzero(scores > limit), np.flatnonzero(scores == limit)
        places = np.sort(np.concatenate([above, equal[: n - len(above)]]))
    else:
        places = np.arange(len(scores))
    return places[_order(scores[places])]


def _meet(anchors: str, dim: int, scale: int, find, names: list[str]):
    """Per task: each block of rows against all stored anchors; ``find`` picks what to report."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in gathered(batches, BLOCK_ROWS):
            block = ScoredBlock(table, dim, scale)
            for batch in stored_batches(anchors, BATCH_ANCHORS):
                scores = block.scores(np.floor(scale * matrix(batch.column("vector"), dim)))
                found = [line for i, anchor in enumerate(batch.drop_columns(["vector"]).to_pylist()) for line in find(block, anchor, scores[i])]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names)

    return run


def hard_negatives(rows: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256) -> DataFrame:
    """Per anchor and positive, the highest-scored rows of other labels within a range of the positive's score.

    Components count as ``floor(scale * x)``; a score is the inner product with the anchor, and equal scores go by
    the smaller key. An anchor (a row where ``anchor`` holds) has as positives its ``positives`` best rows of
    its own label. Of the rows of other labels whose score is ``low`` to ``high`` percent of a positive's, the
    best ``negatives`` come back: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``. Fewer come back where there are fewer.

    Rows without a key or label, and vectors that are null, empty or hold a null or non-finite component, take no
    part. Keys are whole numbers and tell rows apart: rows that repeat a key are never the anchor's own partners, but
    each takes part. A score beyond the range of a long counts as the end of that range. Other columns are ignored.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"), anchor.alias("anchor"))
    usable = usable.where(F.col("key").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector")))
    dim = dimension(usable, "vector")
    anchors_at, chosen_at = fresh_dir(spark, "anchors"), fresh_dir(spark, "anchors-with-positives")
    anchors = write_table(usable.where("anchor").drop("anchor"), anchors_at)
    usable = usable.drop("anchor")

    def nearest(block: ScoredBlock, a: dict, scores: np.ndarray):
        alike = np.flatnonzero((block.labels == a["label"]) & (block.keys != a["key"]))
        places = alike[_highest(scores[alike], positives)]
        yield np.full(len(places), a["key"]), block.keys[places], scores[places]

    best_first = [F.col("score").desc(), F.col("other")]
    near = usable.mapInArrow(_meet(anchors_at, dim, scale, nearest, ["key", "other", "score"]), "key long, other long, score long")
    near = best(near, ["key"], best_first, positives).groupBy("key").agg(F.collect_list(F.struct("other", "score")).alias("positives"))
    write_table(anchors.join(near, "key"), chosen_at)

    def within(block: ScoredBlock, a: dict, scores: np.ndarray):
        ranges = [(p["other"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in a["positives"]]
        least, most = min(r[2] for r in ranges), max(r[3] for r in ranges)
        others = np.flatnonzero((scores >= least) & (scores <= most) & (block.labels != a["label"]))
        others = others[_order(scores[others])]
        falling = -1 - scores[others]
        for other, score, least, most in ranges:
            first, end = np.searchsorted(falling, -1 - most), np.searchsorted(falling, -1 - least, "right")
            places = others[first : min(end, first + negatives)]
            if len(places):
                yield tuple(np.full(len(places), x) for x in (a["key"], other, score)) + (block.keys[places], scores[places])

    found = usable.mapInArrow(_meet(chosen_at, dim, scale, within, ["key", "positive", "positive_score", "other", "score"]),
                              "key long, positive long, positive_score long, other long, score long")
    return best(found, ["key", "positive"], best_first, negatives).select(
        F.col("key").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
