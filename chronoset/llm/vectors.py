"""Vectors inside tasks: rows in bounded blocks, and a stored table streamed past them.

A search of many queries against all rows keeps the rows where they are. The queries are written once to
the shared folder, and every task reads them from there, a batch at a time, past each block of its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chronoset.llm.shared_files import resolve


def is_finite(vector: Column) -> Column:
    """Whether a vector has components, all of them finite. Null: no."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def dimension(rows: DataFrame, vector: str) -> int:
    """The length of the longest vector; shorter ones count as continued by zeros."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """A column of vectors without nulls as an array of doubles, one row for each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    if (sizes == dim).all():
        return values.reshape(len(sizes), dim)
    out = np.zeros((len(sizes), dim))
    out[np.arange(dim) < sizes[:, None]] = values
    return out


def gathered(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Record batches joined into tables of about ``rows`` rows."""
    held, size = [], 0
    for batch in batches:
        for k in range(0, len(batch), rows):
            held.append(batch.slice(k, rows))
            size += len(held[-1])
            if size >= rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held, size = [], 0
    if size:
        yield pa.Table.from_batches(held).combine_chunks()


def stored_batches(folder: str, rows: int) -> Iterator[pa.RecordBatch]:
    """A table that Spark wrote to the shared folder as Parquet, at most ``rows`` rows at a time."""
    system, where = resolve(folder)
    files = sorted(f.path for f in system.get_file_info(fs.FileSelector(where, recursive=True)) if f.path.endswith(".parquet"))
    for path in files:
        with system.open_input_file(path) as source:
            yield from (b for b in pq.ParquetFile(source).iter_batches(batch_size=rows) if len(b))


def best(rows: DataFrame, group: list[str], order: list[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group, numbered from 1. Each task cuts its own part before rows move."""
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col(rank) <= n)
