"""Run a streaming query into an idempotent, batch-partitioned sink."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chronoset.sources.versioned import folder_exists

#: Bytes of files that a micro-batch takes in, about. Every batch looks up what earlier ones stored and has fixed costs,
#: so a backlog of many small files is read in few batches.
BATCH_BYTES = 1 << 30


def read_arriving(spark: SparkSession, schema: StructType, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files at ``path`` as a stream, oldest first, in batches of ``BATCH_BYTES`` or of so many files."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    return spark.readStream.schema(schema).option(*limit).parquet(path)


def batch_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each batch to ``path/batch_id=<n>`` (replacing it)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return write


def run_available(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything that has arrived, then stop; state lives in ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """All batches written to a sink, with their ``batch_id``."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    if not folder_exists(spark, path):
        return spark.createDataFrame([], f"{fields}, batch_id bigint")
    return spark.read.schema(f"{fields}, batch_id bigint").parquet(path)


def latest_by_key(rows: DataFrame, keys: list[str], order: str = "batch_id") -> DataFrame:
    """Per key, the row written last (highest ``order``)."""
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    return rows.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") == 1).drop("_rk")
