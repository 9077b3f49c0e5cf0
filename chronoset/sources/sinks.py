"""Write tables and read them back, so a job's result is the stored table itself."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet at ``path``, replacing that table, and return it read back.

    Reading back with the declared schema keeps an empty result's columns and cuts the
    lineage, so callers that reuse the result do not recompute the job.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)
