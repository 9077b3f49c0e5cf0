"""Read the stored tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chronoset.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``.

    Known tables are read with their declared schema, never an inferred one, so a file that
    drifts from its declared columns fails at the scan rather than deep inside a job. Other tables
    (the shared order and event tables) are read with the schema stored in the file.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching table ``name`` whether it is one file or a folder of files.

    File streams watch patterns or folders, not single files; the pattern lets a stream
    read a stored table as its source.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")
