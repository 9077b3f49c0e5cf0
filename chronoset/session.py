"""Session-level helpers: the shared working folder and scalar aggregates."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The folder, visible to every executor, where jobs keep written tables.

    It is the cluster's ``spark.checkpoint.dir``. Only when that is unset and Spark runs in
    local mode does the library choose a folder of its own (and registers it as the
    checkpoint folder, so ``DataFrame.checkpoint`` works too). On a cluster an unset
    setting is an error, as a machine-local folder would not be shared.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="chronoset-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "chronoset", f"{name}-{uuid.uuid4().hex[:12]}")


def parts(df: DataFrame, rows: int = 250_000) -> int:
    """How many parts hold about ``rows`` rows of ``df`` each, but at least one for every core.

    Sorts and joins over that many parts need the same memory in each task, however large the table is.
    ``df`` is counted, so it should be a stored table.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, df.count() // rows)


def scalar(df: DataFrame, expr: Column) -> Column:
    """A one-value aggregate of ``df`` as a scalar-subquery column.

    The plan stays lazy; Spark evaluates the subquery once and inlines its value, so no
    join or driver round trip is needed to divide by a total.
    """
    return df.select(expr).scalar()
