"""Resolve the ingest log's revisions, redeliveries and tombstones into current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoset.session import parts


def current_instances(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current state of every instance: its highest revision, unless that is a tombstone.

    Redelivered copies of a revision are identical, so which copy wins does not matter.
    One shuffle on ``inst_id``, into more parts for a larger log; ``columns`` (default: every log column
    but ``deleted``) prunes what travels through it, and the scan reads only those plus the keys.
    """
    if columns is None:
        columns = [c for c in log.columns if c not in ("deleted",)]
    keep = list(dict.fromkeys(["inst_id", "rev", *columns]))
    w = Window.partitionBy("inst_id").orderBy(F.col("rev").desc())
    return (
        log.select(*keep, "deleted")
        .repartition(parts(log), "inst_id")
        .withColumn("_rank", F.row_number().over(w))
        .filter((F.col("_rank") == 1) & ~F.coalesce(F.col("deleted"), F.lit(False)))
        .select(*keep)
    )


def distinct_revisions(log: DataFrame) -> DataFrame:
    """One row per (inst_id, rev): redelivered copies collapse (they are identical)."""
    return log.dropDuplicates(["inst_id", "rev"])
