"""Merge log revisions into a stored current-state table keyed by inst_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoset.sources import versioned

STATE_COLUMNS = ["inst_id", "rev", "seq_id", "event", "t_start", "t_end", "deleted", "arrived_at"]


def latest_revisions(rows: DataFrame) -> DataFrame:
    """Per inst_id the row of its highest revision, tombstones kept."""
    w = Window.partitionBy("inst_id").orderBy(F.col("rev").desc())
    return rows.withColumn("_rk", F.row_number().over(w)).filter(F.col("_rk") == 1).drop("_rk")


def merge_current_state(spark: SparkSession, incoming: DataFrame, path: str) -> DataFrame:
    """Merge ``incoming`` log rows into the versioned state table at ``path``.

    The state keeps, per inst_id, its highest revision seen, tombstones included, so a
    later merge of an older or repeated revision cannot bring a deleted instance back:
    the merge is idempotent and order-free. Returned is the current view: instances whose
    highest revision is not a tombstone.
    """
    new = incoming.select(*STATE_COLUMNS)
    old = versioned.read_latest(spark, path, new.schema)
    merged = latest_revisions(new if old is None else old.unionByName(new))
    stored = versioned.commit(merged, path)
    return current_view(stored)


def current_view(state: DataFrame) -> DataFrame:
    return state.filter(~F.col("deleted")).drop("deleted")
