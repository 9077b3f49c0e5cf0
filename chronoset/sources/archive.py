"""The nested archive export: one row per sequence with its list of instances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.sources.tables import read_table


def archive_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct archived sequences (re-exported copies once), read with the declared schema.

    ``instances`` keeps element order, duplicates and null fields; a null list stays null
    here (see ``load_sequences_nested`` for the typed table that makes it empty).
    """
    return read_table(spark, data_dir, "seq_archive").select("seq_id", "instances").dropDuplicates(["seq_id"])


def load_sequences_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed sequence table: one row per distinct seq_id, null lists as empty lists."""
    seqs = archive_sequences(spark, data_dir)
    inst = F.coalesce(F.col("instances"), F.array().cast(seqs.schema["instances"].dataType))
    return seqs.select("seq_id", F.size(inst).cast("int").alias("n_instances"), inst.alias("instances"))


def archive_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archived sequence: its sorted distinct non-null labels, empty sequences included.

    Labels are taken row by row before copies are collapsed, so the shuffle that removes
    re-exported copies carries only the small label sets, not the interval lists.
    """
    raw = read_table(spark, data_dir, "seq_archive").select(
        "seq_id",
        F.sort_array(F.array_distinct(F.filter(
            F.transform(F.coalesce(F.col("instances"), F.array()), lambda x: x["event"]),
            lambda e: e.isNotNull()))).alias("labels"),
    )
    return raw.dropDuplicates(["seq_id"])


def flatten_sequences(sequences: DataFrame) -> DataFrame:
    """One row per list element with its 0-based position; empty and null lists give none."""
    return sequences.select(
        "seq_id", F.posexplode("instances").alias("pos", "inst")
    ).select(
        "seq_id", F.col("pos").cast("int").alias("pos"),
        F.col("inst.event").alias("event"), F.col("inst.t_start").alias("t_start"),
        F.col("inst.t_end").alias("t_end"),
    )
