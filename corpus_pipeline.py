"""Prepare a document table for training a language model, one stage after another.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps. ``run`` writes every stage's
result as Parquet to the shared folder and reads it back for the next, so a lost executor costs no more
than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.llm import credentials, decontamination, near_duplicates, piece_transducer, quality
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table
from chronoset.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject for their language and source."""
    return quality.judge(docs).where("kept").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    dropped = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def keep_unleaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    clean = credentials.redact_secrets(docs)
    return clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def add_piece_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; what doesn't decode to its text again is marked in ``round_trip``."""
    return piece_transducer.encode_texts(docs, piece_transducer.default_model())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_unleaked),
    ("secret scan", hide_secrets),
    ("piece encoding", add_piece_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), fresh_dir(spark, name.replace(" ", "-")))
    return docs
