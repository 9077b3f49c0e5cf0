"""Streaming ingestion of positional JSON sequence lines."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chronoset.schemas import INSTANCE, SEQ_JSON
from chronoset.session import fresh_dir
from chronoset.sources import json_lines
from chronoset.sources.tables import table_glob
from chronoset.streaming.runner import batch_sink, read_arriving, read_sink, run_available

LOADED = T.StructType([
    T.StructField("seq_id", T.LongType()), T.StructField("n_instances", T.IntegerType()),
    T.StructField("instances", T.ArrayType(INSTANCE)),
])
QUARANTINED = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def stream_json_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load valid lines and quarantine bad ones as export files arrive; return the loaded table."""
    base = work_dir or fresh_dir(spark, "json_ingest_stream")
    loaded_dir, bad_dir = os.path.join(base, "loaded"), os.path.join(base, "quarantine")
    load, quarantine = batch_sink(loaded_dir), batch_sink(bad_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = json_lines.parse_lines(batch).drop("body").persist()
        load(json_lines.parsed_sequences(parsed), batch_id)
        quarantine(json_lines.parsed_rejects(parsed), batch_id)
        parsed.unpersist()

    stream = read_arriving(spark, SEQ_JSON, source or table_glob(data_dir, "seq_json"), max_files_per_trigger)
    run_available(stream, on_batch, os.path.join(base, "checkpoint"))
    return read_sink(spark, loaded_dir, LOADED).drop("batch_id")


def quarantined_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_sink(spark, os.path.join(work_dir, "quarantine"), QUARANTINED).drop("batch_id")
