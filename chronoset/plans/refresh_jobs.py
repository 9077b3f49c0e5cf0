"""Refresh stored pattern counts from newly landed log rows instead of re-mining."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chronoset.operators.refresh import patterns_from_store, refresh_counts
from chronoset.plans.log_inputs import episode_count
from chronoset.schemas import check_threshold
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table
from chronoset.sources.tables import read_table


def refresh_pattern_counts(spark: SparkSession, data_dir: str, new_rows: DataFrame | None = None,
                           store_dir: str | None = None, min_support: float = 0.6,
                           min_confidence: float | None = None, out_dir: str | None = None) -> DataFrame:
    """Merge ``new_rows`` (by default the whole log at ``data_dir``) into the count store and
    write the pattern table derived from the updated counts."""
    check_threshold("min_support", min_support)
    check_threshold("min_confidence", min_confidence, allow_none=True)
    store = store_dir or fresh_dir(spark, "pattern_counts")
    rows = new_rows if new_rows is not None else read_table(spark, data_dir, "interval_log")
    tables = refresh_counts(spark, store, rows, read_table(spark, data_dir, "episodes"))
    patterns = patterns_from_store(tables["events"], tables["pairs"], episode_count(spark, data_dir),
                                   min_support, min_confidence)
    return write_table(patterns, out_dir or os.path.join(store, "patterns"))
