"""The parts that one task sorts stay small when a log grows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoset.operators import current, history, refresh, temporal
from chronoset.session import shared_dir


@pytest.fixture(scope="module")
def long_log(spark) -> DataFrame:
    return spark.range(4_000_000).select(
        F.col("id").alias("inst_id"), F.lit(1).alias("rev"), (F.col("id") % 100_000).alias("seq_id"), F.lit("a").alias("event"),
        F.lit(0.0).alias("t_start"), F.lit(1.0).alias("t_end"), F.lit(False).alias("deleted"),
        F.timestamp_seconds(F.col("id") % 1000).alias("arrived_at"))


def largest_part(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def largest_file(spark, pattern: str) -> int:
    return spark.read.parquet(pattern).groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


def test_current_instances_of_a_long_log(long_log):
    assert largest_part(current.current_instances(long_log, ["seq_id", "event"])) < 300_000


def test_valid_periods_of_a_long_log(long_log):
    assert largest_part(history.valid_periods(long_log)) < 300_000


def test_chains_of_many_sequences(spark):
    k = F.col("id") % 2
    pairs = spark.range(4_000_000).select(F.floor(F.col("id") / 2).alias("seq_id"), F.when(k == 0, "a").otherwise("b").alias("event"),
                                          k.cast("double").alias("t_start"), k.cast("double").alias("t_end"))
    found = temporal.chain_hierarchy(pairs, F.lit(2_000_000), 0.5, max_level=2).where("level = 2").collect()
    assert [(r["chain"], r["seq_count"]) for r in found] == [(["a", "b"], 2_000_000)]
    assert largest_file(spark, f"{shared_dir(spark)}/chronoset/chains_frontier2-*") < 200_000


def test_a_refresh_with_many_new_rows(spark, long_log, tmp_path):
    counts = refresh.refresh_counts(spark, str(tmp_path), long_log, spark.range(100_000).withColumnRenamed("id", "seq_id"))
    assert [tuple(r) for r in counts["events"].collect()] == [("a", 100_000)]
    assert largest_file(spark, str(tmp_path / "revisions" / "*")) < 300_000
