"""Jobs that generate stand-in sequence databases from stored specs, and the demo run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.operators import mining
from chronoset.plans.archive_jobs import write_json_lines
from chronoset.session import fresh_dir
from chronoset.sources import generator
from chronoset.sources.archive import flatten_sequences
from chronoset.sources.tables import read_table


def _specs(spark: SparkSession, data_dir: str, spec_id: int | None = None) -> DataFrame:
    specs = read_table(spark, data_dir, "synth_specs")
    return specs if spec_id is None else specs.filter(F.col("spec_id") == spec_id)


def generate_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat generated instances of every stored spec."""
    return generator.generate_instances(_specs(spark, data_dir))


def generate_sequence_database(spark: SparkSession, data_dir: str, spec_id: int = 1,
                               out_dir: str | None = None) -> DataFrame:
    """Generate one spec's sequences, write one JSON line per sequence (empty ones too),
    and return the written files read back as numbered instances."""
    seqs = generator.generate_sequences(_specs(spark, data_dir, spec_id)).select("seq_id", "instances")
    back = write_json_lines(seqs, out_dir or fresh_dir(spark, f"generated_spec_{spec_id}"))
    return flatten_sequences(back)


def demo_generate_and_mine(spark: SparkSession, data_dir: str, spec_id: int = 1,
                           min_support: float = 0.6) -> DataFrame:
    """Generate a spec's sequences, then mine them with N = n_sequences, no confidence test."""
    specs = _specs(spark, data_dir, spec_id)
    seqs = generator.generate_sequences(specs)
    b = seqs.select("seq_id", F.sort_array(F.array_distinct(F.transform("instances", lambda x: x["event"]))).alias("labels"))
    n = specs.select(F.sum("n_sequences")).scalar()
    return mining.mine_patterns(b, n, min_support)


# Expected-result SQL (DuckDB): with at least one occurrence of every label in every sequence
# (spec 1), the demo result is every label and every pair at support and confidence 1.
DEMO_PATTERNS_SQL = """
WITH spec AS (SELECT n_sequences, unnest(labels) AS event FROM synth_specs WHERE spec_id = 1)
SELECT 1 AS level, event AS event_a, NULL AS event_b, n_sequences AS seq_count, 1.0 AS support,
       1.0 AS confidence FROM spec
UNION ALL
SELECT 2, a.event, b.event, a.n_sequences, 1.0, 1.0 FROM spec a JOIN spec b ON a.event <= b.event
"""
