"""Jobs that combine several sources: the settings sweep and the consolidated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.operators import mining, sequences
from chronoset.plans.json_jobs import json_baskets
from chronoset.plans.log_inputs import current_log, episode_baskets, episode_count, episode_ids
from chronoset.session import fresh_dir, scalar
from chronoset.sources import archive, json_lines
from chronoset.sources.sinks import write_table
from chronoset.sources.tables import read_table


def _valid(c):
    return c.isNotNull() & (c >= 0.0) & (c <= 1.0)


def _target_inputs(spark: SparkSession, data_dir: str, target: str):
    if target == "interval_log":
        return episode_baskets(spark, data_dir), episode_count(spark, data_dir)
    if target == "seq_archive":
        b = archive.archive_baskets(spark, data_dir)
        return b, scalar(read_table(spark, data_dir, "seq_archive"), F.count_distinct("seq_id"))
    if target == "seq_json":
        b = json_baskets(read_table(spark, data_dir, "seq_json"))
        return b, scalar(b, F.count(F.lit(1)))
    raise ValueError(f"unknown mining target {target!r}")


def settings_sweep(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   rejected_dir: str | None = None) -> DataFrame:
    """Run every stored mining request against its target table, tagged by run_id.

    Each target is counted once: label and pair counts are computed in one pass and
    written, and all runs of that target are cut from those small tables in a single pass
    that tags each row with the runs it satisfies. Invalid runs (a threshold outside [0, 1]) are written to a rejected table
    and give no patterns. Patterns are written partitioned by run_id.
    """
    settings = read_table(spark, data_dir, "mining_settings")
    ok = _valid(F.col("min_support")) & (F.col("min_confidence").isNull() | _valid(F.col("min_confidence")))
    write_table(settings.filter(~ok).withColumn("reason", F.lit("threshold outside [0, 1]")),
                rejected_dir or fresh_dir(spark, "rejected_runs"))
    # The settings table is a fixed list of requests (parameters, not data).
    runs = settings.filter(ok).orderBy("run_id").collect()
    parts = []
    for target in sorted({r["target"] for r in runs}):
        b, n = _target_inputs(spark, data_dir, target)
        singles = write_table(mining.event_support(b, n), fresh_dir(spark, f"sweep_{target}_events"))
        pairs = write_table(mining.score_pairs(mining.pair_counts(b), singles, n), fresh_dir(spark, f"sweep_{target}_pairs"))
        requests = [(r["run_id"], r["min_support"], r["min_confidence"], r["self_pairs"]) for r in runs if r["target"] == target]
        parts.append(mining.patterns_for_runs(singles, pairs, requests))
    if not parts:
        return spark.createDataFrame([], "run_id bigint, level int, event_a string, event_b string, "
                                         "seq_count bigint, support double, confidence double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return write_table(out, out_dir or fresh_dir(spark, "sweep_patterns"), partition_by=["run_id"])


def consolidate_sequences(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          quarantine_dir: str | None = None) -> DataFrame:
    """One nested table of every sequence from the log, the archive and the JSON lines.

    Log episodes get their current instances in time order (empty episodes an empty
    list); archive rows their stored list (null as empty); valid JSON lines their elements
    in line order. Invalid JSON lines are written to a quarantine table.
    """
    cur = current_log(spark, data_dir, ["seq_id", "event", "t_start", "t_end"]).filter(F.col("seq_id").isNotNull())
    eps = episode_ids(spark, data_dir)
    log = sequences.assemble_sequences(cur.join(eps, "seq_id", "left_semi"), all_ids=eps)
    arc = archive.load_sequences_nested(spark, data_dir).select("seq_id", "instances")
    lines = read_table(spark, data_dir, "seq_json")
    write_table(json_lines.invalid_lines(lines), quarantine_dir or fresh_dir(spark, "json_quarantine"))
    js = json_lines.valid_sequences(lines).select("seq_id", "instances")
    out = (
        log.select("seq_id", F.lit("log").alias("origin"), "instances")
        .unionByName(arc.select("seq_id", F.lit("archive").alias("origin"), "instances"))
        .unionByName(js.select("seq_id", F.lit("json").alias("origin"), "instances"))
    )
    return write_table(out, out_dir or fresh_dir(spark, "consolidated_sequences"))
