"""Incremental maintenance of event and pair counts as new log batches land.

The store is a series of changes, one for each refresh, and nothing in it is ever rewritten. A change holds the new
revisions, the new label sets of the episodes they touch, and what these add to or take from the event and pair
counts. Readers add the counts up and take the latest label set. So a refresh writes in proportion to what is
new, and any split of the log into batches, refreshed in any order, ends with the counts of the whole log.

An episode may be listed after its log rows have arrived. Label sets are kept for unlisted episodes too, marked as not
counted; the first refresh that finds the episode listed counts it.

A refresh writes all its tables under one number, and a number counts only once all of them are there. One that
stopped half-way is simply redone. Replaying rows that are in the store changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.operators import mining
from chronoset.operators.merge import STATE_COLUMNS, current_view, latest_revisions
from chronoset.schemas import INTERVAL_LOG
from chronoset.session import parts
from chronoset.sources import versioned

#: What the store keeps of each refresh.
TABLES = {
    "revisions": ", ".join(f"{c} {INTERVAL_LOG[c].dataType.simpleString()}" for c in STATE_COLUMNS),
    "baskets": "seq_id bigint, labels array<string>, counted boolean, refresh int",
    "events": "event string, seq_count bigint",
    "pairs": "event_a string, event_b string, seq_count bigint",
}


def complete_version(spark: SparkSession, store: str) -> int:
    """The number of the last refresh whose tables are all there (0 before the first)."""
    return max(set.intersection(*[set(versioned.versions(spark, os.path.join(store, name))) for name in TABLES]), default=0)


def changes(spark: SparkSession, store: str, name: str, version: int) -> DataFrame:
    """All rows that refreshes up to ``version`` wrote to one table of the store."""
    paths = [versioned.version_path(os.path.join(store, name), k) for k in range(1, version + 1)]
    return spark.read.schema(TABLES[name]).parquet(*paths) if paths else spark.createDataFrame([], TABLES[name])


def _added_up(counts: DataFrame) -> DataFrame:
    keys = [c for c in counts.columns if c != "seq_count"]
    return counts.groupBy(*keys).agg(F.sum("seq_count").cast("bigint").alias("seq_count")).where("seq_count <> 0")


def stored_counts(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    """The event and pair counts after the last complete refresh."""
    v = complete_version(spark, store)
    return {name: _added_up(changes(spark, store, name, v)) for name in ("events", "pairs")}


def refresh_counts(spark: SparkSession, store: str, new_rows: DataFrame, episodes: DataFrame) -> dict[str, DataFrame]:
    """Merge ``new_rows`` (log rows) into the store at ``store``; return the event and pair counts."""
    done = complete_version(spark, store)
    keep = lambda name, df: versioned.commit(df, os.path.join(store, name), done + 1)
    added = keep("revisions", latest_revisions(new_rows.select(*STATE_COLUMNS).repartition(parts(new_rows), "inst_id")))
    log = changes(spark, store, "revisions", done).unionByName(added)
    # Joins of the whole log follow the parts of their keys, so that no task sorts a part that grows with the log.
    # Few keys are sent to all tasks instead.
    n_parts = parts(log)
    listed = episodes.select("seq_id").distinct().withColumn("_listed", F.lit(True))
    is_listed = F.coalesce("_listed", F.lit(False))
    before = changes(spark, store, "baskets", done).groupBy("seq_id").agg(F.max_by(F.struct("labels", "counted"), "refresh").alias("b")).select("seq_id", "b.*")

    # A revision may move an instance, so the episodes it was in before are touched as well.
    # The first refresh has nothing earlier to look up.
    moved = (log.join(added.select("inst_id").repartition(n_parts, "inst_id"), "inst_id", "left_semi") if done else added).select("seq_id")
    listed_since = before.join(listed, "seq_id", "left").where(F.col("counted") != is_listed).select("seq_id")
    touched = keep("touched", moved.union(listed_since).where("seq_id is not null").distinct())

    latest = added
    if done:
        members = log.join(touched.repartition(n_parts, "seq_id"), "seq_id", "left_semi").select("inst_id").repartition(n_parts, "inst_id")
        latest = latest_revisions(log.join(members, "inst_id", "left_semi").select("inst_id", "rev", "seq_id", "event", "deleted"))
    current = current_view(latest).where("event is not null")
    after = touched.join(mining.baskets(current.join(touched, "seq_id", "left_semi")), "seq_id", "left").join(listed, "seq_id", "left")
    after = keep("baskets", after.select("seq_id", F.coalesce("labels", F.array().cast("array<string>")).alias("labels"), is_listed.alias("counted"),
                                         F.lit(done + 1).alias("refresh")))
    stale = before.join(touched, "seq_id", "left_semi")
    for name, count in (("events", mining.event_counts), ("pairs", mining.pair_counts)):
        less = count(stale.where("counted")).withColumn("seq_count", -F.col("seq_count"))
        keep(name, _added_up(count(after.where("counted")).unionByName(less)))
    return stored_counts(spark, store)


def patterns_from_store(events: DataFrame, pairs: DataFrame, n, min_support: float,
                        min_confidence: float | None = None) -> DataFrame:
    """The two-level pattern table from stored counts."""
    singles = events.withColumn("support", F.col("seq_count") / n)
    scored = mining.score_pairs(pairs, singles, n)
    return mining.patterns_from_counts(singles, scored, min_support, min_confidence)
