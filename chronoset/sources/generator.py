"""Generate stand-in sequence databases from a spec, in parallel and repeatably.

For every sequence and label, ``k`` occurrences are drawn uniformly from
[min_occ, max_occ]; ``2k`` times uniformly from [0, horizon] at two decimals are sorted and
paired neighbour by neighbour, so one label's intervals never overlap (they may touch or
have zero length). Every draw is a 64-bit hash of (seed, sequence, label, draw number), so
the rows depend only on the spec, never on partitioning or retries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK = 2_000  # sequences expanded together; chunks are spread over tasks


def _draw(seed: Column, seq: Column, label: Column, j: Column, modulus: Column) -> Column:
    return F.pmod(F.xxhash64(seed, seq, label, j), modulus)


def _count(spec_seed: Column, seq: Column, label: Column) -> Column:
    span = (F.col("max_occ") - F.col("min_occ") + 1).cast("bigint")
    return (F.col("min_occ") + _draw(spec_seed, seq, label, F.lit(-1), span)).cast("int")


def _label_draws(label: Column) -> Column:
    """One label's occurrence count and its 2k sorted times, drawn once per (sequence, label)."""
    k = _count(F.col("seed"), F.col("seq_id"), label)
    ticks = F.round(F.col("horizon") * 100).cast("bigint") + 1
    times = F.sort_array(F.transform(
        F.slice(F.sequence(F.lit(0), 2 * k), 1, 2 * k),
        lambda j: _draw(F.col("seed"), F.col("seq_id"), label, j, ticks) / F.lit(100.0),
    ))
    return F.struct(label.alias("event"), k.alias("k"), times.alias("times"))


def _paired(d: Column) -> Column:
    """Neighbouring sorted times paired into the label's intervals."""
    return F.transform(
        F.slice(F.sequence(F.lit(0), d["k"]), 1, d["k"]),
        lambda m: F.struct(d["event"].alias("event"), d["times"][2 * m].alias("t_start"),
                           d["times"][2 * m + 1].alias("t_end")),
    )


def _sequence_rows(specs: DataFrame) -> DataFrame:
    """One row per (spec, sequence id), spread over tasks chunk by chunk.

    Sequence ids are first split into chunks of ``CHUNK``, which are hash-distributed
    before they are expanded, so a spec with billions of sequences is not generated by
    the one task that read its row.
    """
    chunks = specs.select(
        "spec_id", "n_sequences", "min_occ", "max_occ", "horizon", "seed", "labels",
        F.explode(F.sequence(F.lit(0).cast("bigint"),
                             F.greatest(F.ceil(F.col("n_sequences") / CHUNK) - 1, F.lit(0)).cast("bigint"))).alias("_chunk"),
    ).filter(F.col("_chunk") * CHUNK < F.col("n_sequences"))
    # An explicit partition count: the chunk table is tiny, and letting the adaptive
    # planner coalesce it would put all generation into one task.
    parts = max(specs.sparkSession.sparkContext.defaultParallelism, 1) * 4
    chunks = chunks.repartition(parts, "spec_id", "_chunk")
    return chunks.select(
        "spec_id", "min_occ", "max_occ", "horizon", "seed", "labels",
        F.explode(F.sequence(F.col("_chunk") * CHUNK,
                             F.least((F.col("_chunk") + 1) * CHUNK, F.col("n_sequences")) - 1)).alias("seq_id"),
    )


def generate_sequences(specs: DataFrame) -> DataFrame:
    """One row per (spec_id, seq_id): its instances ordered by (t_start, event, t_end)."""
    seqs = _sequence_rows(specs)
    # Draw first, pair after: the times array is computed once per label, not per lookup.
    seqs = seqs.select("spec_id", "seq_id", F.transform("labels", _label_draws).alias("_draws"))
    inst = F.flatten(F.transform("_draws", _paired))
    ordered = F.transform(
        F.sort_array(F.transform(inst, lambda x: F.struct(x["t_start"].alias("t_start"), x["event"].alias("event"), x["t_end"].alias("t_end")))),
        lambda x: F.struct(x["event"].alias("event"), x["t_start"].alias("t_start"), x["t_end"].alias("t_end")),
    )
    return seqs.select("spec_id", "seq_id", ordered.alias("instances"))


def generate_instances(specs: DataFrame) -> DataFrame:
    """The generated instances of every spec, one flat row each (in no particular order).

    Labels are exploded into rows first, so each row draws one label's times; the
    outer inline keeps the optimizer from evaluating the draws twice (once for an
    inferred non-empty filter), and the empty placeholder rows are dropped after.
    """
    rows = _sequence_rows(specs).select(
        "spec_id", "seq_id", "seed", "horizon", "min_occ", "max_occ", F.explode("labels").alias("_label"))
    rows = rows.select("spec_id", "seq_id", _label_draws(F.col("_label")).alias("_d"))
    flat = rows.select("spec_id", "seq_id", F.inline_outer(_paired(F.col("_d"))))
    return flat.filter(F.col("t_start").isNotNull())
