"""Presence bitmaps: bit i of word w is set when sequence 32w + i holds the label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BITS = 32


def event_bitmaps(presence: DataFrame, index: DataFrame, word_bits: int = WORD_BITS) -> DataFrame:
    """Per label and word: the OR of its sequences' bits; all-zero words have no row.

    ``presence`` is (seq_id, event), distinct; ``index`` maps seq_id to its dense 0-based
    place ``i``. The aggregation combines map-side, so a frequent label costs one partial
    word per map task, not one row per sequence.
    """
    j = presence.join(index.select("seq_id", "i"), "seq_id")
    bit = F.expr(f"shiftleft(1L, CAST(pmod(i, {word_bits}) AS INT))")
    return j.groupBy("event", F.floor(F.col("i") / word_bits).cast("bigint").alias("word_id")).agg(
        F.bit_or(bit).alias("bits"))


def intersect_bitmaps(bitmaps: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """AND the bitmaps of every pair a <= b (a = b included) word by word; zero words drop.

    An equi-join on ``word_id``: each word pairs only the labels present in it.
    """
    if labels is not None:
        bitmaps = bitmaps.join(labels.select("event"), "event", "left_semi")
    a = bitmaps.select(F.col("event").alias("event_a"), "word_id", F.col("bits").alias("_ba"))
    b = bitmaps.select(F.col("event").alias("event_b"), "word_id", F.col("bits").alias("_bb"))
    return (
        a.join(b, "word_id")
        .filter(F.col("event_a") <= F.col("event_b"))
        .select("event_a", "event_b", "word_id", F.col("_ba").bitwiseAND(F.col("_bb")).alias("bits"))
        .filter(F.col("bits") != 0)
    )


def bitmap_pair_counts(pairs: DataFrame) -> DataFrame:
    """Sequences holding both labels, from intersected words: the sum of set bits."""
    return pairs.groupBy("event_a", "event_b").agg(F.sum(F.bit_count("bits")).cast("bigint").alias("seq_count"))


def pair_counts_by_bitmap(presence: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Pair counts through presence bitmaps: number the sequences densely, pack them 32 to
    a word, AND the words of each label pair and count the set bits. Worth it over basket
    expansion when most sequences hold most of the labels."""
    from chronoset.operators.ranking import dense_positions

    index = dense_positions(presence.select("seq_id").distinct(), "seq_id", out="i")
    return bitmap_pair_counts(intersect_bitmaps(event_bitmaps(presence, index), labels))
