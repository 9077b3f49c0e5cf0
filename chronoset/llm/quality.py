"""Quality rules whose cut-offs follow each language and source instead of being fixed.

A document is measured once; the measures of each language and source go into quantile sketches,
which merge across partitions; a document far outside what is usual for its own group is rejected.
Everything runs on built-in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.llm.columns import let, words_of
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table
from chronoset.sources.tables import table_path

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Fence:
    """How far above the usual range of its group a ratio may lie.

    The limit is the upper quartile plus ``reach`` times the interquartile range, which counts as at
    least ``least_range``: a group in which a ratio hardly varies then rejects no ordinary text. Most
    texts hold no symbols and repeat nothing, so there the least range decides. It lies just above what
    good texts reach.
    """

    name: str
    ratio: str
    least_range: float
    reach: float = 5.0


FENCES = (
    Fence("symbols", "n_symbols / word_chars", 0.008),
    Fence("repeats", "n_repeat_words / n_words", 0.06),
    Fence("dup_lines", "n_dup_lines / n_words", 0.006),
    Fence("word_length", "word_chars / n_words", 0.2),
)
#: Documents at which a group's own limits weigh as much as those of its language.
EVEN_GROUP = 100


def _repeat_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in the text."""
    hashes = F.when(F.size(words) >= 3, F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])))

    def covered(h: Column) -> Column:
        by_value = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))

        def twins(s: Column) -> Column:
            same = lambda k, e: F.coalesce(F.get(s, k)["x"] == e["x"], F.lit(False))
            return F.filter(s, lambda e, k: same(k - 1, e) | same(k + 1, e))

        starts = F.transform(let(by_value, twins), lambda e: e["i"])
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))

    return let(hashes, lambda h: F.when(F.size(h) > F.size(F.array_distinct(h)), covered(h)).otherwise(0))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the ``MEASURES`` of each whole text, and ``base_failed``. A null text has no words.

    ``n_symbols`` counts characters of ``#*$%&|<>``; ``n_dup_lines`` counts lines with a word that
    equal an earlier line; ``n_repeat_words`` counts words in repeated three-word windows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(words_of(F.col(text)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))
    return docs.withColumn("measures", counts).withColumn(
        "base_failed", F.expr("measures.n_words < 50 or 100 * measures.n_repeat_words > 50 * measures.n_words"))


def limits(measured: DataFrame) -> DataFrame:
    """The upper limit of every ratio, per language and source, from mergeable quantile sketches.

    Only documents that pass the base rules are sketched, so short scraps don't set the limits. The
    sketches of a language's sources merge into one for the language. A group's limits are a mean of its own and its
    language's; its own weigh more the more documents it has.
    """
    usable = measured.where(~F.col("base_failed"))
    ratio = {f.name: F.expr(f.ratio.replace("n_", "measures.n_").replace("word_chars", "measures.word_chars"))
             .cast("double") for f in FENCES}
    groups = usable.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(ratio[f.name]).alias(f.name) for f in FENCES])
    languages = groups.groupBy("lang").agg(*[F.kll_merge_agg_double(f.name).alias(f"{f.name}_all") for f in FENCES])
    both = groups.alias("g").join(languages.alias("l"), F.col("g.lang").eqNullSafe(F.col("l.lang")))

    def limit(f: Fence) -> Column:
        def of(sketch: str) -> Column:
            low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
            return high + f.reach * F.greatest(high - low, F.lit(f.least_range))

        own = F.col("n") / (F.col("n") + EVEN_GROUP)
        return own * of(f.name) + (1 - own) * of(f"{f.name}_all")

    return both.select("g.lang", "g.source", F.struct(*[limit(f).alias(f.name) for f in FENCES]).alias("limits"))


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``measures``, ``base_failed``, ``limits`` and ``kept``.

    ``docs`` has ``lang`` and ``source``; null is a group of its own. Columns beside the text pass
    through; ones named like those added are replaced. A row fails if the base rules reject it or one
    of its ratios exceeds its group's limit. The measured rows are written to the shared folder once,
    with all their columns, because limits need all of them first.
    """
    docs = docs.drop("measures", "base_failed", "limits", "kept")
    measured = write_table(measure(docs, text), fresh_dir(docs.sparkSession, "quality-measures"))
    return apply_limits(measured, limits(measured))


def apply_limits(measured: DataFrame, cut: DataFrame) -> DataFrame:
    """Join each measured row with its group's limits and decide."""
    same = F.col("m.lang").eqNullSafe(F.col("c.lang")) & F.col("m.source").eqNullSafe(F.col("c.source"))
    joined = measured.alias("m").join(cut.alias("c"), same, "left").select("m.*", "c.limits")
    over = F.lit(False)
    for f in FENCES:
        ratio = F.expr(f.ratio.replace("n_", "measures.n_").replace("word_chars", "measures.word_chars"))
        over = over | F.coalesce(ratio > F.col(f"limits.{f.name}"), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~over)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document: which ones quality rules keep."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "lang", "source", "text")
    return judge(docs).select("doc_id", "measures.*", "base_failed", "kept", "limits")
