"""Score texts with a bigram model: interpolated modified Kneser-Ney, counted over the corpus.

Tasks count the word pairs of what they read and send blocks of distinct pairs, cut into shards by the hash
of the whole pair, so a frequent word spreads over all shards. Each shard becomes a file of sorted hash arrays
in the shared folder. What a shard knows of each word (how often it is followed, by how many words, and how
many it follows) is summed over the shards by Spark and becomes the files of words. Workers map the files that
a text needs into memory and look up a block of tokens at a time in sorted order.

The model holds every pair that was counted, so its files grow with the corpus, and so does their number. A
file's name follows from its shard, so neither the driver nor the tasks keep lists of files.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from chronoset.llm.shared_files import map_arrays, write_arrays
from chronoset.llm.words import blocks, mix, word_hashes
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table
from chronoset.sources.tables import table_path

#: Stands before the first word of a text and after its last one.
EDGE = np.uint64(0)
#: Bits of a word's hash.
WORD_BITS = 48
#: Pairs a task gathers before it sends their counts.
FLUSH_PAIRS = 2_000_000
#: Most bytes of text behind each file of pairs, which must fit into a task's memory (about 60 bytes for each distinct pair).
SHARD_BYTES = 16_000_000
#: Most words in a file of words, about. One task sorts them, at some 250 bytes each.
FILE_WORDS = 500_000
#: Files that a worker keeps mapped.
OPEN_FILES = 10_000
#: What is known of a word: how often another token follows it, how many different ones follow it once, twice, three
#: times, four times, and three times or more, and how many different ones it follows.
WORD_COUNTS = ("total", "once", "twice", "thrice", "four_times", "often", "follows")
_U = np.uint64


def token_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a block of texts, each text closed by ``EDGE``, and where each text begins."""
    words, rows = word_hashes(data, offsets)
    return np.insert(np.maximum(words >> _U(64 - WORD_BITS), _U(1)), rows[1:], EDGE), rows + np.arange(len(rows))


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of word pairs."""
    return mix(first * _U(0x9E3779B97F4A7C15) + second)


def shard_of(keys: np.ndarray, shard_bits: int, key_bits: int = 64) -> np.ndarray:
    """The shard of each key: its upper ``shard_bits``."""
    return keys >> _U(1) >> _U(key_bits - 1 - shard_bits)


def runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)]]) if len(values) else np.zeros(1, np.int64)


def smallest(values: np.ndarray) -> np.ndarray:
    """Whole numbers in the narrowest type that holds them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def pack(values: np.ndarray, ascending: bool = False) -> bytes:
    """An array as bytes that compress well: differences if it ascends, and all first bytes before all second ones."""
    values = np.diff(values, prepend=values.dtype.type(0)) if ascending else np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def unpack(data: bytes, kind: type, ascending: bool = False) -> np.ndarray:
    values = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)
    return np.cumsum(values, dtype=kind) if ascending else values


def _count(shard_bits: int):
    """Per task: distinct pairs with counts, in one row for each flush and shard that has any."""
    def send(tokens: np.ndarray) -> pa.RecordBatch:
        words, number = np.unique(tokens, return_inverse=True)
        number = number.astype(np.uint64)
        pairs, counts = np.unique(np.append(EDGE, number[:-1]) << _U(32) | number, return_counts=True)
        first, second = words[pairs >> _U(32)], words[pairs & _U(0xFFFFFFFF)]
        shard = smallest(shard_of(pair_keys(first, second), shard_bits))
        order = np.argsort(shard, kind="stable")
        shard, first, second, counts = shard[order], first[order], second[order], counts[order].astype(np.uint32)
        rows, edges = [], runs(shard)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            own, times = np.unique(first[a:b], return_counts=True)
            low = second[a:b]
            rows.append((int(shard[a]), pack(own, True), pack(times.astype(np.uint32)),
                         pack(low.astype(np.uint32)) + pack((low >> _U(32)).astype(np.uint16)), pack(counts[a:b])))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["shard", "words", "runs", "seconds", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, size = [], 0
        for batch in batches:
            for _, data, offsets in blocks(batch.column("text")):
                tokens.append(token_hashes(data, offsets)[0])
                size += len(tokens[-1])
                if size >= FLUSH_PAIRS:
                    yield send(np.concatenate(tokens))
                    tokens, size = [], 0
        if size:
            yield send(np.concatenate(tokens))

    return run


def _store_pairs(folder: str):
    """Merge the blocks of a shard, write its file, and pass on what it knows of each word."""
    def run(group: pa.Table) -> pa.Table:
        firsts, seconds, counts = [], [], []
        for r in group.to_pylist():
            firsts.append(np.repeat(unpack(r["words"], np.uint64, True), unpack(r["runs"], np.uint32)))
            cut = len(r["seconds"]) // 6 * 4
            seconds.append(unpack(r["seconds"][:cut], np.uint32) | unpack(r["seconds"][cut:], np.uint16).astype(np.uint64) << _U(32))
            counts.append(unpack(r["counts"], np.uint32))
        first, second, counts = np.concatenate(firsts), np.concatenate(seconds), np.concatenate(counts)
        del firsts, seconds
        keys = pair_keys(first, second)
        order = np.argsort(keys)
        keys, first, second, counts = keys[order], first[order], second[order], counts[order]
        starts = runs(keys)[:-1]
        keys, first, second = keys[starts], first[starts], second[starts]
        counts = np.add.reduceat(counts, starts, dtype=np.int64) if len(starts) else np.empty(0, np.int64)
        write_arrays(folder, f"pairs-{group['shard'][0].as_py()}", key=keys, count=smallest(counts))

        words, at = np.unique(np.concatenate([first, second]), return_inverse=True)
        of_first, of_second = at[: len(keys)], at[len(keys) :]
        add = lambda which, weights=None: np.bincount(which, weights, len(words)).astype(np.int64)
        known = [add(of_first, counts), *[add(of_first[counts == k]) for k in (1, 2, 3, 4)], add(of_first[counts > 2]), add(of_second)]
        return pa.table({"word": words.astype(np.int64), **dict(zip(WORD_COUNTS, known, strict=True))})

    return run


def _store_words(folder: str):
    """Write a file of words; rows without a word only make sure that the file exists."""
    def run(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        group = group.filter(pc.is_valid(group["word"])).sort_by("word")
        write_arrays(folder, f"words-{shard}", key=group["word"].to_numpy().astype(np.uint64),
                     **{c: smallest(group[c].to_numpy()) for c in group.column_names[1:-1]})
        return pa.table({"shard": [shard]})

    return run


def discounts(of_count: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2 and more, given how many counts are 1 to 4.

    Where too few counts are known for the estimate, half of each count's first unit goes.
    """
    n = of_count
    if min(n) == 0:
        return np.array([0.0, 0.5, 0.5, 0.5])
    share = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *[min(k, max(0.1, k - (k + 1) * share * n[k] / n[k - 1])) for k in (1, 2, 3)]])


_mapped = lru_cache(maxsize=OPEN_FILES)(map_arrays)


class BigramModel:
    """A trained model: the folder of its files, how many bits of a key tell its file, and its totals."""

    def __init__(self, folder: str, pair_bits: int, word_bits: int, totals: Row):
        self.folder, self.pair_bits, self.word_bits = folder, pair_bits, word_bits
        self.tokens, self.distinct, self.pairs = totals["tokens"], totals["distinct"], totals["pairs"]
        self.pair_discount, self.word_discount = discounts(list(totals["of_pairs"])), discounts(list(totals["of_words"]))
        self.kinds = np.array([*totals["of_words"][:2], totals["more"]], float)

    def look_up(self, kind: str, keys: np.ndarray, names: tuple[str, ...], shard_bits: int, key_bits: int = 64) -> list[np.ndarray]:
        """Values of ascending keys from the files of one kind; 0 for a key that isn't there."""
        out = [np.zeros(len(keys)) for _ in names]
        shard = shard_of(keys, shard_bits, key_bits)
        edges = runs(shard)
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            arrays = _mapped(f"{self.folder}/{kind}-{shard[a]}")
            if len(arrays["key"]):
                at = np.minimum(np.searchsorted(arrays["key"], keys[a:b]), len(arrays["key"]) - 1)
                hit = arrays["key"][at] == keys[a:b]
                for values, name in zip(out, names, strict=True):
                    values[a:b] = np.where(hit, arrays[name][at], 0)
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Per text of a block: ``n_tokens``, ``n_known``, ``base_score`` and ``score``."""
        tokens, rows = token_hashes(data, offsets)
        known, own = np.unique(tokens, return_inverse=True)
        before = np.append(0, own[:-1])  # each text ends with the edge, the least hash, which also stands before the next one
        total, *followers, follows = self.look_up("words", known, ("total", "once", "twice", "often", "follows"), self.word_bits, WORD_BITS)
        keys = pair_keys(known[before], tokens)
        order = np.argsort(keys)
        counts = np.empty(len(keys))
        counts[order] = self.look_up("pairs", keys[order], ("count",), self.pair_bits)[0]

        lower = np.full(len(known), 1 / (self.distinct + 1))
        if self.pairs:
            left = float(self.word_discount[1:] @ self.kinds)
            lower = (follows - self.word_discount[np.minimum(follows, 3).astype(int)] + left * lower) / self.pairs
        weight = sum(d * n for d, n in zip(self.pair_discount[1:], followers, strict=True))
        seen = np.maximum(total, 1)
        p = (counts - self.pair_discount[np.minimum(counts, 3).astype(int)]) / seen[before] + np.where(total > 0, weight / seen, 1)[before] * lower[own]
        base = np.log10((total + 1) / (self.tokens + self.distinct + 1))[own]
        add = lambda x: np.add.reduceat(x, rows[:-1])
        return {"n_tokens": np.diff(rows), "n_known": add((total > 0)[own].astype(np.int64)), "base_score": add(base), "score": add(np.log10(p))}


def train(docs: DataFrame, text: str = "text", shard_bytes: int = SHARD_BYTES, file_words: int = FILE_WORDS) -> BigramModel:
    """Count all texts of ``docs`` and write the model's files to the shared folder. Null counts as empty.

    ``shard_bytes`` and ``file_words`` set how much goes into a file; they don't change any score.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "bigram-model")
    pair_bits = int((docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // shard_bytes).bit_length()
    found = docs.select(F.col(text).alias("text")).mapInArrow(_count(pair_bits), "shard long, words binary, runs binary, seconds binary, counts binary")
    nothing = F.lit(b"")  # one row without pairs for each shard, so that every file exists
    every = spark.range(1 << pair_bits).select(F.col("id").alias("shard"), *[nothing.alias(c) for c in found.columns[1:]])
    partial = found.union(every).groupBy("shard").applyInArrow(_store_pairs(folder), ", ".join(f"{c} long" for c in ("word", *WORD_COUNTS)))
    words = write_table(partial.groupBy("word").agg(*[F.sum(c).alias(c) for c in WORD_COUNTS]), fresh_dir(spark, "bigram-words"))

    total = lambda x: F.coalesce(F.sum(x), F.lit(0))
    totals = words.agg(
        F.count("*").alias("words"), total("total").alias("tokens"), F.count_if(F.col("total") > 0).alias("distinct"), total("follows").alias("pairs"),
        F.array(*map(total, WORD_COUNTS[1:5])).alias("of_pairs"), F.array(*[F.count_if(F.col("follows") == k) for k in (1, 2, 3, 4)]).alias("of_words"),
        F.count_if(F.col("follows") > 2).alias("more")).first()
    word_bits = (totals["words"] // file_words).bit_length()
    every = spark.range(1 << word_bits).select(F.col("id").alias("shard"))
    placed = words.drop("thrice", "four_times").withColumn("shard", F.shiftright("word", WORD_BITS - word_bits)).unionByName(every, allowMissingColumns=True)
    placed.groupBy("shard").applyInArrow(_store_words(folder), "shard long").count()
    return BigramModel(folder, pair_bits, word_bits, totals)


def score_texts(docs: DataFrame, model: BigramModel, text: str = "text") -> DataFrame:
    """Every row of ``docs``, its text replaced by its scores.

    ``n_tokens`` (words and one end), ``n_known`` (those in the training texts), ``base_score`` (log10
    probability by single tokens, one added to each count) and ``score`` (log10 probability by the model).
    A null or empty text is one end. Other columns stay; ones named like those added are replaced.
    """
    added = {"n_tokens": "long", "n_known": "long", "base_score": "double", "score": "double"}
    docs = docs.select(*[c for c in docs.columns if c not in (text, *added)], F.col(text))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [model.score(data, offsets) for _, data, offsets in blocks(batch.columns[-1])]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], *[pa.array(np.concatenate([p[c] for p in parts])) for c in added]], [*batch.schema.names[:-1], *added])

    schema = docs.drop(text).schema
    for name, kind in added.items():
        schema = schema.add(name, kind)
    return docs.mapInArrow(run, schema)


def held_out(key: Column) -> Column:
    """Whether a document takes no part in training: about one in seven, by its key alone."""
    return F.coalesce(F.crc32(key.cast("string")) % 7 == 2, F.lit(False))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of those that aren't held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    model = train(docs.where(~F.col("held_out")))
    return score_texts(docs.withColumn("train_tokens", F.lit(model.tokens).cast("long")), model)
