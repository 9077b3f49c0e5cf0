"""Group documents whose sets of five-word shingles are alike, by MinHash and sequential tests.

Equal sets are one node from the start. Nodes that share a band of their signatures are candidates. A
candidate pair's signatures are compared a few values at a time; as soon as the posterior probability
that the sets are alike enough falls below a chosen miss probability, the pair is dropped. Survivors are
confirmed on their full sets.

A band that many nodes share is not expanded into all pairs. First every node is tested against the
smallest node of each of its bands, then against another one; whatever has become one component by then
needs no further test. Only nodes that are still apart from the largest component of their band are tested
against all others there, in blocks, and only the links found leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoset.llm.components import connected_components
from chronoset.llm.words import blocks, mix, window_hashes, word_hashes
from chronoset.session import fresh_dir
from chronoset.sources.sinks import write_table
from chronoset.sources.tables import table_path

SHINGLE_WORDS = 5
#: Two sets are linked if they share this percentage of their union.
PERCENT = 75
#: Values of a signature; a band combines ``BAND_VALUES`` of them. Bands share values, so a pair right at
#: the limit is missed if its signatures happen to agree far less than its sets: about 1 in 50,000.
SIGNATURE = 128
BANDS = 64
BAND_VALUES = 5
#: Signature values compared between two looks at the posterior, and the probability of dropping a pair
#: that is alike enough, at each look.
BATCH = 16
MISS = 1e-5
#: Nodes of a band that are tested against each other in one task.
GROUP_NODES = 1000

_SEEDS = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64))
_BAND_ROWS = np.argsort(mix(np.arange(BANDS * SIGNATURE, dtype=np.uint64) + np.uint64(7)).reshape(BANDS, SIGNATURE), axis=1)[:, :BAND_VALUES]


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text. Fewer than five words make one shingle; no word, none."""
    for _, data, offsets in blocks(texts):
        words, rows = word_hashes(data, offsets)
        for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
            yield np.unique(window_hashes(words[a:b], min(SHINGLE_WORDS, b - a))) if b > a else np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The low 16 bits of the minimum of each of ``SIGNATURE`` hash functions over a set that isn't empty."""
    least = np.full(SIGNATURE, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 1024):
        part = shingles[k : k + 1024, None] * (_SEEDS | np.uint64(1)) + (_SEEDS >> np.uint64(3))
        np.minimum(least, part.min(axis=0), out=least)
    return (mix(least) & np.uint64(0xFFFF)).astype(np.uint16)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, signatures = [], [], []
        for s in shingle_sets(batch.column("text")):
            sizes.append(len(s))
            nodes.append(int(mix(np.uint64(len(s)) + np.add.reduce(mix(s ^ _SEEDS[0]))[None]).astype(np.int64)[0]) if len(s) else None)
            signatures.append(signature(s).tobytes() if len(s) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), pa.array(signatures, pa.binary())],
            ["doc_id", "text_hash", "n_shingles", "node", "signature"])


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        s = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SIGNATURE)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(s), BANDS))
        for k in range(BAND_VALUES):
            keys = mix(keys * np.uint64(0x100000001B3) + s[:, _BAND_ROWS[:, k]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(batch.column("node").to_numpy(), BANDS)), pa.array(keys.reshape(-1).view(np.int64))], ["node", "band"])


def least_matches(limit: float, miss: float = MISS) -> list[tuple[int, int]]:
    """After n compared values, how many must match for a similarity of ``limit`` to stay plausible.

    With a uniform prior, n values of which m match give a similarity of at least ``limit`` with the
    probability that n + 1 draws, each a hit at ``limit``, hit m times at most.
    """
    def posterior(n: int, m: int) -> float:
        return sum(comb(n + 1, j) * limit**j * (1 - limit) ** (n + 1 - j) for j in range(m + 1))

    return [(n, next(m for m in range(n + 1) if posterior(n, m) >= miss)) for n in range(BATCH, SIGNATURE + 1, BATCH)]


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signatures leave a similarity at the limit plausible."""
    needed = least_matches(PERCENT / 100)
    for batch in batches:
        one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, SIGNATURE) for c in ("signature_a", "signature_b"))
        alive, matches, done = np.arange(len(one)), np.zeros(len(one), np.int64), 0
        for n, least in needed:
            matches = matches + (one[alive, done:n] == two[alive, done:n]).sum(axis=1)
            alive, matches, done = alive[matches >= least], matches[matches >= least], n
        yield pa.RecordBatch.from_arrays([batch.column("a").take(pa.array(alive)), batch.column("b").take(pa.array(alive))], ["a", "b"])


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are alike enough."""
    for batch in batches:
        keep = []
        for one, two in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b")), strict=True):
            both = len(np.intersect1d(one, two, assume_unique=True))
            keep.append(100 * both >= PERCENT * (len(one) + len(two) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _search_group(group: pa.Table) -> pa.Table:
    """Links from the queries of a group to its members in other components, one for each pair of components.

    The members' shingles form one sorted list, so a query meets all members at once.
    """
    sets = list(shingle_sets(group["text"].combine_chunks()))
    node, component, asks = (group[c].to_numpy() for c in ("node", "component", "asks"))
    members, queries = np.flatnonzero(~asks), np.flatnonzero(asks)
    found = []
    if len(members) and len(queries):
        sizes = np.array([len(sets[i]) for i in members])
        values, owner = np.concatenate([sets[i] for i in members]), np.repeat(np.arange(len(members)), sizes)
        order = np.argsort(values)
        values, owner = values[order], owner[order]
        for q in queries:
            low, high = np.searchsorted(values, sets[q], "left"), np.searchsorted(values, sets[q], "right")
            n = high - low
            hits = owner[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            both = np.bincount(hits, minlength=len(members))
            alike = (100 * both >= PERCENT * (sizes + len(sets[q]) - both)) & (component[members] != component[q])
            _, first = np.unique(component[members][alike], return_index=True)
            found += [(node[q], x) for x in node[members][alike][first]]
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _open_links(members: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Test, within each band that still holds several components, every node outside its largest one.

    Such nodes are queries against all nodes of the band. Both are dealt into blocks of about
    ``GROUP_NODES``, and each block of queries meets each block of members in one group, on full sets.
    """
    placed = members.join(components, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    counts = placed.groupBy("band", "component").agg(F.count("*").alias("n"))
    bands = counts.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.max("n").alias("most")).where("n > most")
    blocks_of = lambda n: F.ceil(n / GROUP_NODES).cast("int")
    placed = placed.join(bands, "band").select("band", "node", "component", "main", blocks_of(F.col("n")).alias("deal"), blocks_of(F.col("n") - F.col("most")).alias("rounds"))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    own = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    asked = placed.select("band", "node", "component", F.lit(False).alias("asks"), own(F.col("deal")).alias("block"), every(F.col("rounds")).alias("round"))
    asking = placed.where("component <> main").select("band", "node", "component", F.lit(True).alias("asks"), every(F.col("deal")).alias("block"), own(F.col("rounds")).alias("round"))
    return asked.union(asking).join(texts, "node").groupBy("band", "block", "round").applyInArrow(_search_group, "a long, b long").distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``component_id`` is the smallest
    ``doc_id`` reachable over links, the document itself included; ``kept`` says whether it is its own.
    A null, empty or blank text has no shingles and is linked with nothing. Rows with equal ``doc_id``
    are told apart by their texts only. A row whose ``doc_id`` is null counts for links but is never kept
    if another document of its group has an id.
    """
    spark = docs.sparkSession
    table = lambda df, name: write_table(df, fresh_dir(spark, name))
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketch = table(docs.mapInArrow(_sketch, f"doc_id {kind}, text_hash long, n_shingles long, node long, signature binary"), "sketches")
    nodes = sketch.where("node is not null").select("node", "signature").dropDuplicates(["node"])
    bands = nodes.mapInArrow(_bands, "node long, band long")
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first <> last")
    live = table(bands.join(shared, "band"), "bands")

    candidates = live.select("node").distinct()
    signatures = table(nodes.join(candidates, "node"), "signatures")
    # A row is known by its id and text together: ids may repeat or be null, and many rows may share a text.
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    chosen = sketch.groupBy("node").agg(F.min(row).alias("row")).join(candidates, "node").select("node", "row.doc_id", "row.text_hash")
    same_row = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.text_hash") == F.col("c.text_hash"))
    texts = table(docs.alias("d").join(chosen.alias("c"), same_row).select("node", "text").dropDuplicates(["node"]), "texts")

    def confirm(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that are really alike."""
        def with_both(pairs: DataFrame, of: DataFrame, column: str) -> DataFrame:
            for side in ("a", "b"):
                pairs = pairs.join(of.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
            return pairs.select("a", "b", f"{column}_a", f"{column}_b")

        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()
        likely = with_both(pairs, signatures, "signature").mapInArrow(_plausible, "a long, b long")
        return table(with_both(likely, texts, "text").mapInArrow(_confirmed, "a long, b long"), "links")

    def extend(components: DataFrame, links: DataFrame) -> DataFrame:
        return connected_components(components.toDF("a", "b").union(links))

    components = connected_components(confirm(live.select(F.col("node").alias("a"), F.col("first").alias("b"))))
    placed = live.select("band", "node").join(components, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    other = placed.groupBy("band").agg(F.max_by(F.struct("node", "component"), F.struct(F.xxhash64("node"), "node")).alias("other"),
                                       F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    components = extend(components, confirm(placed.join(other, "band").where("component <> other.component").select(F.col("node").alias("a"), F.col("other.node").alias("b"))))
    components = extend(components, table(_open_links(live.select("band", "node"), components, texts), "links"))

    placed = sketch.select("doc_id", "n_shingles", "node").join(components, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    least = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    result = placed.join(least, "component", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, and which document of a group stays."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
