"""Find credentials in texts through an inverted trigram index.

Each rule's pattern is turned into a Boolean trigram query. Tasks index the texts they read, block by
block, intersect the posting lists and run a pattern only on the texts its query leaves. A rule
without mandatory trigrams scans every text. Texts are never shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoset.llm.columns import count_kind, join_spans
from chronoset.llm.trigrams import TrigramIndex, trigram_query, trigrams_of
from chronoset.llm.words import blocks
from chronoset.sources.tables import table_path


@dataclass(frozen=True)
class Rule:
    """A pattern (ASCII, leftmost matches that don't overlap) and what a match must fulfil besides."""

    kind: str
    pattern: str
    accepts: Callable[[re.Match], bool] = lambda m: True
    any_case: bool = False


#: A line break, also as an escape in source code or JSON, with the quotes and marks around it. No blank is given
#: back once taken, so many blank lines in a row cost no more than one pass.
_BREAK = r"""(?:[ \t"'+,]*+(?:\r?\n|(?:\\r)?\\n)[ \t"'>#*|]*+)+"""
_LINE_END = r"""(?=[ \t"'+,;]*(?:\r?\n|\\[rn]|\Z))"""
#: A private key from its header to its END line. If that is missing, it ends with its lines of base64, of which
#: only the last may be short; where the lines were joined by blanks, with the last long piece.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset):[^\n\\]*)*"
    rf"(?:(?:{_BREAK}[A-Za-z0-9+/=]{{40,}}+{_LINE_END})+(?:{_BREAK}[A-Za-z0-9+/]++=*{_LINE_END})?(?:{_BREAK}=[A-Za-z0-9+/]{{4}}{_LINE_END})?"
    r"|(?:[ \t]+[A-Za-z0-9+/=]{40,}+)*))")

RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda m: len(m[2]) >= 6, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("git_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


class Scanner:
    """The compiled rules and the trigrams their queries ask for."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern, re.ASCII | re.IGNORECASE * r.any_case), trigram_query(r.pattern))
                      for r in rules]
        self.index = TrigramIndex(set().union(*(trigrams_of(q) for _, _, q in self.rules)))

    def spans(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Per text its (kind, start, end) in code points, by start, then in the order of the rules."""
        out: list[list] = [[] for _ in range(len(texts))]
        for row, data, offsets in blocks(texts):
            held = self.index.postings(data, offsets)
            for order, (rule, pattern, query) in enumerate(self.rules):
                for i in self.index.matching(query, held).nonzero()[0]:
                    text = texts[row + int(i)].as_py() or ""
                    out[row + i] += [(m.start(), order, m.end()) for m in pattern.finditer(text) if rule.accepts(m)]
        return [[(self.rules[k][0].kind, a, b) for a, k, b in sorted(x)] for x in out]


def _per_batch(rules: tuple[Rule, ...], finish: Callable[[pa.RecordBatch, list], pa.RecordBatch], text: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            yield finish(batch, scanner.spans(batch.column(text)))

    return run


def find_secrets(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every row of ``docs``, its text replaced by ``secrets``: an array of (kind, start, end).

    Positions count code points; ends are exclusive. A null or empty text has an empty array. Other
    columns pass through; one named ``secrets`` is replaced. Repeated rows are scanned one by one.
    """
    docs = docs.select(*[c for c in docs.columns if c not in ("secrets", text)], F.col(text))

    def finish(batch: pa.RecordBatch, spans: list) -> pa.RecordBatch:
        found = pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in x] for x in spans], _ARROW_SPANS)
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "secrets"])

    schema = T.StructType([*docs.schema.fields[:-1], T.StructField("secrets", SPANS)])
    return docs.mapInArrow(_per_batch(rules, finish, text), schema)


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows and columns of ``docs`` with every secret in the text replaced by ``mask``.

    Spans that overlap are replaced as one. A text without secrets, or null, stays as it is.
    """
    def masked(value: str, spans: list[tuple[str, int, int]]) -> str:
        out, at = [], 0
        for _, start, end in spans:
            if start >= at:
                out += [value[at:start], mask]
            at = max(at, end)
        return "".join([*out, value[at:]])

    def finish(batch: pa.RecordBatch, spans: list) -> pa.RecordBatch:
        k = batch.schema.names.index(text)
        if any(spans):
            new = [masked(v.as_py(), s) if s else v.as_py() for v, s in zip(batch.column(k), spans, strict=True)]
            batch = batch.set_column(k, text, pa.array(new, batch.schema.types[k]))
        return batch

    return docs.mapInArrow(_per_batch(rules, finish, text), docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, their digest, and all spans."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    return find_secrets(docs).select(
        "doc_id", *[count_kind("secrets", k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(join_spans(base), 256).alias("base_sha256"), join_spans(F.col("secrets")).alias("spans"))
