"""Encode and decode texts with a SentencePiece BPE model by a search for the path of least weight.

The paths are those that a transducer of the pieces, composed with the input, would have. A state is a place in
the text and the piece before it. An arc adds a piece; its weight is 0 if merging would leave the two pieces
apart, else infinite. The path of least total weight is then the one that merging by score finds, so ids
equal the library's. (With the scores themselves as weights it would not be: merging is greedy.) Such weights leave
at most one live piece per place, which keeps the search linear.

No automaton is built for the composition. Its arcs are found as the search goes, the normaliser (a blank becomes
``▁``, one is put in front) is a replacement of characters, and byte fallback a lookup for characters that no piece
has.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from chronoset.sources.tables import table_path

BLANK = "▁"
#: Results of each kind kept by a worker before the older half of them goes; about 250 bytes each.
MOST_KEPT = 1_000_000


class Recent(dict):
    """A bounded cache: what is missing in the newer half comes from the older one, or is computed."""

    def __init__(self, compute):
        super().__init__()
        self.compute, self.older = compute, {}

    def __missing__(self, key):
        if len(self) >= MOST_KEPT // 2:
            self.older = dict(self)
            self.clear()
        found = self.older.get(key)
        self[key] = found = self.compute(key) if found is None else found
        return found


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """What to cut texts into, so that no piece can lie across a cut.

    Characters that occur in one piece belong together; a word has characters that do so, directly or through others,
    after any blanks. In most models letters, each digit and signs fall apart.
    """
    groups: dict[str, set[str]] = {}
    for piece in pieces:
        own = set(piece) - {BLANK}
        joined = own.union(*{id(g): g for c in own if (g := groups.get(c))}.values())
        if any(groups.get(c) is None or len(groups[c]) < len(joined) for c in own):
            groups.update(dict.fromkeys(joined, joined))
    several = sorted({id(g): g for g in groups.values() if len(g) > 1}.values(), key=len, reverse=True)
    runs = [f"[{''.join(map(re.escape, sorted(g)))}]+" for g in several]
    return re.compile(f"{BLANK}*(?:{'|'.join([*runs, f'[^{BLANK}]'])})|{BLANK}+")


class PieceTransducer:
    """A model ready to search. ``decode`` turns ids back into a text."""

    def __init__(self, model_file: str):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as file:
            model.ParseFromString(file.read())
        rules = model.normalizer_spec
        if model.trainer_spec.model_type != 2 or rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            raise ValueError("only BPE models that keep the text as it is are supported")
        self.prefix = BLANK if rules.add_dummy_prefix else ""
        self.texts = [p.piece for p in model.pieces]
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == 1}
        self.scores = {p.piece: p.score for p in model.pieces if p.type == 1}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == 6}
        self.values = {i: b for b, i in self.bytes.items()}
        self.unknown = next(i for i, p in enumerate(model.pieces) if p.type == 2)
        self.long_sizes: dict[str, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                self.long_sizes.setdefault(piece[:3], set()).add(len(piece))
        self.sizes = Recent(self.arc_sizes)
        if any(re.search(f"[^{BLANK}]{BLANK}", p) for p in self.ids):
            raise ValueError("only models without pieces over several words are supported")
        self.cut = word_pattern(self.ids).findall
        self.exact = True  # until a word turns up whose ids don't decode to it
        self.raw = [bytes([self.values[i]]) if i in self.values else p.encode() for i, p in enumerate(self.texts)]
        self.words = Recent(self.shortest_path)
        self.apart = Recent(self.stays_apart)
        self.edges: dict[tuple[str, int], list[tuple[str, float]]] = {}

    def merge(self, text: str, merges: int = 1 << 60) -> list[str]:
        """What merging the best-scored neighbours, leftmost first, makes of a short text.

        At most ``merges`` merges are done: one too few for a piece shows its two parts.
        """
        parts = list(text)
        while True:
            options = [(self.scores[p], -k) for k in range(len(parts) - 1) if (p := parts[k] + parts[k + 1]) in self.scores]
            if not options or not merges:
                return parts
            merges -= 1
            k = -max(options)[1]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stood at the left (0) or right (-1) edge of a piece while it was merged, latest first.

        Each part comes with the score of the merge that used it up.
        """
        known = self.edges.get((piece, side))
        if known is None:
            known, part, used = [], piece, float("-inf")
            while True:
                known.append((part, used))
                if len(part) == 1:
                    break
                used = self.scores[part]
                part = self.merge(part, len(part) - 2)[side]
            self.edges[piece, side] = known
        return known

    def stays_apart(self, pair: tuple[str, str]) -> bool:
        """Whether the arc between two pieces has a finite weight: no merge across them comes first."""
        one, two = pair
        if one[-1] == two[0] == BLANK:  # runs of blanks all score alike
            return self.merge(one + two) == [one, two]
        for left, left_used in self.edge(one, -1):
            for right, right_used in self.edge(two, 0):
                score = self.scores.get(left + right)
                if score is not None and score > left_used and score >= right_used:
                    return False
        return True

    def arc_sizes(self, start: str) -> tuple[int, ...]:
        """Lengths of the pieces that may begin with these (up to three) characters, longest first."""
        known = self.long_sizes.get(start, set()) | {1} | ({2} if start[:2] in self.ids and len(start) > 1 else set())
        return tuple(sorted(known, reverse=True))

    def shortest_path(self, word: str) -> tuple[int, ...]:
        """Ids of a word: its only path of finite weight, searched from the left, longest arcs first.

        A state that leads nowhere is entered once, so the search ends after as many steps as there are arcs.
        """
        ids, apart, sizes = self.ids, self.apart, self.sizes
        path, at, end, dead, open_arcs = [], 0, len(word), set(), [iter(sizes[word[:3]])]
        while at < end:
            for size in open_arcs[-1]:
                piece = word[at : at + size]
                if (size == 1 or piece in ids and len(piece) == size) and (not path or apart[path[-1], piece]) and (at + size, piece) not in dead:
                    path.append(piece)
                    at += size
                    open_arcs.append(iter(sizes[word[at : at + 3]]))
                    break
            else:
                if not path:  # only runs of blanks, whose scores tie, can end here
                    path = self.merge(word)
                    break
                open_arcs.pop()
                dead.add((at, path[-1]))
                at -= len(path.pop())
        found = tuple(chain.from_iterable(map(self.piece_ids, path)))
        self.exact = self.exact and b"".join(map(self.raw.__getitem__, found)) == word.encode()
        return found

    def piece_ids(self, piece: str) -> list[int]:
        """The id of a piece; for a character that has none, those of its bytes."""
        found = self.ids.get(piece)
        return [found] if found is not None else [self.bytes.get(b, self.unknown) for b in piece.encode()]

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text. Null or empty: none."""
        if not text:
            return []
        return list(chain.from_iterable(map(self.words.__getitem__, self.cut(self.prefix + text.replace(" ", BLANK)))))

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids: the input, with ``▁`` read as a blank."""
        return b"".join(map(self.raw.__getitem__, ids)).decode(errors="replace").removeprefix(self.prefix).replace(BLANK, " ")


@lru_cache(maxsize=1)
def transducer(model_file: str) -> PieceTransducer:
    """The compiled model of this worker process, which keeps its words from one task to the next."""
    return PieceTransducer(model_file)


def encode_texts(docs: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Add ``ids`` (array of int) and ``round_trip`` to every row of ``docs``.

    ``round_trip`` tells whether the ids decode to the text (``▁`` read as a blank). A null or empty text
    has no ids and passes. Other columns stay; ones named like those added are replaced.
    """
    docs = docs.drop("ids", "round_trip")
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = transducer(model_file)
        for whole in batches:
            for k in range(0, len(whole), 256):
                batch = whole.slice(k, 256)
                texts = [t or "" for t in batch.column(text).to_pylist()]
                ids = [model.encode(t) for t in texts]
                # Words are checked as they are learnt. Only if one failed, whole texts have to be.
                same = [model.exact or model.decode(x) == t.replace(BLANK, " ") for x, t in zip(ids, texts, strict=True)]
                flat = np.fromiter(chain.from_iterable(ids), np.int32)
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), pa.array(same)],
                    [*batch.schema.names, "ids", "round_trip"])

    return docs.mapInArrow(run, schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to its text."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return encode_texts(docs, model_file or default_model()).drop("text")
