"""Token ids of documents as Arrow files of equal-length sequences with masks.

A file holds a run of documents, packed back to back and cut into sequences of one length, so any
sequence is a fixed offset away and reads without copying. Columns of a file: ``ids``, a fixed-size list
of unsigned integers, and ``mask``, a fixed-size list of bytes with one bit per id (lowest bit first,
1: an id, 0: padding at the end of the file). A second file beside it says where each document lies.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chronoset.llm.shared_files import map_file, write_file
from chronoset.llm.words import blocks, span_hashes
from chronoset.session import fresh_dir
from chronoset.sources.tables import table_path

#: Pieces kept with their ids before a worker forgets them and starts anew; about 120 bytes each.
MOST_PIECES = 1_500_000
#: Sequences written as one record batch.
BATCH_SEQUENCES = 512


#: Kinds of bytes: white space, letters, digits, the apostrophe, other signs, and parts of characters beyond ASCII.
_KIND = np.array([0 if i in b" \t\n\v\f\r" else 5 if i > 127 else 3 if i == 39 else 1 if chr(i).isalpha() else 2 if chr(i).isdigit() else 4 for i in range(256)], np.uint8)
#: Where words fall apart for a tokenizer that never joins letters, digits and signs. An apostrophe stays with
#: what follows it, as in 's.
_APART = [(1, 2), (2, 1), (2, 2), (1, 3), (2, 3), (1, 4), (2, 4), (4, 1), (4, 2)]
#: The capital letter whose lower case depends on what follows, even beyond a sign.
_SIGMA = "Σ".encode()
#: New pieces encoded as one text, and the sign that stands between them there.
JOINED, MARK = 512, "\x00"


class PieceEncoder:
    """Encode texts piece by piece, each distinct piece once.

    The tokenizer must drop white space and treat words apart; the ids then equal those of whole texts. If it also
    keeps letters, digits and signs apart, words are cut there, which leaves far fewer distinct pieces.
    """

    def __init__(self, tokenizer_file: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = False
        self.type = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.end_id = end_id
        self.mark = self._ids([MARK])[0]
        signs = [chr(i) for i in range(33, 127) if _KIND[i] == 4]
        probes = [("ab", "7"), ("7", "ab"), ("7", "7"), ("ab", "'s"), ("7", "'s"), *[x for c in signs for x in (("ab", c), ("7", c), (c, "ab"), (c, "7"))]]
        alone = dict(zip(parts := sorted({x for p in probes for x in p}), self._ids(parts), strict=True))
        falls_apart = all(both == alone[x] + alone[y] for (x, y), both in zip(probes, self._ids([x + y for x, y in probes]), strict=True))
        space_only = np.array([[0 in (x, y) for y in range(6)] for x in range(6)])
        self.cuts = {True: space_only, False: space_only.copy()}
        if falls_apart:
            self.cuts[False][tuple(zip(*_APART, strict=True))] = True
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[int, int] = {}
        self.ids = np.array([self.end_id], self.type)
        self.starts = np.array([0, 1])  # piece 0 is the end of a document

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: list[int], pieces: list[str]) -> None:
        groups = [pieces[k : k + JOINED] for k in range(0, len(pieces), JOINED)]
        ids, sizes = [self.ids], []
        for group, found in zip(groups, self._ids([f" {MARK} ".join(g) for g in groups]), strict=True):
            found = np.array(found, self.type)
            marks = np.flatnonzero(found == self.mark[0])
            if len(self.mark) == 1 and len(marks) == len(group) - 1:
                ids.append(np.delete(found, marks))
                sizes.append(np.diff(marks, prepend=-1, append=len(found)) - 1)
            else:  # one of the pieces holds the mark itself
                alone = self._ids(group)
                ids.append(np.array([i for x in alone for i in x], self.type))
                sizes.append(np.array([len(x) for x in alone]))
        self.numbers.update(zip(hashes, range(len(self.starts) - 1, len(self.starts) - 1 + len(pieces)), strict=True))
        self.ids = np.concatenate(ids)
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])

    def bounds(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte starts and ends of all pieces, and at which piece each text begins (one more entry than texts)."""
        kind = _KIND[data]
        first = np.ones(len(data) + 1, bool)
        if len(data):
            first[1:-1] = self.cuts[_SIGMA in data.tobytes()][kind[:-1], kind[1:]]
        first[offsets] = True
        starts = np.flatnonzero((kind > 0) & first[:-1])
        return starts, np.flatnonzero((kind > 0) & first[1:]) + 1, np.searchsorted(starts, offsets)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block of texts, each text closed by the end id, and how many each text has."""
        begin, end, rows = self.bounds(data, offsets)
        distinct, first, which = np.unique(span_hashes(data, begin, end), return_index=True, return_inverse=True)
        if len(self.numbers) + len(distinct) > MOST_PIECES:
            self.forget()
        keys = distinct.tolist()
        if new := [i for i, h in enumerate(keys) if h not in self.numbers]:
            raw, at = data.tobytes(), first[new]
            self._learn([keys[i] for i in new],
                        [raw[a:b].decode() for a, b in zip(begin[at].tolist(), end[at].tolist(), strict=True)])
        numbers = np.array([self.numbers[h] for h in keys], np.int64)[which]
        numbers = np.insert(numbers, rows[1:], 0)
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[numbers] - upto[:-1], sizes) + np.arange(upto[-1])]
        return ids, np.diff(upto[rows + np.arange(len(rows))])


@lru_cache(maxsize=1)
def piece_encoder(tokenizer_file: str, end_id: int) -> PieceEncoder:
    """The encoder of this worker process, which keeps its pieces from one task to the next."""
    return PieceEncoder(tokenizer_file, end_id)


def _sequences(parts: Iterator[np.ndarray], kind: type, length: int) -> Iterator[pa.RecordBatch]:
    """Cut a stream of ids into record batches of whole sequences, the last one padded with 0."""
    def batch(ids: np.ndarray) -> pa.RecordBatch:
        n = -(-len(ids) // length)
        full = np.zeros(n * length, kind)
        full[: len(ids)] = ids
        mask = np.packbits(np.arange(n * length) < len(ids), bitorder="little")
        return pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(full), length),
             pa.FixedSizeListArray.from_arrays(pa.array(mask), length // 8)], ["ids", "mask"])

    held, size, whole = [], 0, length * BATCH_SEQUENCES
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= whole:
            ids = np.concatenate(held)
            for k in range(0, size - size % whole, whole):
                yield batch(ids[k : k + whole])
            held, size = [ids[size - size % whole :]], size % whole
    if size:
        yield batch(np.concatenate(held))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, length: int = 2048,
                      text: str = "text", key: str = "doc_id") -> list[tuple[str, str, int]]:
    """Encode all texts in ascending order of ``key`` and write them below ``folder``.

    Returns (sequence file, document file, ids before this file) for each file, in order; there is one
    for each partition with documents. ``length`` is a multiple of 8. A null or empty text has only the
    end id. Rows with equal keys all stay, in any order among themselves; null keys come first.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, counts = piece_encoder(tokenizer_file, end_id), [], []

        def parts() -> Iterator[np.ndarray]:
            for b in batches:
                keys.append(b.column(0))
                for _, data, offsets in blocks(b.column(1)):
                    ids, n = encoder.encode(data, offsets)
                    counts.append(n)
                    yield ids

        def fill(out: pa.NativeFile) -> None:
            schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(encoder.type), length)), ("mask", pa.list_(pa.uint8(), length // 8))])
            with pa.ipc.new_file(out, schema) as file:
                for b in _sequences(parts(), encoder.type, length):
                    file.write_batch(b)

        sequences = write_file(folder, "sequences", fill)
        if not counts:
            return
        n = np.concatenate(counts).astype(np.int64)
        table = pa.table({key: pa.chunked_array(keys), "start": np.cumsum(n) - n, "n_tokens": n})

        def fill_documents(out: pa.NativeFile) -> None:
            with pa.ipc.new_file(out, table.schema) as file:
                file.write_table(table)

        first = pa.array(keys[0][:1])
        yield pa.RecordBatch.from_arrays(
            [pa.array([sequences]), pa.array([write_file(folder, "documents", fill_documents)]), pa.array([int(n.sum())]), first],
            ["sequences", "documents", "n_tokens", "first"])

    ordered = docs.select(key, text).repartitionByRange(key).sortWithinPartitions(key)
    kind = docs.schema[key].dataType.simpleString()
    files = ordered.mapInArrow(write, f"sequences string, documents string, n_tokens long, first {kind}").collect()
    files.sort(key=lambda f: (f["first"] is not None, f["first"]))
    out, before = [], 0
    for f in files:
        out.append((f["sequences"], f["documents"], before))
        before += f["n_tokens"]
    return out


class SequenceFile:
    """Random access to the sequences of one file, read in place."""

    def __init__(self, path: str):
        self.file = pa.ipc.open_file(map_file(path))
        self.length = self.file.schema.field("ids").type.list_size

    def batch(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and packed masks of record batch ``k``, one row for each sequence."""
        b = self.file.get_batch(k)
        return tuple(b.column(c).flatten().to_numpy().reshape(len(b), -1) for c in ("ids", "mask"))

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Sequence ``i``: its ids, and booleans that tell ids from padding."""
        ids, mask = self.batch(i // BATCH_SEQUENCES)
        return ids[i % BATCH_SEQUENCES], np.unpackbits(mask[i % BATCH_SEQUENCES], bitorder="little").astype(bool)

    def span(self, start: int, size: int) -> np.ndarray:
        """``size`` ids from the one numbered ``start`` in the file."""
        whole, parts = self.length * BATCH_SEQUENCES, []
        while size:
            part = self.batch(start // whole)[0].reshape(-1)[start % whole :][:size]
            parts.append(part)
            start, size = start + len(part), size - len(part)
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)


def read_token_files(spark: SparkSession, files: list[tuple[str, str, int]], key: str = "doc_id", kind: str = "long") -> DataFrame:
    """One row per document of the files: its key, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers its ids as little-endian
    unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            sequences, documents = SequenceFile(row["sequences"]), pa.ipc.open_file(map_file(row["documents"]))
            for k in range(documents.num_record_batches):
                b = documents.get_batch(k)
                start, size = b.column("start").to_numpy(), b.column("n_tokens").to_numpy()
                crc = [zlib.crc32(sequences.span(a, n).astype("<u4").tobytes()) for a, n in zip(start.tolist(), size.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [b.column(key), pa.array(start + row["before"]), b.column("n_tokens"), pa.array(crc, pa.int64())],
                    [key, "start", "n_tokens", "ids_crc32"])

    table = spark.createDataFrame(files, "sequences string, documents string, before long").repartition(max(1, len(files)))
    return table.mapInArrow(read, f"{key} {kind}, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Encode every document, write the sequence files, and report each document as read back from them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(docs, fresh_dir(spark, "token-files"), tokenizer_file, end_id)
    return read_token_files(spark, files, kind=docs.schema["doc_id"].dataType.simpleString())
