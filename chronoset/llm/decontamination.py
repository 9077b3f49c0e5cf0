"""Find benchmark items in documents, with a bounded number of edits, and drop the documents that leak them.

An item with an error budget of k edits is cut into k + 1 pieces. Wherever the item occurs within its
budget, one piece at least is untouched, so an Aho-Corasick automaton of all pieces finds every place
worth a look; Myers' bit-parallel algorithm then gives the distance there. Items are a query set: they go
to the tasks in blocks of bounded size, and every text is scanned once for each block.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chronoset.sources.tables import table_path

#: Edits allowed for each character of an item.
ERROR_RATE = 0.08
#: A shorter item must occur word for word. It can't be told from ordinary prose, so a document is only dropped
#: for it if it has nothing else.
LEAST_CHARS = 40
#: Characters of items that one automaton holds.
BLOCK_CHARS = 8_000_000


def normalize(text: str | None) -> str:
    """Lower case, and one space for every run of anything but letters and digits."""
    return re.sub(r"[\W_]+", " ", (text or "").lower()).strip()


def best_distance(item: str, text: str) -> int:
    """The fewest edits between ``item`` and any part of ``text`` (Myers 1999, one step per character)."""
    if item in text:
        return 0
    size = len(item)
    all_bits, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = defaultdict(int)
    for k, c in enumerate(item):
        where[c] |= 1 << k
    up, down, score, best = all_bits, 0, size, size
    for c in text:
        equal = where.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (all_bits & ~(diagonal | up)), up & diagonal
        score += bool(rise & top) - bool(fall & top)
        best = min(best, score)
        rise, fall, vertical = rise << 1, fall << 1, equal | down
        up, down = (fall | ~(vertical | rise)) & all_bits, rise & vertical & all_bits
    return best


class ItemFinder:
    """The pieces of a block of items, ready to search texts."""

    def __init__(self, items: list[tuple[int, str]]):
        import ahocorasick

        self.short, self.items, pieces = defaultdict(list), [], defaultdict(list)
        for key, text in items:
            if 0 < len(text) < LEAST_CHARS:
                self.short[text].append(key)
            elif text:
                budget = int(ERROR_RATE * len(text))
                cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
                for a, b in zip(cuts, cuts[1:]):
                    pieces[text[a:b]].append((len(self.items), b))
                self.items.append((key, text, budget))
        for text in self.short:
            pieces[f" {text} "].append((None, text))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        self.automaton.make_automaton()

    def find(self, text: str, alone: bool = False) -> list[tuple[int, int]]:
        """The items found in a normalized text, each with its smallest distance.

        ``alone``: short items only count if the text has nothing else.
        """
        begins, short = defaultdict(set), set()
        if len(self.automaton):
            for end, places in self.automaton.iter(f" {text} "):
                for item, upto in places:
                    if item is None:
                        short.add(upto)
                    else:
                        begins[item].add(end - upto)
        out = [(key, 0) for item in short if not alone or item == text for key in self.short[item]]
        for item, starts in begins.items():
            key, wanted, budget = self.items[item]
            best, low, high = budget + 1, None, -1
            for start in [*sorted(starts), None]:  # windows that overlap are searched as one
                if high >= 0 and (start is None or start - budget > high):
                    best = min(best, best_distance(wanted, text[max(0, low) : high]))
                    high = -1
                if start is not None:
                    low, high = (start - budget if high < 0 else low), max(high, start + len(wanted) + budget)
            if best <= budget:
                out.append((key, best))
        return out


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``BLOCK_CHARS`` normalized characters, equal texts of equal ids once."""
    block, size = [], 0
    for row in items.select("item_id", "text").distinct().toLocalIterator():
        block.append((row["item_id"], normalize(row["text"])))
        size += len(block[-1][1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


def _scan(docs: DataFrame, items: list[tuple[int, str]], text: str, schema,
          finish: Callable[[pa.RecordBatch, list], pa.RecordBatch], alone: bool = False) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(shared.value)
        for batch in batches:
            yield finish(batch, [finder.find(normalize(t.as_py()), alone) for t in batch.column(text)])

    return docs.mapInArrow(run, schema)


def find_leaks(docs: DataFrame, items: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row for each document and benchmark item in it: ``key``, ``item_id``, ``distance``.

    An item counts if a part of the whole text lies within ``ERROR_RATE`` edits a character of it, after
    both are normalized; one under ``LEAST_CHARS`` characters if it occurs there word for word. Null or empty texts and items match nothing. Repeated documents each report
    their items.
    """
    def finish(batch: pa.RecordBatch, found: list) -> pa.RecordBatch:
        rows = [(i, *hit) for i, hits in enumerate(found) for hit in hits]
        at, item, distance = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays(
            [batch.column(key).take(pa.array(at, pa.int64())), pa.array(item, pa.int64()), pa.array(distance, pa.int32())],
            [key, "item_id", "distance"])

    docs, out = docs.select(key, text), None
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, item_id long, distance int"
    for block in _blocks(items):
        part = _scan(docs, block, text, schema, finish)
        out = part if out is None else out.union(part)
    return out


def drop_leaks(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns as they are, whose text holds no benchmark item (see ``find_leaks``).

    An item under ``LEAST_CHARS`` characters only counts if the text has nothing else.
    """
    def finish(batch: pa.RecordBatch, found: list) -> pa.RecordBatch:
        return batch.filter(pa.array([not hits for hits in found], pa.bool_()))

    for block in _blocks(items):
        docs = _scan(docs, block, text, docs.schema, finish, alone=True)
    return docs


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and with how many edits."""
    return find_leaks(*(spark.read.parquet(table_path(data_dir, name)) for name in ("documents", "benchmark")))
