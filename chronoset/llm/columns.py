"""Column helpers shared by the operators that run on built-in SQL functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The white space that separates words.
BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it.

    Without this, a value used inside a lambda is computed again for every element.
    """
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text in order: runs of anything but ``BLANKS``. Null or blank text: none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def running_sums(values: Column) -> Column:
    """For each number of an array, its sum with all before it.

    Appending to an array copies it, so sums are built in about as many parts as a part has numbers.
    """
    none = F.array().cast("array<int>")
    last = lambda sums: F.coalesce(F.element_at(sums, -1), F.lit(0))
    sums = lambda numbers: F.aggregate(numbers, none, lambda acc, x: F.concat(acc, F.array(F.when(F.size(acc) > 0, last(acc)).otherwise(0) + x)))

    def in_parts(v: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(v))).cast("int")
        parts = F.transform(F.sequence(F.lit(1), F.size(v), size), lambda k: sums(F.slice(v, k, size)))
        return let(parts, lambda p: let(sums(F.transform(p, last)), lambda upto: F.flatten(F.transform(
            p, lambda part, i: F.transform(part, lambda x: x + F.when(i > 0, F.get(upto, i - 1)).otherwise(0))))))

    return let(values, lambda v: F.when(F.size(v) > 0, in_parts(v)).otherwise(none))


def join_spans(spans: Column) -> Column:
    """An array of (kind, start, end) structs as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: str, kind: str) -> Column:
    """How many structs of array column ``spans`` have this kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
