"""Nested results against DuckDB, comparing structs field by field in declared order."""

from __future__ import annotations

import math

import pytest

from chronoset.plans import archive_jobs, log_tables
from tests.conftest import duck


def _plain(v):
    """Rows, structs and lists as tuples in field order; NaN as a marker."""
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(_plain(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


CASES = [
    (log_tables.assemble_sequences, log_tables.ASSEMBLE_SEQUENCES_SQL),
    (log_tables.collect_intervals, log_tables.COLLECT_INTERVALS_SQL),
    (archive_jobs.load_sequences_nested, archive_jobs.LOAD_SEQUENCES_NESTED_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir", "mid_dir"])
def test_nested(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    got = sorted((_plain(tuple(r)) for r in job(spark, data_dir).collect()), key=repr)
    want = sorted((_plain(r) for r in duck(data_dir, sql)), key=repr)
    assert got == want


def _maps(rows_):
    out = {}
    for event, occ in rows_:
        out[event] = {k: [(_plain(i)) for i in v] for k, v in occ.items()}
    return out


def test_event_database(spark, odd_dir):
    got = _maps((r.event, r.occurrences) for r in archive_jobs.event_database(spark, odd_dir).collect())
    want = _maps(duck(odd_dir, archive_jobs.EVENT_DATABASE_SQL))
    assert got == want
