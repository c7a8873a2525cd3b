"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math


def normalize(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def as_rows(rows) -> list[tuple]:
    out = [tuple(normalize(v) for v in r) for r in rows]
    return sorted(out, key=sort_key)


def assert_same_rows(actual, expected, rel=1e-9):
    a, e = as_rows(actual), as_rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for ra, re in zip(a, e):
        assert len(ra) == len(re)
        for va, ve in zip(ra, re):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-6), (ra, re)
            else:
                assert va == ve, (ra, re)
