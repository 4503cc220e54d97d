"""Comparing collected Spark rows with expected tuples as multisets."""

from __future__ import annotations

from collections import Counter
from datetime import datetime


def _norm(v):
    if isinstance(v, datetime) and v.tzinfo is not None:
        from brute import utc

        return utc(v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    a = Counter(tuple(_norm(v) for v in row) for row in actual)
    e = Counter(tuple(_norm(v) for v in row) for row in expected)
    missing = e - a
    extra = a - e
    assert not missing and not extra, (
        f"{label}: {sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}"
    )
