"""Helpers comparing Spark results with DuckDB SQL of the expected results."""

from __future__ import annotations

import math
import os

import duckdb

FEEDS = ("patent_feed", "inventor_feed", "assignee_feed", "location_feed")


def duck_rows(feeds_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(feeds_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same(df, feeds_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert ``df`` equals the result of ``sql`` (columns, then rows)."""
    cols, expected = duck_rows(feeds_dir, sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if not ordered:
        got, exp = sorted(got, key=_key), sorted(exp, key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
    return len(got)
