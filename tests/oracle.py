"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["parking_tickets", "street_segments", "complaints", "yellow_trips", "green_trips",
          "neighborhoods", "book_lines"]


def duck_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 3) + 0.0
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _exact(v):
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_exact(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _pairs(rows) -> list[tuple]:
    """Rows sorted on their values with floats coarsened, keeping the exact values for comparison."""
    return sorted((tuple(r) for r in rows), key=lambda r: _key(tuple(_norm(v) for v in r)))


def assert_same(spark_df, sql: str, base: str) -> None:
    """Same multiset of rows; doubles may differ in their last bits (summation order)."""
    cols, expected = duck_rows(sql, base)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got_exact = _pairs(tuple(_exact(v) for v in r) for r in spark_df.collect())
    want_exact = _pairs(tuple(_exact(v) for v in r) for r in expected)
    if len(got_exact) == len(want_exact) and all(
            len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)) for g, w in zip(got_exact, want_exact)):
        return
    got = normalize([tuple(r) for r in spark_df.collect()])
    want = normalize(expected)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(f"{len(got)} vs {len(want)} rows; only spark: {sorted(gs - ws, key=_key)[:5]}; "
                             f"only duckdb: {sorted(ws - gs, key=_key)[:5]}")
