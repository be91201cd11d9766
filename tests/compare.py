"""Comparing Spark results with DuckDB results or plain-Python expectations."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _is_float(v):
    return isinstance(v, float)


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(folder: str, sql: str, tables=("turbine_log", "topic_messages", "stored_readings",
                                             "committed_offsets", "field_specs")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def same_value(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if _is_float(a) or _is_float(b):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want, float_cols=(), rel=1e-9):
    """Multiset equality; columns listed in ``float_cols`` (indexes) compare with tolerance."""
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"

    def key(r):
        return tuple("" if i in float_cols else repr(v) for i, v in enumerate(r))

    index = {}
    for r in want:
        index.setdefault(key(r), []).append(r)
    for r in got:
        options = index.get(key(r))
        assert options, f"unexpected row {r}"
        for j, w in enumerate(options):
            if all(same_value(a, b, rel) for a, b in zip(r, w)):
                options.pop(j)
                break
        else:
            raise AssertionError(f"row {r} differs from candidates {options[:3]}")


def float_columns(df):
    return {i for i, f in enumerate(df.schema.fields) if f.dataType.typeName() in ("double", "float")}
