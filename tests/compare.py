"""Compare a Spark result with the same statement run in DuckDB.

Rows are compared as multisets. Floating-point values match within a
relative tolerance (sums of doubles depend on their order), NULL matches only
NULL and NaN only NaN.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("trips", "zones", "weather", "holidays", "trip_reports")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


class _NaN:
    def __eq__(self, other):
        return isinstance(other, _NaN)

    def __hash__(self):
        return 0

    def __repr__(self):
        return "NaN"


NAN = _NaN()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return NAN if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x)) for x in v.toArray())
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif v is NAN or isinstance(v, _NaN):
            out.append((2, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.9e}"))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, _NaN) or isinstance(b, _NaN):
        return isinstance(a, _NaN) and isinstance(b, _NaN)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, rel), f"row {i} col {j}: {u!r} != {v!r}\nspark: {x}\nsql:   {y}"


def assert_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    names, expected = duckdb_rows(data_dir, sql)
    assert list(df.columns) == names, f"{df.columns} != {names}"
    assert_same_rows(spark_rows(df), expected, rel)
