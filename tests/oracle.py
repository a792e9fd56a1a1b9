"""Compare Spark results with expected-result SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = (
    "sensor_readings",
    "sensor_registry",
    "device_readings",
    "stream_readings",
    "validation_log",
    "device_sensors",
    "device_sensor_readings",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.{places + 3}g}") if v != 0 else 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _exact(v):
    """Value with types unified but no rounding (for comparison)."""
    return _norm(v, 14)


def normalize(rows, places: int = 6):
    """Rows with unified types, sorted by a coarsely rounded key."""
    exact = [tuple(_exact(v) for v in r) for r in rows]
    return sorted(exact, key=lambda r: _key(tuple(_norm(v, places) for v in r)))


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    rel = con.sql(sql)
    cols = [c for c in rel.columns]
    return cols, rel.fetchall()


def assert_matches(df, data_dir: str, sql: str, ordered: bool = False, rel: float = 1e-9):
    """Assert the DataFrame equals the SQL result on the SQL's columns (as a multiset,
    or in order when ``ordered``)."""
    cols, expected = sql_rows(data_dir, sql)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if ordered:
        g, e = [tuple(_exact(v) for v in r) for r in got], [tuple(_exact(v) for v in r) for r in expected]
    else:
        g, e = normalize(got), normalize(expected)
    for i, (a, b) in enumerate(zip(g, e)):
        assert len(a) == len(b)
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, rel=rel), f"row {i} column {c}: spark={x!r} sql={y!r}\n{a}\n{b}"
