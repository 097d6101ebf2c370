"""Compare a Spark result with DuckDB running expected SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("trip_records", "trip_records_legacy", "taxi_zones", "landed_objects", "arrival_notices")


class Result:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duck(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Result(cols, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append((False, "n", f"{x:.4f}"))
        elif isinstance(x, int) and not isinstance(x, bool):
            out.append((False, "n", f"{float(x):.4f}"))
        else:
            out.append((x is None, type(x).__name__, str(x)))
    return tuple(out)


def _close(a, b, rel):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, int) and isinstance(b, int):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df) -> Result:
    return Result(df.columns, [tuple(_norm(x) for x in r) for r in df.collect()])


def assert_same_rows(spark_df, expected: Result, rel: float = 1e-9, check_names: bool = True):
    """Multiset equality of rows, doubles compared with a relative tolerance."""
    got = spark_rows(spark_df)
    if check_names:
        assert got.columns == expected.columns, (got.columns, expected.columns)
    g_rows = sorted(got.rows, key=_key)
    e_rows = sorted((tuple(_norm(x) for x in r) for r in expected.rows), key=_key)
    assert len(g_rows) == len(e_rows), (len(g_rows), len(e_rows))
    for g, e in zip(g_rows, e_rows):
        for a, b, c in zip(g, e, got.columns):
            assert _close(a, b, rel), (c, g, e)
