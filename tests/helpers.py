"""Shared helpers: multiset comparison of Spark rows with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

TABLES = ["station_reports", "landed_files", "station_history", "state_regions", "tz_abbreviations", "obs_warehouse"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck_rows(data_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same_bag(df, data_dir: str, sql: str, drop: tuple[str, ...] = ()):
    cols, want = duck_rows(data_dir, sql)
    keep = [i for i, c in enumerate(cols) if c not in drop]
    got_df = df.drop(*drop) if drop else df
    assert [c.lower() for c in got_df.columns] == [cols[i].lower() for i in keep]
    got_rows = got_df.collect()
    exp_rows = [tuple(r[i] for i in keep) for r in want]
    got, exp = bag(got_rows), bag(exp_rows)
    assert got == exp or close_bags(got_rows, exp_rows), (list((got - exp).items())[:3], list((exp - got).items())[:3])


def _key(row):
    return tuple((0, "") if v is None else (1, v) if not isinstance(v, float) else (2, 0.0) for v in row)


def close_bags(a_rows, b_rows, tol: float = 1e-6) -> bool:
    """Multisets equal up to a relative tolerance on floats (rows paired after sorting)."""
    a = sorted((tuple(norm(x) for x in r) for r in a_rows), key=lambda r: (_key(r), [x for x in r if isinstance(x, float)]))
    b = sorted((tuple(norm(x) for x in r) for r in b_rows), key=lambda r: (_key(r), [x for x in r if isinstance(x, float)]))
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > tol * max(1.0, abs(u), abs(v)):
                    return False
            elif u != v:
                return False
    return True
