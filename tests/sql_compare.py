"""Compare a DataFrame with a DuckDB query over the same source tables, as multisets of rows."""

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = ["bookings", "booking_changes", "metric_messages", "metric_archive", "metric_log", "schema_registry", "event_feed"]


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, decimal.Decimal) and v == int(v):
        return int(v)
    if isinstance(v, float):
        return int(v) if v == int(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def assert_same(df, sql: str, folder: str) -> None:
    res = duck(folder).execute(sql)
    cols = [d[0] for d in res.description]
    want = Counter(tuple(norm(x) for x in r) for r in res.fetchall())
    got = Counter(tuple(norm(x) for x in r) for r in df.collect())
    assert list(df.columns) == cols
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
