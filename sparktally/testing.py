"""Helpers to compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in row) for row in df.collect())


def duckdb_rows(sql: str, tables_dir: str) -> Counter:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return Counter(tuple(_norm(x) for x in row) for row in rows)


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_left = list((left - right).elements())[:limit]
    only_right = list((right - left).elements())[:limit]
    return f"only in first: {only_left}; only in second: {only_right}"
