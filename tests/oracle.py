"""Compare a Spark result with the same question asked of DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            path = os.path.join(root, f)
            glob = f"{path}/**/*.parquet" if os.path.isdir(path) else path
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM read_parquet('{glob}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def bag(rows) -> list:
    """Rows as a sorted list of normalised tuples (a multiset comparison)."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=_key)


def assert_same(spark_rows, duck_rows):
    a, b = bag(spark_rows), bag(duck_rows)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} Spark rows vs {len(b)} DuckDB rows; only Spark: {sorted(sa - sb, key=_key)[:5]}; "
            f"only DuckDB: {sorted(sb - sa, key=_key)[:5]}"
        )
