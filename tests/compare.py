"""Comparing Spark results with DuckDB reference SQL, row multisets with float tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("bulletin_files", "json_posting_files", "csv_posting_files", "media_files")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return ("f", None if math.isnan(f) else float(f"{f:.9g}"))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(norm(x) for x in v))
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v).hex())
    if isinstance(v, int) and not isinstance(v, bool):
        return ("f", float(f"{float(v):.9g}"))
    return ("s", v)


def rows_of_spark(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> list:
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(a: list, b: list, limit: int = 3) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only={only_a}\nsql-only={only_b}"


def odd_dir(data_dir: str) -> str | None:
    """The folder of odd tables (nulls, repeats): inside the data folder, or beside it."""
    import os

    for candidate in (os.path.join(data_dir, "odd"), os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return None
