"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from careloom.sources.tables import TABLES, table_path


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def assert_matches_sql(df, tables_dir: str, sql: str, max_show: int = 5):
    """The DataFrame equals the SQL result as a multiset of rows (column order by name)."""
    cols, expected = duck_rows(tables_dir, sql)
    got_rows = df.select(*cols).collect()
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if got != exp:
        gs, es = set(got), set(exp)
        only_got = [r for r in got if r not in es][:max_show]
        only_exp = [r for r in exp if r not in gs][:max_show]
        raise AssertionError(
            f"rows differ: spark={len(got)} sql={len(exp)}\ncolumns={cols}\n"
            f"only in spark: {only_got}\nonly in sql: {only_exp}"
        )
