"""Run a query's Spark job and its DuckDB SQL over the same tables and compare the rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[:-8]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(spark_df, folder: str, sql: str):
    """Return (ok, message) comparing the Spark rows with the DuckDB rows."""
    s_cols = spark_df.columns
    s_rows = [tuple(r) for r in spark_df.collect()]
    d_cols, d_rows = duck_rows(folder, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return False, f"columns differ: {s_cols} vs {d_cols}"
    a, b = normalize(s_rows), normalize(d_rows)
    if a == b:
        return True, f"{len(s_rows)} rows"
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return False, f"spark {len(s_rows)} rows, duckdb {len(d_rows)} rows; spark-only {only_s}; duckdb-only {only_d}"
