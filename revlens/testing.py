"""Helpers to compare a Spark query with reference SQL run by DuckDB.

Rows are compared as multisets.  Doubles are rounded to six decimals,
timestamps are compared as naive UTC and dates as dates, so the comparison
does not depend on row order or on the last bits of a floating-point sum.
"""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

from pyspark.sql import DataFrame


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "__float__") and not isinstance(v, int):
        return round(float(v), 6) + 0.0
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duckdb_rows(sql: str, folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df: DataFrame, sql: str, folder: str) -> tuple[bool, str]:
    """(equal?, a short report of the first differences)."""
    spark_rows = [tuple(r) for r in df.collect()]
    cols, sql_rows = duckdb_rows(sql, folder)
    if list(df.columns) != cols:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = normalise(spark_rows), normalise(sql_rows)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, (f"{sum(a.values())} vs {sum(b.values())} rows; only in Spark: {only_a}; "
                   f"only in SQL: {only_b}")
