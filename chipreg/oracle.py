"""Comparing a job's DataFrame with a DuckDB statement of the same result.

Used by the test-suite: the tables of a folder are registered in DuckDB as
views under their own names, the SQL runs there, and both results are
compared as multisets of rows after normalising value types (so ``int`` vs
``bigint`` or ``Decimal`` vs ``float`` differences do not matter).
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame


def duckdb_connection(base_dir: str, tables: list[str] | None = None):
    import duckdb

    from chipreg.sources.schemas import TABLES

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables or list(TABLES):
        path = f"{base_dir.rstrip('/')}/{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return int(value)
    if isinstance(value, (int,)):
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def compare(df: DataFrame, con, sql: str) -> str | None:
    """None when equal as multisets with equal column names, else a reason."""
    names, expected = rows_of_sql(con, sql)
    if [n.lower() for n in names] != [n.lower() for n in df.columns]:
        return f"columns differ: spark {df.columns} vs sql {names}"
    got = rows_of_spark(df)
    if Counter(got) == Counter(expected):
        return None
    missing = list((Counter(expected) - Counter(got)).elements())[:5]
    extra = list((Counter(got) - Counter(expected)).elements())[:5]
    return f"rows differ: spark {len(got)} vs sql {len(expected)}; missing {missing}; extra {extra}"
