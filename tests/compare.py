"""Helpers that compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("position_reports", "feed_lines", "text_lines", "documents")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, tables_dir: str, sql: str, max_show: int = 5) -> int:
    """Assert that the Spark DataFrame and the SQL give the same multiset of rows."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(r) for r in spark_df.collect()]
    a, b = normalise(got), normalise(expected)
    if a != b:
        extra = list((a - b).items())[:max_show]
        missing = list((b - a).items())[:max_show]
        raise AssertionError(f"{len(got)} rows vs {len(expected)} expected; "
                             f"unexpected {extra}; missing {missing}")
    return len(got)
