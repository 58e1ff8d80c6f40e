"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ["uploads", "topic_records", "sketch_events", "number_lines", "pair_samples", "count_lines", "df_runs"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value
    return value


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, folder: str, sql: str, label: str = "") -> int:
    expected_cols, expected = duckdb_rows(folder, sql)
    actual = [tuple(r) for r in spark_df.collect()]
    assert spark_df.columns == expected_cols, f"{label}: columns {spark_df.columns} != {expected_cols}"
    a, e = normalized(actual), normalized(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(f"{label}: {len(actual)} rows vs {len(expected)} expected; "
                             f"missing {missing}; unexpected {extra}")
    return len(actual)
