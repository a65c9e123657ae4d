"""Comparison helpers: Spark results against DuckDB statements of the same results, as multisets."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

PROJECT_TABLES = ["sentence_lines", "topic_messages", "topic_offsets", "count_updates",
                  "batch_deliveries", "lookup_requests", "user_records", "code_records"]


def _norm(v):
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def duck_rows(sql: str, tables_dir: str, names: list[str] | None = None):
    con = duckdb.connect()
    for name in names or PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def assert_matches_sql(df, sql: str, tables_dir: str, names: list[str] | None = None):
    got = norm_rows(df.collect())
    want = norm_rows(duck_rows(sql, tables_dir, names))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")
