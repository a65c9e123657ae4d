"""Projections, filters, appended columns, the batch-scoped join and record taps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.text import tap_line
from countwise.session import job_dir
from countwise.sinks.text import write_records
from countwise.sources.tables import read_table

USER_COLUMNS = ["record_id", "batch_id", "user_id", "name", "sex_id", "tel"]
JOINED_COLUMNS = ["batch_id", "record_id", "sex_id", "user_id", "name", "tel", "sex"]


def project(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the named columns; duplicate rows stay."""
    return df.select(*cols)


def prefix_filter(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Rows whose ``col`` starts with ``prefix``, compared exactly (no
    trimming); null fails. The test reaches the Parquet scan as a pushed filter."""
    return df.where(F.col(col).startswith(prefix))


def not_null_filter(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with no null in ``cols``; empty strings and NaN stay."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols]))


def append_columns(df: DataFrame, columns: dict[str, Column | str | int]) -> DataFrame:
    """Append constants (plain values) or expressions (Columns) after the input columns."""
    return df.withColumns({k: v if isinstance(v, Column) else F.lit(v) for k, v in columns.items()})


def batch_join(left: DataFrame, right: DataFrame, keys: list[str],
               batch_col: str = "batch_id") -> DataFrame:
    """Inner equi-join that matches rows only within the same batch.

    The batch id is part of the join key, so rows of different batches never
    meet; duplicate keys multiply and null keys never match.
    """
    return left.join(right, [batch_col, *keys], "inner")


def user_code_join(users: DataFrame, codes: DataFrame) -> DataFrame:
    """Users joined to the code rows of their batch on ``sex_id``."""
    return batch_join(users, codes.select("batch_id", "sex_id", "sex"), ["sex_id"]).select(*JOINED_COLUMNS)


def export_columns(joined: DataFrame) -> DataFrame:
    """Append ``money`` (the string '1000') and the exported text line."""
    line = tap_line(["sexId", "userId", "name", "tel", "sex"],
                    ["sex_id", "user_id", "name", "tel", "sex"])
    return append_columns(joined, {"money": "1000", "line": line})


def filter_join_export(users: DataFrame, codes: DataFrame, prefix: str = "186") -> DataFrame:
    """Users whose tel starts with ``prefix``, joined to their batch's codes,
    with the export columns appended."""
    return export_columns(user_code_join(prefix_filter(users, "tel", prefix), codes))


def record_tap(df: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """(key, line): each row printed as ``{a =1, b=2, ...}``."""
    return df.select(key, tap_line(fields).alias("line"))


# ---------------------------------------------------------------- jobs

def run_tel_prefix_filter(spark: SparkSession, tables_dir: str, prefix: str = "186") -> DataFrame:
    """User records whose phone number starts with ``prefix``."""
    return prefix_filter(read_table(spark, tables_dir, "user_records"), "tel", prefix)


def run_complete_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User records with name, sex_id and tel all present."""
    return not_null_filter(read_table(spark, tables_dir, "user_records"), ["name", "sex_id", "tel"])


def run_batch_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows joined to the code rows of the same batch on sex_id."""
    return user_code_join(read_table(spark, tables_dir, "user_records"),
                          read_table(spark, tables_dir, "code_records"))


def run_filter_join_export(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Filter, join and export; the lines go to ``<out_dir>/lines`` as text."""
    out = out_dir or job_dir(spark, "filter_join_export")
    rows = filter_join_export(read_table(spark, tables_dir, "user_records"),
                              read_table(spark, tables_dir, "code_records"))
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    write_records(stored.select("line"), f"{out}/lines")
    return stored


def run_user_record_tap(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Every user record as a tap line, also written to ``<out_dir>/tap``."""
    out = out_dir or job_dir(spark, "user_record_tap")
    tapped = record_tap(read_table(spark, tables_dir, "user_records"), "record_id", USER_COLUMNS)
    write_records(tapped.select("line"), f"{out}/tap")
    return tapped


# ------------------------------------------ DuckDB statements of the same results, for tests

TEL_PREFIX_186_SQL = """
SELECT record_id, batch_id, user_id, name, sex_id, tel FROM user_records
WHERE starts_with(tel, '186')
"""

COMPLETE_USER_RECORDS_SQL = """
SELECT record_id, batch_id, user_id, name, sex_id, tel FROM user_records
WHERE name IS NOT NULL AND sex_id IS NOT NULL AND tel IS NOT NULL
"""

SAME_BATCH_USER_CODE_JOIN_SQL = """
SELECT u.batch_id, u.record_id, u.sex_id, u.user_id, u.name, u.tel, c.sex
FROM user_records u JOIN code_records c ON u.batch_id = c.batch_id AND u.sex_id = c.sex_id
"""

FILTERED_JOIN_EXPORT_SQL = """
SELECT batch_id, record_id, sex_id, user_id, name, tel, sex, '1000' AS money,
       '{sexId =' || coalesce(sex_id, 'null') || ', userId=' || coalesce(user_id, 'null')
       || ', name=' || coalesce(name, 'null') || ', tel=' || coalesce(tel, 'null')
       || ', sex=' || coalesce(sex, 'null') || '}' AS line
FROM (SELECT u.batch_id, u.record_id, u.sex_id, u.user_id, u.name, u.tel, c.sex
      FROM user_records u JOIN code_records c ON u.batch_id = c.batch_id AND u.sex_id = c.sex_id
      WHERE starts_with(u.tel, '186'))
"""

USER_TAP_LINES_SQL = """
SELECT record_id,
       '{record_id =' || record_id::VARCHAR || ', batch_id=' || batch_id::VARCHAR
       || ', user_id=' || coalesce(user_id, 'null') || ', name=' || coalesce(name, 'null')
       || ', sex_id=' || coalesce(sex_id, 'null') || ', tel=' || coalesce(tel, 'null') || '}' AS line
FROM user_records
"""
