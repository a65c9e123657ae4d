"""Text outputs whose records read back unchanged.

Records end with U+001E rather than a newline, because words and payloads may
contain line breaks. The few characters that would not survive are escaped on
write and restored on read; all other records are stored as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.text import RECORD_SEP, kv_line
from countwise.session import job_dir

# Escapes start with U+001F. A byte-order mark is escaped only at the start of a
# record, where a text reader would skip it.
ESCAPE = "\x1f"
BOM = "\ufeff"
ESCAPED = ((ESCAPE, ESCAPE + "F"), (RECORD_SEP, ESCAPE + "E"))
ESCAPED_BOM = ESCAPE + "B"


def escaped(value: Column) -> Column:
    for plain, code in ESCAPED:
        value = F.replace(value, F.lit(plain), F.lit(code))
    return F.when(value.startswith(BOM), F.concat(F.lit(ESCAPED_BOM), F.substring(value, 2, 2**31 - 1))
                  ).otherwise(value)


def restored(value: Column) -> Column:
    value = F.replace(value, F.lit(ESCAPED_BOM), F.lit(BOM))
    for plain, code in reversed(ESCAPED):
        value = F.replace(value, F.lit(code), F.lit(plain))
    return value


def write_records(lines: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a one-column frame of strings as text records."""
    value = escaped(F.col(lines.columns[0])).alias("value")
    lines.select(value).write.mode(mode).option("lineSep", RECORD_SEP).text(path)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read text records written by :func:`write_records` as one ``value`` column."""
    return spark.read.option("lineSep", RECORD_SEP).text(path).withColumn("value", restored(F.col("value")))


def write_report(counts: DataFrame, path: str | None, key: str = "word",
                 value: str = "count") -> None:
    """Replace the report at ``path`` with one ``key=value`` record per row
    (in no particular order); a null key prints as ``null``. Without a path
    nothing is written.

    The new report is computed and written in full beside the old one before it
    replaces it, so a job that fails keeps the old report."""
    if path is None:
        return
    spark = counts.sparkSession
    staging = job_dir(spark, "report")
    counts.select(kv_line(key, value).alias("line")).write.parquet(staging)
    write_records(spark.read.parquet(staging), path)


def parse_report(records: DataFrame, key: str = "word", value: str = "count") -> DataFrame:
    """Report records back to (key, value). Keys may contain ``=``, so the
    value follows the last one."""
    line = F.col("value")
    return records.select(
        F.regexp_extract(line, r"(?s)^(.*)=[^=]*$", 1).alias(key),
        F.regexp_extract(line, r"=([^=]*)$", 1).cast("bigint").alias(value))


def read_report(spark: SparkSession, path: str, key: str = "word",
                value: str = "count") -> DataFrame:
    return parse_report(read_records(spark, path), key, value)
