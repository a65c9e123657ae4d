"""Output layouts: rows spread evenly over n files, or placed by key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.session import job_dir
from countwise.sources.tables import read_table


def repartition_even(df: DataFrame, n: int) -> DataFrame:
    """Round-robin over ``n`` partitions: sizes differ by at most one row
    whatever the key skew. Spark sorts rows before assigning them, so a
    recomputed task sends every row to the same partition again."""
    return df.repartition(n)


def write_by_key(df: DataFrame, path: str, n: int, key: str) -> DataFrame:
    """Write ``n`` folders by the hash of ``key`` and return the rows as stored.

    All rows of a key (null included) share one folder. Adaptive execution lets several tasks
    write a large folder, so a hot key does not wait for a single task.
    """
    placed = df.withColumn("key_group", F.pmod(F.xxhash64(key), F.lit(n)))
    placed.hint("rebalance", "key_group").write.mode("overwrite").partitionBy("key_group").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_layout(df: DataFrame, path: str) -> DataFrame:
    """Write one file per partition and return the rows as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_repartition_even(spark: SparkSession, tables_dir: str, n: int = 64,
                         out_dir: str | None = None) -> DataFrame:
    """Topic messages written as ``n`` near-equal files under ``<out_dir>/even``."""
    out = out_dir or job_dir(spark, "repartition_even")
    return write_layout(repartition_even(read_table(spark, tables_dir, "topic_messages"), n),
                        f"{out}/even")


def run_repartition_by_key(spark: SparkSession, tables_dir: str, n: int = 64,
                           out_dir: str | None = None) -> DataFrame:
    """Topic messages written as ``n`` folders, each producer key in one folder."""
    out = out_dir or job_dir(spark, "repartition_by_key")
    return write_by_key(read_table(spark, tables_dir, "topic_messages"), f"{out}/by_key", n, "key")
