"""Reading corpus tables and cutting lineage in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.session import work_dir


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table, e.g. ``documents``, from the folder holding ``<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later reads neither repeat the work nor depend on the executors that did it.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()
