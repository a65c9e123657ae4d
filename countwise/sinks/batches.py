"""Per-batch persistence: rows stored under their batch id, replaceable per batch.

Rows are laid out in folders of ``group_size`` consecutive batch ids, so a job
with millions of small batches writes a bounded number of folders, and the
batch id stays a column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_SIZE = 1024


def _grouped(df: DataFrame, batch_col: str, group_size: int) -> DataFrame:
    return df.withColumn("batch_group", F.expr(f"{batch_col} div {int(group_size)}"))


def _by_range(df: DataFrame, batch_col: str, tiebreak: list[str]) -> DataFrame:
    """Runs of consecutive batches for each task. ``tiebreak`` splits a batch that holds
    a large share of the rows over several tasks."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(parts, batch_col, *tiebreak)


def _store(laid_out: DataFrame, path: str, batch_col: str, group_size: int, replaced: str) -> None:
    (_grouped(laid_out, batch_col, group_size).sortWithinPartitions(batch_col)
     .write.mode("overwrite").option("partitionOverwriteMode", replaced).partitionBy("batch_group").parquet(path))


def _write(df: DataFrame, path: str, batch_col: str, group_size: int, replaced: str) -> None:
    laid_out = _by_range(df, batch_col, [c for c in df.columns if c != batch_col])
    _store(laid_out, path, batch_col, group_size, replaced)


def write_batch_table(df: DataFrame, path: str, batch_col: str = "batch_id",
                      group_size: int = GROUP_SIZE) -> None:
    """Store all batches of a job; batches stored at ``path`` before are gone.

    Range partitioning on the batch id gives each task a run of consecutive
    batches, so each task writes few folders, and rows are sorted by batch id
    within each file. To rewrite some batches of a stored table, use
    :func:`replace_batches`.
    """
    _write(df, path, batch_col, group_size, "static")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("batch_group")


def replace_batches(spark: SparkSession, new_rows: DataFrame, path: str, staging_root: str,
                    batch_col: str = "batch_id", group_size: int = GROUP_SIZE) -> None:
    """Replace the stored rows of every batch in ``new_rows``; other batches stay.

    The touched groups are rebuilt from their kept batches plus the new rows,
    staged in a new folder under ``staging_root``, then swapped in by dynamic
    partition overwrite (a job may not overwrite the files it reads).
    """
    stored = spark.read.parquet(path)
    ids = new_rows.select(batch_col).distinct()
    groups = _grouped(ids, batch_col, group_size).select("batch_group").distinct()
    kept = (stored.join(groups, "batch_group", "left_semi")
            .join(ids, batch_col, "left_anti").drop("batch_group"))
    rebuilt = kept.unionByName(new_rows.select(*kept.columns))
    staging = f"{staging_root.rstrip('/')}/replace-{uuid.uuid4().hex[:12]}"
    _grouped(rebuilt, batch_col, group_size).write.partitionBy("batch_group").parquet(staging)
    _write(spark.read.parquet(staging).drop("batch_group"), path, batch_col, group_size, "dynamic")


def add_batch_parts(parts: DataFrame, path: str, after: int | None, key: str = "word", value: str = "count",
                    batch_col: str = "batch_id", group_size: int = GROUP_SIZE) -> None:
    """Sum ``value`` per batch and key of ``parts`` and store it at ``path``, where all batches up to ``after`` are stored.

    Parts of later batches are new, and batch ``after`` may have got more of them. Only the
    folders from its own on are written again. Rows are summed where they are laid out to be
    written, so they are shuffled once.
    """
    if after is not None:
        parts = parts.where(F.col(batch_col) >= after // group_size * group_size)
    summed = _by_range(parts.select(batch_col, key, value), batch_col, [key]).groupBy(batch_col, key).agg(
        F.sum(value).cast("bigint").alias(value))
    _store(summed, path, batch_col, group_size, "static" if after is None else "dynamic")


AUDIT_COLUMNS = ["batch_id", "n_rows", "is_update"]


def commit_audit(batch_counts: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """One row per batch with at least one key: (batch_id, n_rows, is_update),
    n_rows being the number of distinct keys the batch committed."""
    return (batch_counts.groupBy(batch_col).agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("is_update", F.lit(True)))


def write_audit(batch_counts: DataFrame, path: str) -> None:
    """Write the commit audit, with the time of the commit, to ``path``."""
    (commit_audit(batch_counts).withColumn("committed_at", F.localtimestamp())
     .write.mode("overwrite").parquet(path))


def read_audit(spark: SparkSession, path: str) -> DataFrame:
    """The audit as (batch_id, n_rows, is_update)."""
    return spark.read.parquet(path).select(*AUDIT_COLUMNS)
