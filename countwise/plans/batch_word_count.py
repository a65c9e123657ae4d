"""Per-batch word counts: sentence lines cut into batches of three in feed
order, words counted within each batch, each batch's counts persisted under
its batch id, and an audit row per committed batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.sql import DUCKDB_BATCHES_OF_THREE, duck_tokens
from countwise.operators.counts import batch_word_counts
from countwise.session import job_dir
from countwise.sinks.batches import read_audit, read_batches, write_audit, write_batch_table
from countwise.sources.feeds import fixed_batches
from countwise.sources.tables import read_table

BATCH_SIZE = 3


def batch_counts_of(lines: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """(batch_id, word, count) over batches of ``size`` lines in ordinal order."""
    batched = fixed_batches(lines.select("ordinal", "sentence"), "ordinal", size)
    return batch_word_counts(batched)


def batch_word_count(lines: DataFrame, out_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Persist per-batch counts to ``<out_dir>/counts`` and the audit to
    ``<out_dir>/audit``; return the counts as stored."""
    spark = lines.sparkSession
    write_batch_table(batch_counts_of(lines, size), f"{out_dir}/counts")
    stored = read_batches(spark, f"{out_dir}/counts")
    write_audit(stored, f"{out_dir}/audit")
    return stored


def batch_count_lines(lines: DataFrame, out_dir: str, size: int = BATCH_SIZE) -> DataFrame:
    """Each batch's counts as ``word = count`` lines stored under the batch id."""
    counts = batch_counts_of(lines, size)
    formatted = counts.select(
        "batch_id", "word",
        F.concat(F.col("word"), F.lit(" = "), F.col("count").cast("string")).alias("line"))
    write_batch_table(formatted, f"{out_dir}/lines")
    return read_batches(lines.sparkSession, f"{out_dir}/lines")


def run_batch_word_count(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    out = out_dir or job_dir(spark, "batch_word_count")
    return batch_word_count(read_table(spark, tables_dir, "sentence_lines"), out)


def run_commit_audit(spark: SparkSession, tables_dir: str,
                     out_dir: str | None = None) -> DataFrame:
    """Audit of committed batches: (batch_id, n_rows, is_update), also written
    to ``<out_dir>/audit``."""
    out = out_dir or job_dir(spark, "commit_audit")
    batch_word_count(read_table(spark, tables_dir, "sentence_lines"), out)
    return read_audit(spark, f"{out}/audit")


def run_batch_count_lines(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    out = out_dir or job_dir(spark, "batch_count_lines")
    return batch_count_lines(read_table(spark, tables_dir, "sentence_lines"), out)


PER_BATCH_WORD_COUNTS_SQL = f"""
SELECT batch_id, word, count(*)::BIGINT AS count
FROM (SELECT batch_id, unnest({duck_tokens('sentence')}) AS word FROM ({DUCKDB_BATCHES_OF_THREE}))
GROUP BY batch_id, word
"""

BATCH_AUDIT_SQL = f"""
SELECT batch_id, count(*)::BIGINT AS n_rows, true AS is_update
FROM ({PER_BATCH_WORD_COUNTS_SQL}) GROUP BY batch_id
"""

BATCH_COUNT_LINES_SQL = f"""
SELECT batch_id, word, word || ' = ' || count::VARCHAR AS line FROM ({PER_BATCH_WORD_COUNTS_SQL})
"""
