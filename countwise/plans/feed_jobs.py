"""Feeds over the sentence lines: repeated input, resent batches, fixed batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.functions.sql import DUCKDB_BATCHES_OF_THREE
from countwise.sources.feeds import fixed_batches, repeat_batches, repeat_feed
from countwise.sources.tables import read_table


def run_repeat_feed(spark: SparkSession, tables_dir: str, copies: int = 3) -> DataFrame:
    """Every sentence line ``copies`` times: (line_id, copy, sentence)."""
    lines = read_table(spark, tables_dir, "sentence_lines").select("line_id", "sentence")
    return repeat_feed(lines, copies).select("line_id", "copy", "sentence")


def run_repeat_batches(spark: SparkSession, tables_dir: str, batches: int = 9) -> DataFrame:
    """The whole table as each of ``batches`` numbered batches."""
    lines = read_table(spark, tables_dir, "sentence_lines").select("line_id", "sentence")
    return repeat_batches(lines, batches).select("batch_id", "line_id", "sentence")


def run_fixed_batches(spark: SparkSession, tables_dir: str, size: int = 3) -> DataFrame:
    """Sentence lines numbered into consecutive batches of ``size`` by ordinal."""
    lines = read_table(spark, tables_dir, "sentence_lines").select("line_id", "ordinal", "sentence")
    return fixed_batches(lines, "ordinal", size).select("line_id", "ordinal", "batch_id", "sentence")


REPEATED_FEED_SQL = """
SELECT line_id, c.copy::INTEGER AS copy, sentence
FROM sentence_lines CROSS JOIN (SELECT range AS copy FROM range(1, 4)) c
"""

REPEATED_BATCHES_SQL = """
SELECT b.batch_id::BIGINT AS batch_id, line_id, sentence
FROM sentence_lines CROSS JOIN (SELECT range AS batch_id FROM range(1, 10)) b
"""

BATCHES_OF_THREE_SQL = f"""
SELECT line_id, ordinal, batch_id, sentence FROM ({DUCKDB_BATCHES_OF_THREE})
"""

BATCH_NUMBERS_SQL = f"""
SELECT line_id, ordinal, batch_id FROM ({DUCKDB_BATCHES_OF_THREE})
"""
