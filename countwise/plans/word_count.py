"""Word count report: every word of all sentence lines as a ``word=count`` report.

Plan: scan (only ``sentence`` is read) -> tokenize -> partial count -> shuffle
by word -> final count -> text write. One shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.operators.counts import word_counts
from countwise.session import job_dir
from countwise.sinks.text import read_report, write_report
from countwise.sources.tables import read_table


def word_count_report(lines: DataFrame, report_path: str) -> DataFrame:
    """Count words, replace the report at ``report_path``, and return the
    report as read back, so the rows returned are the rows written."""
    write_report(word_counts(lines), report_path)
    return read_report(lines.sparkSession, report_path)


def run_word_count_report(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Read ``sentence_lines`` from ``tables_dir`` and write ``<out_dir>/report``."""
    out = out_dir or job_dir(spark, "word_count_report")
    return word_count_report(read_table(spark, tables_dir, "sentence_lines"), f"{out}/report")
