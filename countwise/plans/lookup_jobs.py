"""Word totals kept as a keyed table and the requests answered against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.sql import duck_tokens
from countwise.operators import lookup
from countwise.operators.counts import WORD_COUNTS_SQL, word_counts
from countwise.session import job_dir
from countwise.sinks.text import write_records
from countwise.sources.tables import read_table
from countwise.streaming.epochs import read_or_empty


def store_totals(lines: DataFrame, path: str) -> DataFrame:
    """Write the word totals to ``path`` and return the committed table."""
    word_counts(lines).write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.parquet(path)


def _inputs(spark: SparkSession, tables_dir: str):
    return (read_table(spark, tables_dir, "sentence_lines"),
            read_table(spark, tables_dir, "lookup_requests"))


def run_word_count_lookup(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Keep totals in ``<out_dir>/totals`` and answer every 'words' request as JSON."""
    out = out_dir or job_dir(spark, "word_count_lookup")
    lines, requests = _inputs(spark, tables_dir)
    totals = store_totals(lines, f"{out}/totals")
    return lookup.lookup_responses(requests, totals)


def run_word_count_dump(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Answer every 'scan' request from the committed totals; tap lines go to
    ``<out_dir>/tap`` as text."""
    out = out_dir or job_dir(spark, "word_count_dump")
    lines, requests = _inputs(spark, tables_dir)
    totals = store_totals(lines, f"{out}/totals")
    rows = lookup.dump_rows(requests, totals)
    rows.write.mode("overwrite").parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    write_records(stored.select("tap"), f"{out}/tap")
    return stored


def run_state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored total per token of every 'words' request, null when unknown."""
    lines, requests = _inputs(spark, tables_dir)
    return lookup.state_lookup(requests, word_counts(lines))


def run_lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens asked and tokens unknown per 'words' request."""
    lines, requests = _inputs(spark, tables_dir)
    return lookup.lookup_misses(requests, word_counts(lines))


def run_state_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored total for every 'scan' request."""
    lines, requests = _inputs(spark, tables_dir)
    return lookup.state_scan(requests, word_counts(lines))


def run_lookup_at_request_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals over lines emitted up to each request's time."""
    lines, requests = _inputs(spark, tables_dir)
    return lookup.lookup_at_time(requests, lines)


def store_totals_version(lines: DataFrame, path: str) -> int:
    """Add the word totals to the table at ``path`` (version, word, count) as its next version."""
    spark = lines.sparkSession
    newest = read_or_empty(spark, path, "version BIGINT").agg(F.max("version")).first()[0]
    version = int(newest or 0) + 1
    word_counts(lines).withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(path)
    return version


def run_scan_answers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer every 'scan' request with the version of the totals stored in ``<out_dir>/totals``."""
    out = out_dir or job_dir(spark, "scan_answers")
    lines, requests = _inputs(spark, tables_dir)
    version = store_totals_version(lines, f"{out}/totals")
    stored = spark.read.parquet(f"{out}/totals").where(F.col("version") == version)
    return lookup.scan_answers(requests, stored, version)


def run_late_answer_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested words whose count at request time missed lines that came late."""
    lines, requests = _inputs(spark, tables_dir)
    return lookup.late_answer_corrections(requests, lines)


# ------------------------------------------ DuckDB statements of the same results, for tests

_REQUEST_TOKENS = f"""
SELECT request_id, args, asked_at, unnest(range(len(t)))::INTEGER AS index, unnest(t) AS word
FROM (SELECT request_id, args, asked_at, {duck_tokens('args')} AS t
      FROM lookup_requests WHERE function = 'words')
"""

TOKEN_TOTALS_LOOKUP_SQL = f"""
SELECT k.request_id, k.index, k.word, t.count
FROM ({_REQUEST_TOKENS}) k LEFT JOIN ({WORD_COUNTS_SQL}) t ON k.word = t.word
"""

LOOKUP_MISSES_SQL = f"""
WITH k AS (SELECT k.request_id, t.count
           FROM ({_REQUEST_TOKENS}) k LEFT JOIN ({WORD_COUNTS_SQL}) t ON k.word = t.word)
SELECT r.request_id, count(k.request_id)::BIGINT AS tokens,
       count(*) FILTER (WHERE k.request_id IS NOT NULL AND k.count IS NULL)::BIGINT AS unknown
FROM lookup_requests r LEFT JOIN k ON r.request_id = k.request_id
WHERE r.function = 'words'
GROUP BY r.request_id
"""

LOOKUP_JSON_RESPONSES_SQL = f"""
WITH hits AS (
  SELECT k.request_id, k.index, '[' || to_json(k.args) || ',' || to_json(k.word) || ','
         || t.count::VARCHAR || ']' AS item
  FROM ({_REQUEST_TOKENS}) k JOIN ({WORD_COUNTS_SQL}) t ON k.word = t.word),
agg AS (SELECT request_id, '[' || string_agg(item, ',' ORDER BY index) || ']' AS response
        FROM hits GROUP BY request_id)
SELECT r.request_id, r.args, coalesce(a.response, '[]') AS response
FROM lookup_requests r LEFT JOIN agg a USING (request_id)
WHERE r.function = 'words'
"""

SCAN_ALL_TOTALS_SQL = f"""
SELECT r.request_id, t.word, t.count
FROM lookup_requests r CROSS JOIN ({WORD_COUNTS_SQL}) t WHERE r.function = 'scan'
"""

SCAN_DUMP_SQL = f"""
SELECT r.request_id, r.args, t.word, t.count, t.word AS wrd, t.count AS sum,
       '{{word =' || t.word || ', count=' || t.count::VARCHAR || '}}' AS tap
FROM lookup_requests r CROSS JOIN ({WORD_COUNTS_SQL}) t WHERE r.function = 'scan'
"""

TOTALS_AT_REQUEST_TIME_SQL = f"""
WITH d AS (SELECT emitted_at, unnest({duck_tokens('sentence')}) AS word FROM sentence_lines)
SELECT k.request_id, k.index, k.word, nullif(count(d.word), 0)::BIGINT AS count
FROM ({_REQUEST_TOKENS}) k LEFT JOIN d ON d.word = k.word AND d.emitted_at <= k.asked_at
GROUP BY k.request_id, k.index, k.word
"""

SCAN_ANSWERS_SQL = f"""
SELECT r.request_id, r.args, 1::BIGINT AS version, t.words, t.tokens
FROM lookup_requests r,
     (SELECT count(*)::BIGINT AS words, coalesce(sum(count), 0)::BIGINT AS tokens FROM ({WORD_COUNTS_SQL})) t
WHERE r.function = 'scan'
"""

LATE_ANSWER_CORRECTIONS_SQL = f"""
WITH l AS (SELECT emitted_at, max(emitted_at) OVER (ORDER BY ordinal) AS received_at,
                  {duck_tokens('sentence')} AS words FROM sentence_lines),
d AS (SELECT emitted_at, received_at, unnest(words) AS word FROM l)
SELECT k.request_id, k.index, k.word, count(*) FILTER (d.received_at <= k.asked_at)::BIGINT AS answered,
       count(*)::BIGINT AS corrected
FROM ({_REQUEST_TOKENS}) k JOIN d ON d.word = k.word AND d.emitted_at <= k.asked_at
GROUP BY k.request_id, k.index, k.word HAVING answered != corrected
"""
