"""Reports over the sentence feed: an audit of a written word count report, and rising words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.functions.sql import duck_tokens
from countwise.operators.counts import keyed_count, split_words
from countwise.session import job_dir
from countwise.sources.tables import read_table

#: A readable report record: the word, the last ``=``, and a count.
RECORD_PATTERN = r"(?s)\A(.*)=([0-9]{1,18})\z"


def report_drift(lines: DataFrame, records: DataFrame, unreadable_path: str) -> DataFrame:
    """(word, reported, recounted, drift) for every word whose reported count is off.

    A word's reported count is the sum over its records. Records that aren't ``word=count``
    are written to ``unreadable_path`` as they are. Reported and recounted rows are summed
    together, so both take a single shuffle.
    """
    readable = F.coalesce(F.regexp_like("record", F.lit(RECORD_PATTERN)), F.lit(False))
    records.where(~readable).write.parquet(unreadable_path)
    reported = records.where(readable).select(
        F.regexp_extract("record", RECORD_PATTERN, 1).alias("word"),
        F.regexp_extract("record", RECORD_PATTERN, 2).cast("bigint").alias("reported"),
        F.lit(0).cast("bigint").alias("recounted"))
    recounted = split_words(lines, keep=[]).select(
        "word", F.lit(0).cast("bigint").alias("reported"), F.lit(1).cast("bigint").alias("recounted"))
    return (reported.unionByName(recounted).groupBy("word")
            .agg(F.sum("reported").alias("reported"), F.sum("recounted").alias("recounted"))
            .withColumn("drift", F.col("reported") - F.col("recounted")).where("drift <> 0"))


def hourly_rising_words(lines: DataFrame, most: int = 10) -> DataFrame:
    """(hour, rank, word, count, previous, rise): per clock hour of ``emitted_at``, the words
    whose count rose most over the hour before.

    Lines are counted per hour and word before anything is compared, and Spark keeps the
    first ``most`` rows of an hour in every task before they meet.
    """
    hours = lines.select(F.window("emitted_at", "1 hour")["start"].alias("hour"), "sentence")
    counts = keyed_count(split_words(hours, keep=["hour"]), ["hour", "word"])
    before = Window.partitionBy("word").orderBy("hour")
    follows = F.lag("hour").over(before) + F.expr("INTERVAL '1' HOUR") == F.col("hour")
    rises = (counts.withColumn("previous", F.when(follows, F.lag("count").over(before)).otherwise(F.lit(0)))
             .withColumn("rise", F.col("count") - F.col("previous")).where("rise > 0"))
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("rise"), "word"))
    return rises.withColumn("rank", rank).where(F.col("rank") <= most).select(
        "hour", "rank", "word", "count", "previous", "rise")


def run_report_drift(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Audit the stored report records against the sentence lines; unreadable ones go to
    ``<out_dir>/unreadable``."""
    out = out_dir or job_dir(spark, "report_drift")
    records = spark.read.parquet(f"{tables_dir.rstrip('/')}/report_records.parquet")
    return report_drift(read_table(spark, tables_dir, "sentence_lines"), records, f"{out}/unreadable")


def run_hourly_rising_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten fastest rising words of every hour of the feed."""
    return hourly_rising_words(read_table(spark, tables_dir, "sentence_lines"))


# ------------------------------------------ DuckDB statements of the same results, for tests

REPORT_DRIFT_SQL = f"""
WITH r AS (SELECT regexp_extract(record, '(?s)^(.*)=[0-9]+$', 1) AS word,
                  regexp_extract(record, '=([0-9]+)$', 1)::BIGINT AS n
           FROM report_records WHERE regexp_matches(record, '(?s)=[0-9]{{1,18}}$')),
a AS (SELECT word, sum(n)::BIGINT AS n FROM r GROUP BY word),
t AS (SELECT unnest({duck_tokens('sentence')}) AS word FROM sentence_lines),
b AS (SELECT word, count(*)::BIGINT AS n FROM t GROUP BY word)
SELECT coalesce(a.word, b.word) AS word, coalesce(a.n, 0) AS reported, coalesce(b.n, 0) AS recounted,
       coalesce(a.n, 0) - coalesce(b.n, 0) AS drift
FROM a FULL JOIN b ON a.word = b.word WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)
"""

HOURLY_RISING_WORDS_SQL = f"""
WITH t AS (SELECT date_trunc('hour', emitted_at) AS hour, unnest({duck_tokens('sentence')}) AS word
           FROM sentence_lines),
c AS (SELECT hour, word, count(*)::BIGINT AS count FROM t GROUP BY hour, word),
d AS (SELECT c.hour, c.word, c.count, coalesce(p.count, 0) AS previous, c.count - coalesce(p.count, 0) AS rise
      FROM c LEFT JOIN c p ON p.word = c.word AND p.hour = c.hour - INTERVAL 1 HOUR)
SELECT hour, (row_number() OVER (PARTITION BY hour ORDER BY rise DESC, word))::INTEGER AS rank, word, count,
       previous, rise
FROM d WHERE rise > 0 QUALIFY rank <= 10
"""
