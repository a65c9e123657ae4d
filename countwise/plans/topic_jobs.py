"""Topic jobs over the bus read schema: decode, key skew, positions, lag,
archive to text, and word counts of the main topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.operators import topic
from countwise.session import job_dir
from countwise.sinks.text import write_records
from countwise.sources.tables import read_table

MAIN_TOPIC = "wordfeed"
ARCHIVER = "archiver"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def run_topic_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with key and payload decoded to text."""
    return topic.decode_messages(_messages(spark, tables_dir))


def run_topic_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and topic share per (topic, producer key)."""
    return topic.topic_key_counts(_messages(spark, tables_dir))


def run_approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct producer keys per topic partition."""
    return topic.approx_distinct_keys(_messages(spark, tables_dir))


def run_topic_resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved consumer positions reduced to the one each consumer resumes from."""
    return topic.resume_positions(read_table(spark, tables_dir, "topic_offsets"))


def run_topic_offset_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, end and pending messages for every consumer and topic partition."""
    return topic.offset_lag(_messages(spark, tables_dir), read_table(spark, tables_dir, "topic_offsets"))


def run_topic_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals of the main topic's payloads, each message once."""
    return topic.topic_word_counts(_messages(spark, tables_dir), MAIN_TOPIC)


def topic_to_text(messages: DataFrame, saves: DataFrame, out_dir: str,
                  topic_name: str = MAIN_TOPIC, consumer: str = ARCHIVER) -> DataFrame:
    """Archive ``topic_name`` from ``consumer``'s saved positions (else the
    earliest offset) as text records in ``<out_dir>/text``; the rows are kept
    in ``<out_dir>/rows`` and returned as stored."""
    spark = messages.sparkSession
    topic.archive_rows(messages, saves, topic_name, consumer).write.mode("overwrite").parquet(
        f"{out_dir}/rows")
    stored = spark.read.parquet(f"{out_dir}/rows")
    write_records(stored.select("text"), f"{out_dir}/text")
    return stored


def run_topic_to_text(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or job_dir(spark, "topic_to_text")
    return topic_to_text(_messages(spark, tables_dir), read_table(spark, tables_dir, "topic_offsets"), out)
