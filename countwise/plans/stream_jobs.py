"""Stream jobs over a tables folder: each table is replayed as a feed in its order of
delivery, and the job catches up after every append (see ``streaming.feeds``).

Jobs that promise to survive a failure rehearse one on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.plans.lookup_jobs import store_totals
from countwise.session import job_dir
from countwise.sources.tables import read_table
from countwise.streaming import batches, counts, joins, replay, requests, topic
from countwise.streaming.feeds import replay_tables


def _run(spark: SparkSession, tables_dir: str, out_dir: str | None, orders: dict[str, str], job,
         rehearse_failure: bool = False, **options) -> DataFrame:
    out = out_dir or job_dir(spark, job.__name__)

    def work(*feeds: str, **hooks) -> DataFrame:
        return job(spark, *feeds, f"{out}/job", **options, **hooks)

    return replay_tables(spark, tables_dir, orders, out, work, rehearse_failure=rehearse_failure)


LINES = {"sentence_lines": "ordinal"}
MESSAGES = {"topic_messages": "timestamp"}
DELIVERIES = {"batch_deliveries": "delivered_at"}
USERS_AND_CODES = {"user_records": "batch_id", "code_records": "batch_id"}


def run_stream_keyed_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word totals of the sentence feed, kept in the stream's state."""
    return _run(spark, tables_dir, out_dir, LINES, counts.stream_keyed_count)


def run_reliable_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The word=count report of the sentence feed, through a failure and restarts."""
    return _run(spark, tables_dir, out_dir, LINES, counts.reliable_word_count, rehearse_failure=True)


def run_stream_running_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every token of the sentence feed, its word's count so far."""
    return _run(spark, tables_dir, out_dir, LINES, counts.stream_running_count)


def run_update_stream_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each word's greatest reported count, with the report rewritten as updates arrive."""
    return _run(spark, tables_dir, out_dir, {"count_updates": "emitted_at"}, counts.update_stream_report)


def run_stream_topic_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word totals of the main topic, redelivered messages counted once."""
    return _run(spark, tables_dir, out_dir, MESSAGES, counts.stream_topic_word_count)


def run_topic_stream_archive(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The main topic streamed into the text archive, through a failure and restarts."""
    return _run(spark, tables_dir, out_dir, MESSAGES, topic.topic_stream_archive, rehearse_failure=True)


def run_stream_fixed_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines of the sentence feed numbered into consecutive batches of three."""
    return _run(spark, tables_dir, out_dir, LINES, batches.stream_fixed_batches)


def run_resumable_batch_word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts of each batch of three lines, through a failure and restarts."""
    return _run(spark, tables_dir, out_dir, LINES, batches.resumable_batch_word_count, rehearse_failure=True)


def run_custom_batch_writer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every micro-batch of the sentence feed handed to a caller's writer."""
    return _run(spark, tables_dir, out_dir, LINES, batches.write_each_batch)


def run_stream_batch_join(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users joined to the codes of their batch, both arriving as streams."""
    return _run(spark, tables_dir, out_dir, USERS_AND_CODES, joins.stream_join)


def run_stream_filter_join_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The streamed join for phone numbers starting with 186, exported as lines, through a failure."""
    return _run(spark, tables_dir, out_dir, USERS_AND_CODES, joins.stream_join, rehearse_failure=True,
                prefix="186", export=True)


def run_stream_join_late_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              arrival: str = "batch_id") -> DataFrame:
    """Rows of the user and code streams that came after their batch was joined and released.

    ``arrival`` is the column or expression by which both streams are delivered.
    """
    orders = {"user_records": arrival, "code_records": arrival}
    return _run(spark, tables_dir, out_dir, orders, joins.stream_join_late_rows)


def run_stream_merge_transactional(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word totals of the delivery stream, each batch's words counted as first delivered."""
    return _run(spark, tables_dir, out_dir, DELIVERIES, replay.stream_merge, policy=replay.keep_first_delivery)


def run_stream_merge_opaque(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word totals of the delivery stream, each batch counted as last delivered."""
    return _run(spark, tables_dir, out_dir, DELIVERIES, replay.stream_merge, policy=replay.keep_last_delivery)


def run_stream_request_lookup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Streamed requests answered from the word totals of all sentence lines."""
    out = out_dir or job_dir(spark, "stream_request_lookup")
    store_totals(read_table(spark, tables_dir, "sentence_lines"), f"{out}/totals")
    return _run(spark, tables_dir, out, {"lookup_requests": "asked_at"}, requests.stream_request_lookup,
                totals_path=f"{out}/totals")
