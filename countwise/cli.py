"""Command line: run one job over a tables folder and save its result.

    python -m countwise JOB TABLES_DIR --out RESULT_DIR [--work WORK_DIR] [--master local[8]]

The result is written as Parquet to RESULT_DIR. Jobs that write their own
outputs (reports, text, per-batch tables) put them under WORK_DIR/JOB.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from countwise.operators import counts, current, custom, diagnostics, relational, replay, repartition
from countwise.plans import batch_word_count, feed_jobs, feed_reports, lookup_jobs, stream_jobs, topic_jobs, word_count
from countwise.session import build_session

JOBS: dict[str, Callable[..., DataFrame]] = {
    "split_words": counts.run_split_words,
    "split_words_indexed": counts.run_split_words_indexed,
    "sentence_token_rows": counts.run_sentence_token_rows,
    "keyed_count": counts.run_keyed_count,
    "batch_keyed_count": counts.run_batch_keyed_count,
    "keyed_max": counts.run_keyed_max,
    "running_count": counts.run_running_count,
    "cumulative_counts_by_batch": counts.run_cumulative_counts_by_batch,
    "frequent_words": counts.run_frequent_words,
    "approx_distinct_words": counts.run_approx_distinct_words,
    "word_count_report": word_count.run_word_count_report,
    "batch_word_count": batch_word_count.run_batch_word_count,
    "commit_audit": batch_word_count.run_commit_audit,
    "batch_count_lines": batch_word_count.run_batch_count_lines,
    "tel_prefix_filter": relational.run_tel_prefix_filter,
    "complete_user_records": relational.run_complete_user_records,
    "batch_join": relational.run_batch_join,
    "filter_join_export": relational.run_filter_join_export,
    "user_record_tap": relational.run_user_record_tap,
    "merge_transactional": replay.run_merge_transactional,
    "merge_opaque": replay.run_merge_opaque,
    "merge_non_transactional": replay.run_merge_non_transactional,
    "replay_overcount": replay.run_replay_overcount,
    "replayed_batches": replay.run_replayed_batches,
    "opaque_state_per_key": replay.run_opaque_state_per_key,
    "state_lookup": lookup_jobs.run_state_lookup,
    "state_scan": lookup_jobs.run_state_scan,
    "word_count_lookup": lookup_jobs.run_word_count_lookup,
    "word_count_dump": lookup_jobs.run_word_count_dump,
    "lookup_at_request_time": lookup_jobs.run_lookup_at_request_time,
    "topic_decode": topic_jobs.run_topic_decode,
    "topic_key_counts": topic_jobs.run_topic_key_counts,
    "approx_distinct_keys": topic_jobs.run_approx_distinct_keys,
    "topic_resume_positions": topic_jobs.run_topic_resume_positions,
    "topic_offset_lag": topic_jobs.run_topic_offset_lag,
    "topic_word_count": topic_jobs.run_topic_word_count,
    "topic_to_text": topic_jobs.run_topic_to_text,
    "repeat_feed": feed_jobs.run_repeat_feed,
    "repeat_batches": feed_jobs.run_repeat_batches,
    "fixed_batches": feed_jobs.run_fixed_batches,
    "repartition_even": repartition.run_repartition_even,
    "repartition_by_key": repartition.run_repartition_by_key,
    "custom_row_filter": custom.run_custom_row_filter,
    "custom_flat_map": custom.run_custom_flat_map,
    "custom_batch_fold": custom.run_custom_batch_fold,
    "custom_batch_writer": stream_jobs.run_custom_batch_writer,
    "stream_keyed_count": stream_jobs.run_stream_keyed_count,
    "stream_running_count": stream_jobs.run_stream_running_count,
    "update_stream_report": stream_jobs.run_update_stream_report,
    "stream_topic_word_count": stream_jobs.run_stream_topic_word_count,
    "stream_fixed_batches": stream_jobs.run_stream_fixed_batches,
    "stream_batch_join": stream_jobs.run_stream_batch_join,
    "stream_merge_transactional": stream_jobs.run_stream_merge_transactional,
    "stream_merge_opaque": stream_jobs.run_stream_merge_opaque,
    "stream_request_lookup": stream_jobs.run_stream_request_lookup,
    "topic_stream_archive": stream_jobs.run_topic_stream_archive,
    "reliable_word_count": stream_jobs.run_reliable_word_count,
    "resumable_batch_word_count": stream_jobs.run_resumable_batch_word_count,
    "stream_filter_join_export": stream_jobs.run_stream_filter_join_export,
    "stream_join_late_rows": stream_jobs.run_stream_join_late_rows,
    "scan_answers": lookup_jobs.run_scan_answers,
    "late_answer_corrections": lookup_jobs.run_late_answer_corrections,
    "next_word_suggestions": counts.run_next_word_suggestions,
    "user_history": current.run_user_history,
    "stale_count_updates": diagnostics.run_stale_count_updates,
    "topic_partition_lateness": diagnostics.run_topic_partition_lateness,
    "unmatched_batch_users": diagnostics.run_unmatched_batch_users,
    "batch_join_coverage": diagnostics.run_batch_join_coverage,
    "replay_changed_words": replay.run_replay_changed_words,
    "lookup_misses": lookup_jobs.run_lookup_misses,
    "report_drift": feed_reports.run_report_drift,
    "hourly_rising_words": feed_reports.run_hourly_rising_words,
    "current_users": current.run_current_users,
    "topic_latest_by_key": current.run_topic_latest_by_key,
}


def run_job(spark: SparkSession, job: str, tables_dir: str, work: str | None = None) -> DataFrame:
    """Run ``job``; jobs with outputs of their own write them under ``work/job``."""
    fn = JOBS[job]
    if work and "out_dir" in inspect.signature(fn).parameters:
        return fn(spark, tables_dir, out_dir=f"{work.rstrip('/')}/{job}")
    return fn(spark, tables_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="countwise", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", required=True, help="folder for the result as Parquet")
    parser.add_argument("--work", help="folder for the job's own outputs")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    run_job(spark, args.job, args.tables_dir, args.work).write.mode("overwrite").parquet(args.out)
