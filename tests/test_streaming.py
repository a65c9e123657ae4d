"""Stream jobs over tables that arrive bit by bit, against the batch jobs over the whole tables."""

import collections
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from countwise.operators import counts, replay
from countwise.operators.lookup import lookup_responses
from countwise.operators.relational import filter_join_export, user_code_join
from countwise.operators.topic import topic_word_counts
from countwise.plans import stream_jobs as jobs
from countwise.plans.batch_word_count import BATCH_AUDIT_SQL, batch_counts_of
from countwise.sinks.batches import read_audit
from countwise.sinks.text import read_records, read_report
from countwise.sources.feeds import fixed_batches
from countwise.sources.tables import read_table, stream_table
from countwise.streaming import counts as stream_counts
from countwise.streaming import batches, joins
from countwise.streaming.epochs import run_available
from countwise.streaming.feeds import StopOnce, ordered_ranges, replay_tables
from countwise.streaming.replay import keep_first_delivery, keep_last_delivery, stream_merge
from helpers import assert_matches_sql, norm_rows


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _same(got, want):
    assert norm_rows(got.collect()) == norm_rows(want.collect())


def test_ranges_follow_each_other(spark, small):
    for name, order in (("sentence_lines", "ordinal"), ("batch_deliveries", "delivered_at")):
        table = read_table(spark, small, name)
        parts = [[row[0] for row in part.select(order).collect()] for part in ordered_ranges(table, order, 4)]
        assert sum(map(len, parts)) == table.count() and min(map(len, parts)) > 0
        assert all(max(one) < min(other) for one, other in zip(parts, parts[1:]))
    odd = spark.createDataFrame([(None,), (3,), (3,), (3,)], "v long")
    assert [part.count() for part in ordered_ranges(odd, "v", 3)] == [4, 0, 0]
    assert [part.count() for part in ordered_ranges(odd.limit(0), "v", 3)] == [0, 0, 0]


def test_totals_can_be_read_after_every_append(spark, small, scratch):
    seen = []

    def job(feed, **hooks):
        totals = stream_counts.stream_keyed_count(spark, feed, f"{scratch}/job", **hooks)
        arrived = counts.word_counts(spark.read.parquet(feed))
        seen.append(norm_rows(totals.collect()) == norm_rows(arrived.collect()))
        return totals

    totals = replay_tables(spark, small, {"sentence_lines": "ordinal"}, scratch, job, rehearse_failure=True)
    assert seen == [True] * 4
    _same(totals, counts.word_counts(read_table(spark, small, "sentence_lines")))


def test_word_count_report_survives_a_failure(spark, small, scratch):
    want = counts.word_counts(read_table(spark, small, "sentence_lines"))
    _same(jobs.run_reliable_word_count(spark, small, scratch), want)
    _same(read_report(spark, f"{scratch}/job/report"), want)


def test_running_count_continues_after_a_failure(spark, small, scratch):
    def job(feed, **hooks):
        return stream_counts.stream_running_count(spark, feed, f"{scratch}/job", **hooks)

    got = replay_tables(spark, small, {"sentence_lines": "ordinal"}, scratch, job, rehearse_failure=True)
    _same(got, counts.running_count(read_table(spark, small, "sentence_lines")).select("word", "count"))


def test_fixed_batches_and_their_counts(spark, small, scratch):
    lines = read_table(spark, small, "sentence_lines")
    got = jobs.run_stream_fixed_batches(spark, small).select("line_id", "ordinal", "batch_id")
    _same(got, fixed_batches(lines.select("line_id", "ordinal")).select("line_id", "ordinal", "batch_id"))
    stored = jobs.run_resumable_batch_word_count(spark, small, scratch)
    _same(stored.select("batch_id", "word", "count"), batch_counts_of(lines))
    assert_matches_sql(read_audit(spark, f"{scratch}/job/audit"), BATCH_AUDIT_SQL, small)


def test_stored_batches_are_not_written_again(spark, scratch):
    lines = spark.range(4600).select(F.col("id").alias("line_id"), F.col("id").alias("ordinal"), F.current_timestamp()
                                     .cast("timestamp_ntz").alias("emitted_at"), F.lit("a b a").alias("sentence"))
    files = []
    for rows in (lines.where("ordinal < 4000"), lines.where("ordinal >= 4000")):  # batch 1,334 gets lines of both
        rows.write.mode("append").parquet(f"{scratch}/feed")
        stored = batches.resumable_batch_word_count(spark, f"{scratch}/feed", f"{scratch}/job")
        files.append({group: sorted(f.name for f in Path(scratch, "job/counts", f"batch_group={group}").iterdir())
                      for group in (0, 1)})
    _same(stored, batch_counts_of(lines))
    assert files[0][0] == files[1][0] and files[0][1] != files[1][1]


def test_report_shows_greatest_counts_after_every_append(spark, small, scratch):
    checked = []

    def job(feed, **hooks):
        maxima = stream_counts.update_stream_report(spark, feed, f"{scratch}/job", **hooks)
        reported = [(None if r.word == "null" else r.word, r["count"])
                    for r in read_report(spark, f"{scratch}/job/report").collect()]
        checked.append(norm_rows(reported) == norm_rows(maxima.collect()))
        return maxima

    got = replay_tables(spark, small, {"count_updates": "emitted_at"}, scratch, job)
    _same(got, counts.keyed_max(read_table(spark, small, "count_updates")))
    assert checked == [True] * 4


def test_redelivered_messages_count_once(spark, small, scratch):
    messages = read_table(spark, small, "topic_messages")
    _same(jobs.run_stream_topic_word_count(spark, small), topic_word_counts(messages))
    for _ in range(2):  # every message delivered twice, the second time in a later micro-batch
        messages.unionByName(messages.limit(100)).write.mode("append").parquet(f"{scratch}/feed")
        totals = stream_counts.stream_topic_word_count(spark, f"{scratch}/feed", f"{scratch}/job")
        _same(totals, topic_word_counts(messages))


def test_archive_keeps_every_delivery(spark, small, scratch):
    archived = jobs.run_topic_stream_archive(spark, small, scratch)
    want = collections.Counter(
        (m.partition, m.offset, "null" if m.value is None else bytes(m.value).decode("utf-8", "replace"))
        for m in read_table(spark, small, "topic_messages").collect() if m.topic == "wordfeed")
    assert collections.Counter((r.partition, r.offset, r.text) for r in archived.collect()) == want
    assert read_records(spark, f"{scratch}/job/text").count() == sum(want.values())


def test_joins_match_batch_joins(spark, small, scratch):
    users, codes = read_table(spark, small, "user_records"), read_table(spark, small, "code_records")
    _same(jobs.run_stream_batch_join(spark, small), user_code_join(users, codes))
    exported = jobs.run_stream_filter_join_export(spark, small, scratch)
    _same(exported, filter_join_export(users, codes))
    lines = read_records(spark, f"{scratch}/job/lines").collect()
    assert sorted(r.value for r in lines) == sorted(r.line for r in exported.collect())


USERS = "record_id long, batch_id long, user_id string, name string, sex_id string, tel string"


def _deliver(spark, folder, users, codes):
    """Made-up user rows (record_id, batch_id) and codes (batch_id) appended to both feeds."""
    spark.createDataFrame([(r, b, str(r), "n", "1", "186") for r, b in users], USERS).write.mode("append").parquet(
        f"{folder}/users")
    spark.createDataFrame([(b, "1", "male") for b in codes], "batch_id long, sex_id string, sex string").write.mode(
        "append").parquet(f"{folder}/codes")


def test_finished_batches_are_released_and_batch_zero_is_kept(spark, scratch):
    _deliver(spark, scratch, [(b, b) for b in range(5)], range(5))
    query = joins.start_stream_join(stream_table(spark, f"{scratch}/users", "user_records"),
                                    stream_table(spark, f"{scratch}/codes", "code_records"), f"{scratch}/job")
    run_available(query)
    assert sum(op["numRowsRemoved"] for p in query.recentProgress for op in p["stateOperators"]) > 0
    assert joins.dropped_rows(query) == 0
    assert sorted(r.batch_id for r in spark.read.parquet(f"{scratch}/job/rows").collect()) == list(range(5))


def test_late_rows_are_listed_or_fail_the_job(spark, scratch):
    arrivals = [([(1, 1), (2, 2), (3, 3)], [1, 2, 3]), ([(4, 1), (5, 4), (6, 6)], [3, 4, 6]),
                ([(7, 4), (8, 5), (9, 7)], [2, 7])]
    for users, codes in arrivals:
        _deliver(spark, scratch, users, codes)
        late = joins.stream_join_late_rows(spark, f"{scratch}/users", f"{scratch}/codes", f"{scratch}/listed")
    assert sorted(map(tuple, late.collect()), key=repr) == [
        ("codes", 2, None, "1", 4), ("users", 1, 4, "1", 2), ("users", 4, 7, "1", 2), ("users", 5, 8, "1", 1)]
    joined = spark.read.parquet(f"{scratch}/listed/rows").where("stream IS NULL")
    assert sorted((r.batch_id, r.record_id) for r in joined.collect()) == [
        (1, 1), (2, 2), (3, 3), (3, 3), (4, 5), (6, 6), (7, 9)]

    _deliver(spark, f"{scratch}/again", *arrivals[0])
    joins.stream_join(spark, f"{scratch}/again/users", f"{scratch}/again/codes", f"{scratch}/job")
    _deliver(spark, f"{scratch}/again", *arrivals[1])
    with pytest.raises(joins.LateRows, match="1 rows"):
        joins.stream_join(spark, f"{scratch}/again/users", f"{scratch}/again/codes", f"{scratch}/job")


def test_merges_match_batch_merges(spark, small):
    deliveries = read_table(spark, small, "batch_deliveries")
    _same(jobs.run_stream_merge_transactional(spark, small), replay.merge_transactional(deliveries))
    _same(jobs.run_stream_merge_opaque(spark, small), replay.merge_opaque(deliveries))


def test_replays_in_any_order_and_micro_batch(spark, scratch):
    deliveries = [  # batch, attempt, word, n; made up, and sent attempt 1 first
        [(1, 1, "a", 5), (1, 1, "c", 1), (2, 0, "a", 1)], [(1, 0, "a", 3), (1, 0, "b", 1), (2, 0, "a", 1)],
        [(2, 2, "b", 4), (1, 0, "a", 1)]]
    want = {keep_first_delivery: {"a": 3 + 1 + 2, "b": 1 + 4, "c": 1}, keep_last_delivery: {"a": 5, "b": 4, "c": 1}}
    for part in deliveries:
        rows = spark.createDataFrame(part, "batch_id long, attempt int, word string, n long")
        rows.selectExpr("*", "timestamp_ntz'2026-03-01' AS delivered_at").write.mode("append").parquet(f"{scratch}/feed")
        totals = {policy: stream_merge(spark, f"{scratch}/feed", f"{scratch}/{policy.__name__}", policy)
                  for policy in want}
    assert {policy: {r.word: r["count"] for r in rows.collect()} for policy, rows in totals.items()} == want


def test_requests_and_caller_written_batches(spark, small):
    lines = read_table(spark, small, "sentence_lines")
    _same(jobs.run_stream_request_lookup(spark, small),
          lookup_responses(read_table(spark, small, "lookup_requests"), counts.word_counts(lines)))
    written = jobs.run_custom_batch_writer(spark, small)
    assert sorted(r.epoch for r in written.select("epoch").distinct().collect()) == [0, 1, 2, 3]
    assert written.count() == lines.count()


def test_failures_that_were_not_rehearsed_are_raised(spark, small, scratch):
    def job(feed, on_epoch=None):
        raise StreamingQueryException("a fault of the job itself")

    with pytest.raises(StreamingQueryException):
        replay_tables(spark, small, {"sentence_lines": "ordinal"}, scratch, job, rehearse_failure=True)
    stop = StopOnce()
    with pytest.raises(RuntimeError):
        stop(0)
    assert stop(1) is None
