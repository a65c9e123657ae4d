import datetime

from countwise.operators import diagnostics as dg
from helpers import assert_matches_sql


def test_diagnostics_match_sql(spark, sf001):
    assert_matches_sql(dg.run_stale_count_updates(spark, sf001), dg.STALE_UPDATES_SQL, sf001)
    assert_matches_sql(dg.run_topic_partition_lateness(spark, sf001), dg.PARTITION_LATENESS_SQL, sf001)
    assert_matches_sql(dg.run_unmatched_batch_users(spark, sf001), dg.UNMATCHED_BATCH_USERS_SQL, sf001)
    coverage = dg.run_batch_join_coverage(spark, sf001)
    assert_matches_sql(coverage, dg.BATCH_JOIN_COVERAGE_SQL, sf001)
    joined = spark.read.parquet(f"{sf001}/user_records.parquet").join(
        spark.read.parquet(f"{sf001}/code_records.parquet"), ["batch_id", "sex_id"]).count()
    assert coverage.groupBy().sum("joined_rows").first()[0] == joined


def test_bucketed_running_max_matches_sql(spark, sf001):
    updates = spark.read.parquet(f"{sf001}/count_updates.parquet")
    assert_matches_sql(dg.stale_count_updates(updates, buckets=7), dg.STALE_UPDATES_SQL, sf001)
    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    assert_matches_sql(dg.topic_partition_lateness(msgs, buckets=7),
                       dg.PARTITION_LATENESS_SQL, sf001)


def test_stale_updates_small(spark):
    t = datetime.datetime(2026, 3, 1)
    rows = [(1, 0, "a", 1, t), (2, 0, "a", 3, t + datetime.timedelta(seconds=1)),
            (3, 0, "a", 2, t + datetime.timedelta(seconds=2)),
            (3, 0, "a", 2, t + datetime.timedelta(seconds=2)),
            (4, 1, "a", 1, t), (5, 0, None, 5, t), (6, 0, None, 4, t + datetime.timedelta(seconds=1))]
    df = spark.createDataFrame(
        rows, "update_id long, task int, word string, count long, emitted_at timestamp_ntz")
    got = sorted((r.word or "", r.task, r.updates, r.stale) for r in dg.stale_count_updates(df).collect())
    assert got == [("", 0, 2, 1), ("a", 0, 3, 1), ("a", 1, 1, 0)]
