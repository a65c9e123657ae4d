import datetime

from countwise.operators import current
from countwise.plans import feed_reports as fr
from helpers import PROJECT_TABLES, assert_matches_sql

TABLES = [*PROJECT_TABLES, "report_records"]
DAY = datetime.datetime(2026, 3, 1)


def test_reports_match_sql(spark, sf001):
    assert_matches_sql(fr.run_report_drift(spark, sf001), fr.REPORT_DRIFT_SQL, sf001, TABLES)
    assert_matches_sql(fr.run_hourly_rising_words(spark, sf001), fr.HOURLY_RISING_WORDS_SQL, sf001)
    assert_matches_sql(current.run_current_users(spark, sf001), current.CURRENT_USERS_SQL, sf001)
    assert_matches_sql(current.run_topic_latest_by_key(spark, sf001), current.LATEST_BY_KEY_SQL, sf001)


def test_unreadable_report_records_are_kept(spark, tmp_path):
    lines = spark.createDataFrame([(1, "a a=b"), (2, None)], "line_id long, sentence string")
    records = [(1, "a=1"), (2, "a=2"), (1, "a=b=1"), (1, "a=1\n"), (1, "a= 1"), (1, "x"), (1, "=" + "1" * 19), (1, "=4")]
    got = fr.report_drift(lines, spark.createDataFrame(records, "run_id long, record string"), f"{tmp_path}/rest")
    assert sorted(map(tuple, got.collect())) == [("", 4, 0, 4), ("a", 3, 1, 2)]
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/rest").collect())) == sorted(records[3:7])


def test_labels_carry_forward_across_buckets(spark):
    codes = spark.createDataFrame([(0, "1", "m"), (3, "1", "z"), (3, "1", "k"), (9, "1", "late"), (1, "2", None),
                                   (1, None, "n")], "batch_id long, sex_id string, sex string")
    users = [(i, batch, f"u{i}", None, code, None) for i, (batch, code) in enumerate(
        [(0, "1"), (2, "1"), (3, "1"), (8, "1"), (9, "1"), (5, "2"), (5, None)])]
    users = spark.createDataFrame(users + [(99, 1, "u4", "old", "1", "1")],
                                  "record_id long, batch_id long, user_id string, name string, sex_id string, tel string")
    for size in (1, 2, 100):
        got = {r.user_id: r.sex for r in current.current_users(users, codes, size).collect()}
        assert got == {"u0": "m", "u1": "m", "u2": "k", "u3": "k", "u4": "late", "u5": None, "u6": None}


def test_deleted_keys_vanish_until_written_again(spark):
    rows = [("t", 0, 1, b"a", b"1", DAY), ("t", 0, 2, b"a", None, DAY), ("t", 0, 1, b"b", None, DAY),
            ("t", 0, 5, b"b", b"", DAY), ("t", 0, 5, b"b", b"", DAY), ("t", 1, 1, b"a", b"2", DAY), ("t", 1, 9, None, b"3", DAY)]
    log = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary, "
                                      "timestamp timestamp_ntz")
    found = current.latest_by_key(log)
    assert sorted((r.partition, bytes(r.key), bytes(r.value)) for r in found.collect()) == [(0, b"b", b""), (1, b"a", b"2")]
    assert current.latest_by_key(found).exceptAll(found).isEmpty()
