from countwise.operators import relational as rel
from countwise.sinks.text import read_records
from helpers import assert_matches_sql, duck_rows

# People and numbers made up for the test. Batch 7 sends the code "b" twice, batch 8 sends no codes.
CODES = [(7, "b", "left"), (7, "b", "right"), (7, "a", None), (9, "a", "up")]
USERS = [
    (31, 9, "x1", "Quill", "a", "18600"),
    (32, 7, "x2", "Fenn", "b", "186"),
    (33, 8, "x3", "Marsh", "a", "1861"),
    (34, 7, "x4", "Hale", "b", "0186"),
    (35, 7, "x4", "Hale", "a", None),
    (36, 9, "x5", None, None, "1860"),
]


def _frames(spark):
    users = spark.createDataFrame(USERS, "record_id long, batch_id long, user_id string, name string, "
                                         "sex_id string, tel string")
    return users, spark.createDataFrame(CODES, "batch_id long, sex_id string, sex string")


def test_join_repeats_users_for_repeated_codes_and_stays_within_batches(spark):
    joined = rel.user_code_join(*_frames(spark))
    assert joined.columns == rel.JOINED_COLUMNS
    assert sorted(((r.record_id, r.sex) for r in joined.collect()), key=repr) == [
        (31, "up"), (32, "left"), (32, "right"), (34, "left"), (34, "right"), (35, None)]


def test_export_keeps_numbers_that_start_with_the_prefix(spark):
    exported = rel.filter_join_export(*_frames(spark)).collect()
    assert {r.record_id for r in exported} == {31, 32} and {r.money for r in exported} == {"1000"}
    assert sorted(r.line for r in exported if r.record_id == 32) == [
        f"{{sexId =b, userId=x2, name=Fenn, tel=186, sex={side}}}" for side in ("left", "right")]


def test_filters_and_added_columns(spark):
    users, _ = _frames(spark)
    assert {r.record_id for r in rel.prefix_filter(users, "tel", "0").collect()} == {34}
    assert {r.record_id for r in rel.not_null_filter(users, ["tel", "name"]).collect()} == {31, 32, 33, 34}
    wider = rel.append_columns(users, {"money": "1000"})
    assert wider.columns == [*users.columns, "money"] and {r.money for r in wider.collect()} == {"1000"}
    assert rel.project(users, ["tel", "tel"]).columns == ["tel", "tel"]


def test_user_jobs_match_sql(spark, sf001):
    assert_matches_sql(rel.run_tel_prefix_filter(spark, sf001), rel.TEL_PREFIX_186_SQL, sf001)
    assert_matches_sql(rel.run_complete_user_records(spark, sf001), rel.COMPLETE_USER_RECORDS_SQL, sf001)
    assert_matches_sql(rel.run_batch_join(spark, sf001), rel.SAME_BATCH_USER_CODE_JOIN_SQL, sf001)


def test_export_and_tap_write_text(spark, sf001, scratch):
    rows = rel.run_filter_join_export(spark, sf001, scratch)
    assert_matches_sql(rows, rel.FILTERED_JOIN_EXPORT_SQL, sf001)
    assert sorted(r.value for r in read_records(spark, f"{scratch}/lines").collect()) == sorted(
        r.line for r in rows.collect())
    tap = rel.run_user_record_tap(spark, sf001, scratch)
    assert_matches_sql(tap, rel.USER_TAP_LINES_SQL, sf001)
    want = sorted(r[1] for r in duck_rows(rel.USER_TAP_LINES_SQL, sf001))
    assert sorted(r.value for r in read_records(spark, f"{scratch}/tap").collect()) == want
