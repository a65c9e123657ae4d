"""Answers that name a stored version, corrections of early answers, next words, and user histories."""

import datetime

from countwise.operators import counts, current, lookup
from countwise.operators.custom import Fold, fold_groups
from countwise.plans import lookup_jobs
from countwise.sources.tables import read_table
from helpers import assert_matches_sql, norm_rows


def test_jobs_match_sql(spark, sf001):
    assert_matches_sql(lookup_jobs.run_late_answer_corrections(spark, sf001), lookup_jobs.LATE_ANSWER_CORRECTIONS_SQL, sf001)
    assert_matches_sql(counts.run_next_word_suggestions(spark, sf001), counts.NEXT_WORDS_SQL, sf001)
    assert_matches_sql(current.run_user_history(spark, sf001), current.USER_HISTORY_SQL, sf001)


def test_scan_answers_name_a_stored_version(spark, sf001, scratch):
    assert_matches_sql(lookup_jobs.run_scan_answers(spark, sf001, scratch), lookup_jobs.SCAN_ANSWERS_SQL, sf001)
    again = lookup_jobs.run_scan_answers(spark, sf001, scratch)
    assert {r.version for r in again.collect()} == {2}
    totals = spark.read.parquet(f"{scratch}/totals")
    assert norm_rows(again.join(totals, "version").select("request_id", "word", "count").collect()) == norm_rows(
        lookup_jobs.run_state_scan(spark, sf001).collect())


def test_late_lines_correct_early_answers(spark):
    def at(minute):
        return datetime.datetime(2026, 3, 1, 12, minute)

    lines = spark.createDataFrame([(1, at(1), "a b"), (2, at(9), "b"), (3, at(3), "a a"), (4, at(10), None)],
                                  "ordinal long, emitted_at timestamp_ntz, sentence string")
    requests = spark.createDataFrame([(1, "words", "a b a", at(5)), (2, "words", "a", at(9)), (3, "scan", "a", at(5))],
                                     "request_id long, function string, args string, asked_at timestamp_ntz")
    for buckets in (2, 5):
        found = lookup.late_answer_corrections(requests, lines, buckets).collect()
        assert sorted(map(tuple, found)) == [(1, 0, "a", 1, 3), (1, 2, "a", 1, 3)]


def test_next_words_of_ties_and_single_words(spark):
    lines = spark.createDataFrame([("a b",), ("a c",), ("a  b",), ("a",), ("",), (None,), ("b b b",)], "sentence string")
    assert sorted(map(tuple, counts.next_words(lines, most=2).collect())) == [
        ("", 1, "b", 1, 1.0), ("a", 1, "", 1, 1 / 3), ("a", 2, "b", 1, 1 / 3), ("b", 1, "b", 2, 1.0)]


def test_user_history_across_buckets(spark):
    # Made-up records of one user: a value that returns, nulls, and two changes in one batch.
    values = [(1, None), (1, None), (2, "x"), (2, None), (4, "x"), (5, "x"), (7, "X")]
    users = spark.createDataFrame([(i, batch, "u", name, None, None) for i, (batch, name) in enumerate(values)] +
                                  [(50, 3, None, "nobody", None, None), (60, 6, "v", "y", "1", "2")],
                                  "record_id long, batch_id long, user_id string, name string, sex_id string, tel string")
    for buckets in (1, 3, 7):
        got = [tuple(r)[:5] + (r.records,) for r in current.user_history(users, buckets).collect()]
        assert sorted(got) == [("u", 1, 1, 2, None, 2), ("u", 2, 2, 2, "x", 1), ("u", 3, 2, 4, None, 1),
                               ("u", 4, 4, 7, "x", 2), ("u", 5, 7, None, "X", 1), ("v", 1, 6, None, "y", 1)]


def test_folds_keep_one_group_at_a_time(spark):
    """Each finished row tells how many groups its task had begun and not finished."""
    begun = []

    def init(key):
        begun.append(key)
        return {"n": 0}

    def finish(key, state):
        while key in begun:
            begun.remove(key)
        return [(key[0], state["n"], len(begun))]

    fold = Fold(init=init, step=lambda s, rows: {"n": s["n"] + len(rows)}, merge=lambda a, b: {"n": a["n"] + b["n"]},
                finish=finish)
    rows = spark.range(40_000).selectExpr("IF(id % 3 = 0, NULL, id % 500) AS k", "id")
    found = fold_groups(rows, ["k"], fold, "k long, n long, open long").collect()
    want = {r.k: r["count"] for r in rows.groupBy("k").count().collect()}
    assert {r.k: r.n for r in found} == want and len(found) == len(want)
    assert max(r.open for r in found) == 0
