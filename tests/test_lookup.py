import json
import re

from pyspark.sql import functions as F

from countwise.operators import lookup
from countwise.operators.counts import word_counts
from countwise.plans import lookup_jobs as lj
from countwise.sinks.text import read_records
from helpers import assert_matches_sql, duck_rows

SENTENCES = ["the cow jumped over the moon", "the man went to the store and bought some candy",
             "four score and seven years ago", "how many apples can you eat"]


def _totals(spark):
    lines = spark.createDataFrame([(s,) for s in SENTENCES], "sentence string")
    return word_counts(lines)


def test_responses_fixture(spark):
    reqs = spark.createDataFrame(
        [(1, "words", "cat the dog jumped"), (2, "words", "and and"), (3, "words", "The"),
         (4, "words", None), (5, "scan", ""), (6, "words", 'q"uote the')],
        "request_id long, function string, args string")
    got = {r.request_id: r.response for r in lookup.lookup_responses(reqs, _totals(spark)).collect()}
    assert got[1] == '[["cat the dog jumped","the",4],["cat the dog jumped","jumped",1]]'
    assert got[2] == '[["and and","and",2],["and and","and",2]]'
    assert got[3] == "[]" and got[4] == "[]" and 5 not in got
    assert json.loads(got[6]) == [['q"uote the', "the", 4]]


def test_state_lookup_keeps_misses(spark):
    reqs = spark.createDataFrame([(1, "words", "cat the the")],
                                 "request_id long, function string, args string")
    answered = lookup.state_lookup(reqs, _totals(spark)).collect()
    rows = sorted((r["index"], r.word, r["count"]) for r in answered)
    assert rows == [(0, "cat", None), (1, "the", 4), (2, "the", 4)]


def test_scan_tags_every_total(spark):
    reqs = spark.createDataFrame([(7, "scan", ""), (8, "scan", None), (9, "words", "the")],
                                 "request_id long, function string, args string")
    totals = _totals(spark)
    scanned = lookup.state_scan(reqs, totals)
    assert scanned.count() == 2 * totals.count()
    dump = lookup.dump_rows(reqs, totals).where("word = 'the' and request_id = 7").first()
    assert (dump.wrd, dump.sum, dump.tap) == ("the", 4, "{word =the, count=4}")


def test_lookup_jobs_match_sql(spark, sf001, scratch):
    assert_matches_sql(lj.run_state_lookup(spark, sf001), lj.TOKEN_TOTALS_LOOKUP_SQL, sf001)
    assert_matches_sql(lj.run_state_scan(spark, sf001), lj.SCAN_ALL_TOTALS_SQL, sf001)
    assert_matches_sql(lj.run_word_count_lookup(spark, sf001, scratch), lj.LOOKUP_JSON_RESPONSES_SQL, sf001)
    dump = lj.run_word_count_dump(spark, sf001, scratch)
    assert_matches_sql(dump, lj.SCAN_DUMP_SQL, sf001)
    assert sorted(r.value for r in read_records(spark, f"{scratch}/tap").collect()) == sorted(
        r[6] for r in duck_rows(lj.SCAN_DUMP_SQL, sf001))


def test_lookup_at_request_time_matches_sql(spark, sf001):
    assert_matches_sql(lj.run_lookup_at_request_time(spark, sf001), lj.TOTALS_AT_REQUEST_TIME_SQL, sf001)
    lines = spark.read.parquet(f"{sf001}/sentence_lines.parquet")
    reqs = spark.read.parquet(f"{sf001}/lookup_requests.parquet")
    assert_matches_sql(lookup.lookup_at_time(reqs, lines, buckets=7),
                       lj.TOTALS_AT_REQUEST_TIME_SQL, sf001)


def test_lookup_misses(spark, sf001):
    reqs = spark.createDataFrame([(1, "words", "cat the the"), (2, "words", None), (3, "scan", "")],
                                 "request_id long, function string, args string")
    got = sorted(tuple(r) for r in lookup.lookup_misses(reqs, _totals(spark)).collect())
    assert got == [(1, 3, 1), (2, 0, 0)]
    assert_matches_sql(lj.run_lookup_misses(spark, sf001), lj.LOOKUP_MISSES_SQL, sf001)


def test_tasks_grow_in_number_with_the_text(spark, monkeypatch, capsys):
    monkeypatch.setattr(lookup, "TASK_TEXT", 1000)
    times = F.timestamp_seconds("id").cast("timestamp_ntz")
    lines = spark.range(2000).select(F.col("id").alias("ordinal"), times.alias("emitted_at"), F.lit("a a b").alias("sentence"))
    requests = spark.range(0, 2000, 500).select(F.col("id").alias("request_id"), F.lit("words").alias("function"),
                                                F.lit("a c").alias("args"), times.alias("asked_at"))
    answers = lookup.lookup_at_time(requests, lines)
    assert sorted((r.request_id, r.word, r["count"]) for r in answers.collect()) == [
        row for i in range(0, 2000, 500) for row in ((i, "a", 2 * i + 2), (i, "c", None))]
    capsys.readouterr()
    answers.explain()  # 10,000 bytes of text, so the frequent word is dealt out to 11 tasks
    assert re.search(r"hashpartitioning\(word#\d+, _bucket#\d+, 11\)", capsys.readouterr().out)
