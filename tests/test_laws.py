"""Laws that hold whatever the partitioning, plus checks on the physical plans."""

import os

from pyspark.sql import functions as F

from countwise.operators import counts, relational, topic
from countwise.plans.batch_word_count import batch_counts_of
from countwise.streaming import counts as sc
from countwise.streaming.feeds import replay_tables
from helpers import norm_rows


def _lines(spark, sf001):
    return spark.read.parquet(f"{sf001}/sentence_lines.parquet")


def test_counts_do_not_depend_on_partitioning(spark, sf001):
    lines = _lines(spark, sf001)
    base = norm_rows(counts.word_counts(lines).collect())
    assert norm_rows(counts.word_counts(lines.repartition(1)).collect()) == base
    assert norm_rows(counts.word_counts(lines.repartition(13, "line_id")).collect()) == base
    shuffled = counts.running_count(lines.repartition(7)).select("word", "count")
    assert norm_rows(shuffled.collect()) == norm_rows(
        counts.running_count(lines).select("word", "count").collect())


def test_maxima_and_batch_sums_equal_totals(spark, sf001):
    lines = _lines(spark, sf001)
    totals = norm_rows(counts.word_counts(lines).collect())
    running = counts.running_count(lines).select("word", "count")
    assert norm_rows(counts.keyed_max(running).collect()) == totals
    per_batch = batch_counts_of(lines).groupBy("word").agg(F.sum("count").cast("bigint").alias("count"))
    assert norm_rows(per_batch.collect()) == totals
    assert counts.word_counts(lines).agg(F.min("count")).first()[0] >= 1


def test_stream_totals_do_not_depend_on_how_lines_arrive(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    want = norm_rows(counts.word_counts(_lines(spark, small)).collect())
    for appends in (1, 3):
        out = f"{scratch}/{appends}"
        got = replay_tables(spark, small, {"sentence_lines": "ordinal"}, out,
                            lambda feed: sc.stream_keyed_count(spark, feed, f"{out}/job"), appends=appends)
        assert norm_rows(got.collect()) == want


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_on_the_jvm_and_push_filters(spark, sf001):
    users = spark.read.parquet(f"{sf001}/user_records.parquet")
    plan = _plan(relational.prefix_filter(users, "tel", "186"))
    assert "StringStartsWith(tel,186)" in plan.replace(" ", "")
    for df in [counts.word_counts(_lines(spark, sf001)), counts.running_count(_lines(spark, sf001)),
               topic.topic_word_counts(spark.read.parquet(f"{sf001}/topic_messages.parquet"))]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
    scan = _plan(counts.word_counts(_lines(spark, sf001)))
    assert "ReadSchema: struct<sentence:string>" in scan


def test_hot_word_is_split_over_buckets(spark):
    # one word makes up a third of all tokens
    rows = [(i, i * 2, f"hot w{i % 17} x{i % 5}") for i in range(3000)]
    lines = spark.createDataFrame(rows, "line_id long, ordinal long, sentence string")
    got = counts.running_count(lines, buckets=7)
    plan = _plan(got)
    assert "hashpartitioning(word" in plan and "_bucket" in plan
    hot = sorted(r["count"] for r in got.where("word = 'hot'").collect())
    assert hot == list(range(1, 3001))
    per_line = {r.line_id: r["count"] for r in got.where("word = 'hot'").collect()}
    assert all(per_line[i] == i + 1 for i in range(3000))
