"""Small hand-worked inputs with known answers."""

from pyspark.sql import functions as F

from countwise.operators import counts
from countwise.plans.batch_word_count import batch_counts_of
from countwise.sinks.batches import commit_audit
from countwise.sources.feeds import fixed_batches, repeat_batches, repeat_feed

FOUR = ["the cow jumped over the moon", "the man went to the store and bought some candy",
        "four score and seven years ago", "how many apples can you eat"]


def _four(spark):
    return spark.createDataFrame([(i, i, s) for i, s in enumerate(FOUR)],
                                 "line_id long, ordinal long, sentence string")


def test_one_sentence_fed_three_times(spark):
    one = spark.createDataFrame([(1, "the dog has fleas")], "line_id long, sentence string")
    fed = repeat_feed(one, 3).withColumn("ordinal", F.col("copy").cast("long"))
    running = counts.running_count(fed.withColumn("line_id", F.col("copy").cast("long")))
    got = sorted((r.word, r["count"]) for r in running.collect())
    assert got == sorted((w, c) for w in ["the", "dog", "has", "fleas"] for c in (1, 2, 3))
    assert {r.word: r["count"] for r in counts.keyed_max(running).collect()} == {
        "the": 3, "dog": 3, "has": 3, "fleas": 3}


def test_four_sentences_in_batches(spark):
    lines = _four(spark)
    assert [r.batch_id for r in fixed_batches(lines).orderBy("ordinal").collect()] == [1, 1, 1, 2]
    per_batch = batch_counts_of(lines)
    b1 = {r.word: r["count"] for r in per_batch.where("batch_id = 1").collect()}
    assert sum(b1.values()) == 22 and len(b1) == 18 and b1["the"] == 4 and b1["and"] == 2
    assert sorted(tuple(r) for r in commit_audit(per_batch).collect()) == [(1, 18, True), (2, 6, True)]
    ones = batch_counts_of(lines, size=1).where("word = 'the'")
    assert sorted((r.batch_id, r["count"]) for r in ones.collect()) == [(1, 2), (2, 2)]
    cumulative = counts.cumulative_counts(batch_counts_of(lines, size=1)).where("word = 'the'")
    assert sorted((r.batch_id, r["count"]) for r in cumulative.collect()) == [(1, 2), (2, 4)]


def test_repeated_batch_of_two_rows(spark):
    rows = spark.createDataFrame([(1, "rain on the river"), (2, "rain over hills")], "line_id long, sentence string")
    resent = repeat_batches(rows)
    assert resent.count() == 18
    got = {r.word: r["count"] for r in counts.word_counts(resent).collect()}
    assert got == {"rain": 18, "on": 9, "the": 9, "river": 9, "over": 9, "hills": 9}


def test_out_of_order_updates(spark):
    updates = spark.createDataFrame([("a", 1), ("a", 3), ("a", 2), ("a", 3), ("b", 0), ("c", -1)],
                                    "word string, count long")
    assert [tuple(r) for r in counts.keyed_max(updates).collect()] == [("a", 3)]
