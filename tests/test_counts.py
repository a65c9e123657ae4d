from countwise.operators import counts
from countwise.plans import batch_word_count as bwc
from countwise.plans.word_count import run_word_count_report
from countwise.sinks.batches import read_audit
from countwise.sinks.text import read_report, write_report
from helpers import assert_matches_sql, duck_rows


def test_keyed_count_matches_sql(spark, sf001):
    assert_matches_sql(counts.run_keyed_count(spark, sf001), counts.WORD_COUNTS_SQL, sf001)


def test_split_words_match_sql(spark, sf001):
    assert_matches_sql(counts.run_split_words(spark, sf001), counts.SPLIT_WORDS_SQL, sf001)
    assert_matches_sql(counts.run_split_words_indexed(spark, sf001),
                       counts.SPLIT_WORDS_INDEXED_SQL, sf001)
    assert_matches_sql(counts.run_sentence_token_rows(spark, sf001),
                       counts.SENTENCE_TOKEN_ROWS_SQL, sf001)


def test_small_counts_match_sql(spark, sf001):
    assert_matches_sql(counts.run_batch_keyed_count(spark, sf001), counts.BATCH_SEX_COUNTS_SQL, sf001)
    assert_matches_sql(counts.run_keyed_max(spark, sf001), counts.GREATEST_POSITIVE_COUNT_SQL, sf001)


def test_running_count_matches_sql(spark, sf001):
    assert_matches_sql(counts.run_running_count(spark, sf001), counts.RUNNING_WORD_COUNT_SQL, sf001)


def test_running_count_split_into_buckets(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/sentence_lines.parquet")
    bucketed = counts.running_count(lines, buckets=7)
    assert_matches_sql(bucketed, counts.RUNNING_WORD_COUNT_SQL, sf001)


def test_cumulative_counts_match_sql(spark, sf001):
    assert_matches_sql(counts.run_cumulative_counts_by_batch(spark, sf001),
                       counts.CUMULATIVE_COUNTS_BY_BATCH_SQL, sf001)
    lines = spark.read.parquet(f"{sf001}/sentence_lines.parquet")
    bucketed = counts.cumulative_counts(bwc.batch_counts_of(lines), batches_per_bucket=50)
    assert_matches_sql(bucketed, counts.CUMULATIVE_COUNTS_BY_BATCH_SQL, sf001)


def test_word_count_report_round_trip(spark, sf001, scratch):
    got = run_word_count_report(spark, sf001, scratch)
    assert_matches_sql(got, counts.WORD_COUNTS_SQL, sf001)
    n = got.count()
    assert read_report(spark, f"{scratch}/report").count() == n
    # writing again replaces the report rather than adding to it; no path writes nothing
    write_report(got, None)
    run_word_count_report(spark, sf001, scratch)
    assert read_report(spark, f"{scratch}/report").count() == n


def test_batch_word_count_and_audit(spark, sf001, scratch):
    stored = bwc.run_batch_word_count(spark, sf001, scratch)
    assert_matches_sql(stored, bwc.PER_BATCH_WORD_COUNTS_SQL, sf001)
    assert_matches_sql(read_audit(spark, f"{scratch}/audit"), bwc.BATCH_AUDIT_SQL, sf001)
    assert spark.read.parquet(f"{scratch}/audit").where("committed_at IS NULL").count() == 0
    total = sum(r[1] for r in duck_rows(counts.WORD_COUNTS_SQL, sf001))
    assert stored.groupBy().sum("count").first()[0] == total


def test_frequent_words_bounds(spark, sf001):
    exact = dict(duck_rows(counts.WORD_COUNTS_SQL, sf001))
    n = sum(exact.values())
    got = {r.word: r.est_count for r in counts.run_frequent_words(spark, sf001).collect()}
    for w, c in exact.items():
        if c >= 0.001 * n:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0009 * n
        assert exact[w] - 0.0001 * n <= est <= exact[w] + 0.0001 * n


def test_frequent_words_are_exact(spark):
    rows = [(f"w{i % 50}",) for i in range(5000)] + [("hot",)] * 3000 + [(f"u{i}",) for i in range(2000)]
    df = spark.createDataFrame(rows, "word string").repartition(4)
    assert [tuple(r) for r in counts.frequent_words(df, support=0.1).collect()] == [("hot", 3000)]


def test_approx_distinct_words_within_bound(spark, sf001):
    exact = len(duck_rows(counts.WORD_COUNTS_SQL, sf001))
    est = counts.run_approx_distinct_words(spark, sf001).first().est_distinct
    assert abs(est - exact) <= 0.05 * exact
