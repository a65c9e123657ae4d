import collections

from pyspark.sql import functions as F

from countwise.operators import custom
from countwise.operators import repartition as rp
from countwise.plans import feed_jobs as fj
from countwise.sinks.batches import read_batches, replace_batches, write_batch_table
from countwise.sources.feeds import fixed_batches, rank_by, repeat_feed
from helpers import assert_matches_sql


def test_feed_jobs_match_sql(spark, sf001):
    assert_matches_sql(fj.run_repeat_feed(spark, sf001), fj.REPEATED_FEED_SQL, sf001)
    assert_matches_sql(fj.run_repeat_batches(spark, sf001), fj.REPEATED_BATCHES_SQL, sf001)
    assert_matches_sql(fj.run_fixed_batches(spark, sf001), fj.BATCHES_OF_THREE_SQL, sf001)


def test_rank_across_buckets(spark):
    ords = [o * 7 + (o % 3) for o in range(2000)]
    df = spark.createDataFrame([(o,) for o in reversed(ords)], "ordinal long")
    ranks = {r.ordinal: r["rank"] for r in rank_by(df, "ordinal", buckets=7).collect()}
    assert ranks == {o: i + 1 for i, o in enumerate(sorted(ords))}
    batches = fixed_batches(df, buckets=7).groupBy("batch_id").count().collect()
    sizes = dict((r.batch_id, r["count"]) for r in batches)
    assert sorted(sizes) == list(range(1, 668)) and set(sizes[b] for b in range(1, 667)) == {3}


def test_repeat_feed_zero(spark):
    df = spark.createDataFrame([(1, "a")], "line_id long, sentence string")
    assert repeat_feed(df, 0).count() == 0
    assert sorted(r.copy for r in repeat_feed(df, 2).collect()) == [1, 2]


def _multiset(df):
    return collections.Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
                               for r in df.collect())


def test_layouts(spark, sf001, scratch):
    source = _multiset(spark.read.parquet(f"{sf001}/topic_messages.parquet"))
    even = rp.run_repartition_even(spark, sf001, out_dir=scratch)
    assert _multiset(even) == source
    sizes = collections.Counter(r.f for r in even.select(F.input_file_name().alias("f")).collect())
    mean = sum(sizes.values()) / 64
    assert len(sizes) == 64 and all(abs(s - mean) <= 0.1 * mean for s in sizes.values())
    by_key = rp.run_repartition_by_key(spark, sf001, out_dir=scratch)
    folder = F.regexp_extract(F.input_file_name(), "key_group=([0-9]+)/", 1)
    folders = by_key.select("key", folder.alias("f")).distinct()
    assert folders.where("f = ''").count() == 0 and folders.select("f").distinct().count() <= 64
    assert folders.groupBy("key").count().where("count > 1").count() == 0
    assert _multiset(by_key.select(*even.columns)) == source


def test_replace_single_batch(spark, scratch):
    rows = [(b, f"w{b}", b) for b in range(1, 3000)]
    df = spark.createDataFrame(rows, "batch_id long, word string, count long")
    write_batch_table(df, f"{scratch}/counts")
    new = spark.createDataFrame([(5, "x", 1), (5, "y", 2)], "batch_id long, word string, count long")
    replace_batches(spark, new, f"{scratch}/counts", scratch)
    got = read_batches(spark, f"{scratch}/counts")
    assert got.count() == len(rows) - 1 + 2
    assert sorted(r.word for r in got.where("batch_id = 5").collect()) == ["x", "y"]
    assert got.where("batch_id = 6").first().word == "w6"


def test_custom_surface(spark, sf001):
    rows = custom.run_custom_row_filter(spark, sf001).collect()
    users = spark.read.parquet(f"{sf001}/user_records.parquet").collect()
    want = [u for u in users
            if u.tel is not None and len(u.tel) == 11 and u.tel.isdigit() and u.tel[0] == "1"]
    assert sorted(r.record_id for r in rows) == sorted(u.record_id for u in want)
    assert_matches_sql(custom.run_custom_batch_fold(spark, sf001), custom.DELIVERY_FOLD_SQL, sf001)
    df = spark.createDataFrame([(1, "a b"), (2, None)], "id long, s string")
    out = custom.flat_map(df, lambda row: [(w,) for w in (row["s"] or "").split()], "w string")
    assert sorted((r.id, r.w) for r in out.collect()) == [(1, "a"), (1, "b")]


def test_rewriting_a_batch_leaves_the_others(spark, scratch):
    rows = [(b, f"w{b}") for b in range(1, 11)]
    path = f"{scratch}/batches"
    write_batch_table(spark.createDataFrame(rows, "batch_id long, word string"), path)
    replace_batches(spark, spark.createDataFrame([(5, "new")], "batch_id long, word string"), path, scratch)
    want = [(b, "new" if b == 5 else w) for b, w in rows]
    assert sorted((r.batch_id, r.word) for r in read_batches(spark, path).collect()) == want
    # a full run over fewer batches leaves none of the old ones, whatever group they were in
    write_batch_table(spark.createDataFrame([(5000, "x")], "batch_id long, word string"), path)
    assert [(r.batch_id, r.word) for r in read_batches(spark, path).collect()] == [(5000, "x")]


def test_caller_code_leaves_values_alone(spark):
    # a number that a float can't hold, next to a null
    rows = [(9007199254740993, "a"), (None, "b"), (3, "drop")]
    df = spark.createDataFrame(rows, "n long, s string").coalesce(1)
    kept = custom.keep_rows(df, lambda pdf: pdf["s"] != "drop")
    assert [tuple(r) for r in kept.collect()] == rows[:2]
    seen = custom.flat_map(df, lambda row: [(row["n"],)], "again long").collect()
    assert [(r.n, r.again) for r in seen] == [(n, n) for n, _ in rows]


def test_custom_flat_map(spark, sf001):
    assert_matches_sql(custom.run_custom_flat_map(spark, sf001), custom.SENTENCE_TOKENS_WITH_POSITION_SQL, sf001)


def test_fold_splits_a_hot_group(spark):
    df = spark.createDataFrame([(1, "hot", 0, 1)] * 500 + [(1, "cold", 0, 2)],
                               "batch_id long, word string, attempt int, n long").repartition(8)
    got = {r.word: (r.n, r.rows) for r in custom.fold_groups(
        df, ["batch_id", "word"], custom.DELIVERY_FOLD,
        "batch_id long, word string, n long, rows long, attempts int").collect()}
    assert got == {"hot": (500, 500), "cold": (2, 1)}


def test_hot_batch_is_written_by_several_tasks(spark, scratch):
    # one batch holds most rows
    rows = [(1, f"w{i}", 1) for i in range(4000)] + [(b, "x", 1) for b in range(2, 400)]
    df = spark.createDataFrame(rows, "batch_id long, word string, count long")
    write_batch_table(df, f"{scratch}/hot")
    stored = read_batches(spark, f"{scratch}/hot")
    files = stored.where("batch_id = 1").select(F.input_file_name()).distinct().count()
    assert files > 1 and stored.count() == len(rows)
