import collections

from countwise.operators import topic
from countwise.plans import topic_jobs as tj
from countwise.sinks.text import read_records
from helpers import assert_matches_sql


def _tokens(text):
    if text == "":
        return [""]
    t = text.rstrip(" ")
    return [] if t == "" else t.split(" ")


def test_decode_matches_python(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet").collect()
    got = tj.run_topic_decode(spark, sf001).collect()
    want = collections.Counter(
        (m.topic, m.partition, m.offset, None if m.key is None else bytes(m.key).decode("utf-8", "replace"),
         None if m.value is None else bytes(m.value).decode("utf-8", "replace")) for m in msgs)
    assert collections.Counter((r.topic, r.partition, r.offset, r.key_text, r.text) for r in got) == want


def test_topic_word_count_matches_python(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet").where("topic = 'wordfeed'").collect()
    seen, counts = set(), collections.Counter()
    for m in msgs:
        if (m.partition, m.offset) in seen:
            continue
        seen.add((m.partition, m.offset))
        if m.value is not None:
            counts.update(_tokens(bytes(m.value).decode("utf-8", "replace")))
    got = {r.word: r["count"] for r in tj.run_topic_word_count(spark, sf001).collect()}
    assert got == dict(counts)


def test_positions_and_lag_match_sql(spark, sf001):
    assert_matches_sql(tj.run_topic_resume_positions(spark, sf001), topic.RESUME_POSITIONS_SQL, sf001)
    assert_matches_sql(tj.run_topic_offset_lag(spark, sf001), topic.OFFSET_LAG_SQL, sf001)
    assert_matches_sql(tj.run_topic_key_counts(spark, sf001), topic.TOPIC_KEY_COUNTS_SQL, sf001)


def test_approx_distinct_keys(spark, sf001):
    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet").collect()
    keys, rows = collections.defaultdict(set), collections.Counter()
    for m in msgs:
        rows[(m.topic, m.partition)] += 1
        if m.key is not None:
            keys[(m.topic, m.partition)].add(bytes(m.key))
    for r in tj.run_approx_distinct_keys(spark, sf001).collect():
        exact = len(keys[(r.topic, r.partition)])
        assert abs(r.est_keys - exact) <= 0.05 * exact
        assert r.messages == rows[(r.topic, r.partition)]


def test_topic_to_text_from_saved_positions(spark, sf001, scratch):
    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet").collect()
    saves = spark.read.parquet(f"{sf001}/topic_offsets.parquet").collect()
    latest = {}
    for s in saves:
        if s.consumer == "archiver" and s.topic == "wordfeed":
            k = (s.saved_at, s.next_offset)
            if s.partition not in latest or k > latest[s.partition]:
                latest[s.partition] = k
    lo = {}
    for m in msgs:
        if m.topic == "wordfeed":
            lo[m.partition] = min(lo.get(m.partition, m.offset), m.offset)
    start = {p: latest[p][1] if p in latest else lo[p] for p in lo}
    want = collections.Counter(
        (m.partition, m.offset, "null" if m.value is None else bytes(m.value).decode("utf-8", "replace"))
        for m in msgs if m.topic == "wordfeed" and m.offset >= start[m.partition])
    rows = tj.run_topic_to_text(spark, sf001, scratch)
    assert collections.Counter((r.partition, r.offset, r.text) for r in rows.collect()) == want
    texts = collections.Counter(r.value for r in read_records(spark, f"{scratch}/text").collect())
    assert texts == collections.Counter(t for _, _, t in want.elements())


def test_resume_map_for_the_bus_reader(spark, sf001):
    import json

    from countwise.sources.topic import starting_offsets_json
    msgs = spark.read.parquet(f"{sf001}/topic_messages.parquet")
    saves = spark.read.parquet(f"{sf001}/topic_offsets.parquet")
    starts = topic.start_positions(msgs, saves, "archiver", "wordfeed")
    positions = json.loads(starting_offsets_json(starts, "wordfeed"))
    assert set(positions) == {"wordfeed"}
    assert {int(p): o for p, o in positions["wordfeed"].items()} == {
        r.partition: r.start_offset for r in starts.collect()}


def test_saved_starting_offsets_fall_back_to_earliest(spark):
    import datetime
    import json

    from countwise.sources.topic import EARLIEST, saved_starting_offsets
    t = datetime.datetime(2026, 3, 1)
    saves = spark.createDataFrame(
        [("archiver", "wordfeed", 0, 10, t), ("archiver", "wordfeed", 0, 7, t + datetime.timedelta(hours=1)),
         ("indexer", "wordfeed", 1, 99, t), ("archiver", "other", 1, 5, t)],
        "consumer string, topic string, partition int, next_offset long, saved_at timestamp_ntz")
    got = json.loads(saved_starting_offsets(saves, "archiver", "wordfeed", [0, 1]))
    assert got == {"wordfeed": {"0": 7, "1": EARLIEST}}


def test_lag_with_gaps_copies_and_a_start_behind_the_end(spark):
    import datetime
    t = datetime.datetime(2026, 3, 1)
    messages = spark.createDataFrame([("feed", 0, o) for o in (3, 4, 4, 7, 9)] + [("feed", 1, 5)],
                                     "topic string, partition int, offset long")
    saves = spark.createDataFrame(
        [("a", "feed", 0, 4, t), ("b", "feed", 0, 8, t), ("c", "feed", 0, 10, t), ("d", "feed", 0, 4, t),
         ("a", "feed", 1, 2, t)], "consumer string, topic string, partition int, next_offset long, saved_at timestamp")
    got = {(r.consumer, r.partition): (r.start_offset, r.end_offset, r.pending)
           for r in topic.offset_lag(messages, saves).collect()}
    assert got == {("a", 0): (4, 10, 3), ("b", 0): (8, 10, 1), ("c", 0): (10, 10, 0), ("d", 0): (4, 10, 3),
                   ("a", 1): (2, 6, 1), ("b", 1): (5, 6, 1), ("c", 1): (5, 6, 1), ("d", 1): (5, 6, 1)}
    assert topic.offset_lag(messages, saves.limit(0)).count() == 0
