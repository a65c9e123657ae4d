import pytest

from countwise.operators import replay
from helpers import assert_matches_sql

DELIVERIES = [(1, 0, "a", 2), (2, 0, "a", 3), (2, 0, "b", 1), (2, 1, "a", 5), (2, 1, "c", 1),
              (3, 0, "a", 1)]


@pytest.fixture()
def deliveries(spark):
    return spark.createDataFrame(DELIVERIES, "batch_id long, attempt int, word string, n long")


def _as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


def test_three_policies_differ(deliveries):
    assert _as_dict(replay.merge_transactional(deliveries)) == {"a": 6, "b": 1, "c": 1}
    assert _as_dict(replay.merge_opaque(deliveries)) == {"a": 8, "c": 1}
    assert _as_dict(replay.merge_non_transactional(deliveries)) == {"a": 11, "b": 1, "c": 1}


def test_opaque_state(deliveries):
    got = {r.word: (r.txid, r.curr, r.prev) for r in replay.opaque_state(deliveries).collect()}
    assert got == {"a": (3, 8, 7), "b": (2, 1, 0), "c": (2, 1, 0)}


def test_replay_reports(spark, deliveries):
    over = {r.word: (r.transactional, r.all_deliveries, r.excess)
            for r in replay.replay_overcount(deliveries).collect()}
    assert over == {"a": (6, 11, 5)}
    rows = [(r.batch_id, r.attempts, r.changed) for r in replay.replayed_batches(deliveries).collect()]
    assert rows == [(2, 2, True)]
    same = spark.createDataFrame([(1, 0, "a", 1), (1, 0, "a", 1), (1, 1, "a", 2), (1, 2, "z", 9)],
                                 "batch_id long, attempt int, word string, n long")
    # lowest and highest attempts agree (a=2 each); the middle attempt does not matter
    same = same.where("attempt != 2").unionByName(
        spark.createDataFrame([(1, 2, "a", 2)], "batch_id long, attempt int, word string, n long"))
    assert [(r.batch_id, r.attempts, r.changed) for r in replay.replayed_batches(same).collect()] == [
        (1, 3, False)]


@pytest.mark.parametrize("run,sql", [
    (replay.run_merge_transactional, replay.TRANSACTIONAL_TOTALS_SQL),
    (replay.run_merge_opaque, replay.OPAQUE_TOTALS_SQL),
    (replay.run_merge_non_transactional, replay.ALL_DELIVERIES_TOTALS_SQL),
    (replay.run_replay_overcount, replay.REPLAY_OVERCOUNT_SQL),
    (replay.run_replayed_batches, replay.REPLAYED_BATCHES_SQL),
    (replay.run_opaque_state_per_key, replay.OPAQUE_STATE_SQL),
])
def test_replay_jobs_match_sql(spark, sf001, run, sql):
    assert_matches_sql(run(spark, sf001), sql, sf001)


def test_replay_changed_words(spark, deliveries, sf001):
    got = sorted(tuple(r) for r in replay.replay_changed_words(deliveries).collect())
    assert got == [(2, "a", 3, 5), (2, "b", 1, None), (2, "c", None, 1)]
    assert_matches_sql(replay.run_replay_changed_words(spark, sf001), replay.REPLAY_CHANGED_WORDS_SQL, sf001)
