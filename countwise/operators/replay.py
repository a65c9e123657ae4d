"""Totals from delivered batches under three replay policies, and reports on replays.

Input rows are ``(batch_id, attempt, word, n)``: a batch may be delivered more
than once (attempt 0, 1, ...), with the same or changed rows, and a word may
appear several times within one delivery as partial counts that add up.

* transactional: each (batch, word) counts once, from the lowest attempt that has it;
* opaque: each batch counts only its highest attempt, which replaces earlier ones;
* non-transactional: every delivery adds (the at-least-once answer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.sources.tables import read_table


def contributions(deliveries: DataFrame) -> DataFrame:
    """(batch_id, attempt, word, n): the partial counts of one delivery added up."""
    return deliveries.groupBy("batch_id", "attempt", "word").agg(F.sum("n").alias("n"))


def _per_batch_word(deliveries: DataFrame) -> DataFrame:
    """Per (batch, word): the first applied contribution and the sum of all deliveries."""
    return (contributions(deliveries).groupBy("batch_id", "word")
            .agg(F.min_by("n", "attempt").alias("first"), F.sum("n").alias("all"),
                 F.max_by("n", "attempt").alias("last")))


def merge_non_transactional(deliveries: DataFrame) -> DataFrame:
    """Every delivery adds; replays count again."""
    return deliveries.groupBy("word").agg(F.sum("n").cast("bigint").alias("count"))


def merge_transactional(deliveries: DataFrame) -> DataFrame:
    """Each (batch, word) applied once, at its lowest attempt containing the word."""
    first = (contributions(deliveries).groupBy("batch_id", "word")
             .agg(F.min_by("n", "attempt").alias("n")))
    return first.groupBy("word").agg(F.sum("n").cast("bigint").alias("count"))


def last_attempts(deliveries: DataFrame) -> DataFrame:
    """(batch_id, attempt): the highest attempt delivered for each batch."""
    return deliveries.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))


def merge_opaque(deliveries: DataFrame) -> DataFrame:
    """Each batch counts only its highest attempt; a word missing from that
    attempt gets nothing from the batch."""
    kept = deliveries.join(last_attempts(deliveries), ["batch_id", "attempt"], "left_semi")
    return kept.groupBy("word").agg(F.sum("n").cast("bigint").alias("count"))


def replay_overcount(deliveries: DataFrame) -> DataFrame:
    """Words whose at-least-once total exceeds the transactional total."""
    per = _per_batch_word(deliveries)
    totals = per.groupBy("word").agg(F.sum("first").cast("bigint").alias("transactional"),
                                     F.sum("all").cast("bigint").alias("all_deliveries"))
    return (totals.where(F.col("all_deliveries") != F.col("transactional"))
            .withColumn("excess", F.col("all_deliveries") - F.col("transactional")))


def _replay_bounds(deliveries: DataFrame) -> DataFrame:
    """(batch_id, attempts, lo, hi) for every batch delivered more than once."""
    return (deliveries.groupBy("batch_id")
            .agg(F.count_distinct("attempt").cast("int").alias("attempts"),
                 F.min("attempt").alias("lo"), F.max("attempt").alias("hi"))
            .where(F.col("attempts") > 1))


def _lowest_and_highest(deliveries: DataFrame, bounds: DataFrame) -> DataFrame:
    """(batch_id, word, n_lo, n_hi): each word's contribution in the lowest and
    the highest attempt of a replayed batch, null where the attempt lacks it."""
    tagged = contributions(deliveries).join(bounds.select("batch_id", "lo", "hi"), "batch_id")
    return tagged.groupBy("batch_id", "word").agg(
        F.max(F.when(F.col("attempt") == F.col("lo"), F.col("n"))).alias("n_lo"),
        F.max(F.when(F.col("attempt") == F.col("hi"), F.col("n"))).alias("n_hi"))


def replay_changed_words(deliveries: DataFrame) -> DataFrame:
    """(batch_id, word, first_n, last_n) for every word of a replayed batch whose
    contribution in the highest attempt differs from the lowest (null where
    one of the two attempts lacks the word)."""
    per_word = _lowest_and_highest(deliveries, _replay_bounds(deliveries))
    return (per_word.where(~F.col("n_lo").eqNullSafe(F.col("n_hi")))
            .select("batch_id", "word", F.col("n_lo").alias("first_n"), F.col("n_hi").alias("last_n")))


def replayed_batches(deliveries: DataFrame) -> DataFrame:
    """Batches delivered more than once, and whether the highest attempt's
    (word, contribution) set differs from the lowest attempt's."""
    bounds = _replay_bounds(deliveries)
    per_word = _lowest_and_highest(deliveries, bounds)
    changed = per_word.groupBy("batch_id").agg(
        F.max((~F.col("n_lo").eqNullSafe(F.col("n_hi"))).cast("int")).alias("_diff"))
    return (bounds.join(changed, "batch_id")
            .select("batch_id", "attempts", (F.col("_diff") == 1).alias("changed")))


def opaque_state(deliveries: DataFrame) -> DataFrame:
    """Per word, the opaque state after applying every delivery in
    (batch_id, attempt) order: (txid, curr, prev).

    Within a batch each later attempt replaces the earlier value, so the state
    ends as: txid = the last batch containing the word, curr = the sum over
    batches of each batch's last contribution, prev = curr minus the last
    batch's contribution.
    """
    per = _per_batch_word(deliveries)
    state = per.groupBy("word").agg(
        F.max("batch_id").alias("txid"), F.sum("last").cast("bigint").alias("curr"),
        F.max_by("last", "batch_id").alias("_last"))
    return state.select("word", "txid", "curr", (F.col("curr") - F.col("_last")).alias("prev"))


# ---------------------------------------------------------------- jobs

def _deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "batch_deliveries").select("batch_id", "attempt", "word", "n")


def run_merge_transactional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_transactional(_deliveries(spark, tables_dir))


def run_merge_opaque(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_opaque(_deliveries(spark, tables_dir))


def run_merge_non_transactional(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_non_transactional(_deliveries(spark, tables_dir))


def run_replay_overcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_overcount(_deliveries(spark, tables_dir))


def run_replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replayed_batches(_deliveries(spark, tables_dir))


def run_replay_changed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_changed_words(_deliveries(spark, tables_dir))


def run_opaque_state_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return opaque_state(_deliveries(spark, tables_dir))


# ------------------------------------------ DuckDB statements of the same results, for tests

_CONTRIBUTIONS = """
SELECT batch_id, attempt, word, sum(n) AS n FROM batch_deliveries GROUP BY batch_id, attempt, word
"""

TRANSACTIONAL_TOTALS_SQL = f"""
SELECT word, sum(n)::BIGINT AS count
FROM (SELECT batch_id, word, arg_min(n, attempt) AS n FROM ({_CONTRIBUTIONS}) GROUP BY batch_id, word)
GROUP BY word
"""

OPAQUE_TOTALS_SQL = """
SELECT word, sum(n)::BIGINT AS count
FROM batch_deliveries d
JOIN (SELECT batch_id, max(attempt) AS attempt FROM batch_deliveries GROUP BY batch_id) l
  USING (batch_id, attempt)
GROUP BY word
"""

ALL_DELIVERIES_TOTALS_SQL = """
SELECT word, sum(n)::BIGINT AS count FROM batch_deliveries GROUP BY word
"""

REPLAY_OVERCOUNT_SQL = f"""
SELECT word, t AS transactional, a AS all_deliveries, a - t AS excess
FROM (SELECT word, sum(first)::BIGINT AS t, sum(alln)::BIGINT AS a
      FROM (SELECT batch_id, word, arg_min(n, attempt) AS first, sum(n) AS alln
            FROM ({_CONTRIBUTIONS}) GROUP BY batch_id, word)
      GROUP BY word)
WHERE a <> t
"""

REPLAYED_BATCHES_SQL = f"""
WITH c AS ({_CONTRIBUTIONS}),
b AS (SELECT batch_id, count(DISTINCT attempt)::INTEGER AS attempts, min(attempt) AS lo,
             max(attempt) AS hi
      FROM batch_deliveries GROUP BY batch_id HAVING count(DISTINCT attempt) > 1),
lo AS (SELECT c.batch_id, word, n FROM c JOIN b ON c.batch_id = b.batch_id AND c.attempt = b.lo),
hi AS (SELECT c.batch_id, word, n FROM c JOIN b ON c.batch_id = b.batch_id AND c.attempt = b.hi),
d AS (SELECT coalesce(lo.batch_id, hi.batch_id) AS batch_id,
             max(CASE WHEN lo.n IS NOT DISTINCT FROM hi.n THEN 0 ELSE 1 END) AS diff
      FROM lo FULL OUTER JOIN hi ON lo.batch_id = hi.batch_id AND lo.word = hi.word
      GROUP BY 1)
SELECT b.batch_id, b.attempts, coalesce(d.diff, 0) = 1 AS changed
FROM b LEFT JOIN d ON b.batch_id = d.batch_id
"""

REPLAY_CHANGED_WORDS_SQL = f"""
WITH c AS ({_CONTRIBUTIONS}),
b AS (SELECT batch_id, min(attempt) AS lo, max(attempt) AS hi
      FROM batch_deliveries GROUP BY batch_id HAVING count(DISTINCT attempt) > 1),
lo AS (SELECT c.batch_id, word, n FROM c JOIN b ON c.batch_id = b.batch_id AND c.attempt = b.lo),
hi AS (SELECT c.batch_id, word, n FROM c JOIN b ON c.batch_id = b.batch_id AND c.attempt = b.hi)
SELECT coalesce(lo.batch_id, hi.batch_id) AS batch_id, coalesce(lo.word, hi.word) AS word,
       lo.n AS first_n, hi.n AS last_n
FROM lo FULL OUTER JOIN hi ON lo.batch_id = hi.batch_id AND lo.word = hi.word
WHERE lo.n IS DISTINCT FROM hi.n
"""

OPAQUE_STATE_SQL = f"""
WITH last AS (SELECT batch_id, word, arg_max(n, attempt) AS n
              FROM ({_CONTRIBUTIONS}) GROUP BY batch_id, word)
SELECT word, max(batch_id)::BIGINT AS txid, sum(n)::BIGINT AS curr,
       (sum(n) - arg_max(n, batch_id))::BIGINT AS prev
FROM last GROUP BY word
"""
