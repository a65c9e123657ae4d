"""Delivery diagnostics: stale count updates, late topic messages, and users
whose batch carried no matching code.

The first two compare each row with the greatest value seen before it in the
same group. That running maximum is split into ordered buckets, so a group
holding most of the rows is still scanned by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators.prefix import running_sum
from countwise.operators.topic import distinct_messages
from countwise.sources.feeds import order_buckets
from countwise.sources.tables import read_table


def stale_count_updates(updates: DataFrame, buckets: int | None = None) -> DataFrame:
    """(word, task, updates, stale): per word and sending task, the distinct
    updates and those whose count is below a count the task already sent
    (earlier ``emitted_at``, ties broken by ``update_id``)."""
    # rows with equal update_id are copies, so a hash distinct removes them
    ups = (updates.select("update_id", "task", "word", "count", "emitted_at").distinct()
           .withColumn("_tm", F.unix_micros(F.col("emitted_at").cast("timestamp"))))
    tagged = order_buckets(ups, "_tm", buckets)
    seen = running_sum(tagged, ["word", "task"], ["_tm", "update_id"], "count", "_before",
                       "_bucket", agg="max", exclusive=True)
    return (seen.groupBy("word", "task")
            .agg(F.count(F.lit(1)).alias("updates"),
                 F.sum((F.col("count") < F.col("_before")).cast("bigint")).alias("_stale"))
            .select("word", "task", "updates", F.coalesce("_stale", F.lit(0)).alias("stale")))


def topic_partition_lateness(messages: DataFrame, buckets: int | None = None) -> DataFrame:
    """(topic, partition, messages, late, max_late_seconds): per partition, the
    distinct messages, those stamped earlier than a message at a smaller
    offset, and the largest such gap in seconds (0 when none is late)."""
    msgs = (distinct_messages(messages.select("topic", "partition", "offset", "timestamp"))
            .withColumn("_tm", F.unix_micros(F.col("timestamp").cast("timestamp"))))
    tagged = order_buckets(msgs, "offset", buckets)
    seen = running_sum(tagged, ["topic", "partition"], ["offset"], "_tm", "_before",
                       "_bucket", agg="max", exclusive=True)
    gap = F.when(F.col("_tm") < F.col("_before"), (F.col("_before") - F.col("_tm")) / 1e6)
    return (seen.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(gap).alias("late"),
                 F.coalesce(F.max(gap), F.lit(0.0)).cast("double").alias("max_late_seconds")))


def unmatched_batch_users(users: DataFrame, codes: DataFrame) -> DataFrame:
    """User records with no code row of their own batch for their sex_id (a
    null sex_id never matches): the rows an inner batch join drops."""
    return (users.join(codes.select("batch_id", "sex_id"), ["batch_id", "sex_id"], "left_anti")
            .select("batch_id", "record_id", "user_id", "sex_id"))


def batch_join_coverage(users: DataFrame, codes: DataFrame) -> DataFrame:
    """(batch_id, users, matched_users, duplicate_codes, joined_rows) per batch
    with user rows: how many users found their code, how many code rows repeat
    an earlier (batch, sex_id), and how many rows the batch join produces."""
    code_counts = codes.groupBy("batch_id", "sex_id").agg(F.count(F.lit(1)).alias("_copies"))
    per_user = users.select("batch_id", "sex_id").join(code_counts, ["batch_id", "sex_id"], "left")
    user_side = per_user.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count("_copies").alias("matched_users"),
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("joined_rows"))
    dupes = code_counts.groupBy("batch_id").agg(
        F.sum(F.col("_copies") - 1).cast("bigint").alias("duplicate_codes"))
    return (user_side.join(dupes, "batch_id", "left")
            .select("batch_id", "users", "matched_users",
                    F.coalesce("duplicate_codes", F.lit(0)).cast("bigint").alias("duplicate_codes"),
                    "joined_rows"))


def run_batch_join_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_join_coverage(read_table(spark, tables_dir, "user_records"),
                               read_table(spark, tables_dir, "code_records"))


def run_stale_count_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_count_updates(read_table(spark, tables_dir, "count_updates"))


def run_topic_partition_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_partition_lateness(read_table(spark, tables_dir, "topic_messages"))


def run_unmatched_batch_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_batch_users(read_table(spark, tables_dir, "user_records"),
                                 read_table(spark, tables_dir, "code_records"))


STALE_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT ON (update_id) * FROM count_updates),
s AS (SELECT word, task, count,
             max(count) OVER (PARTITION BY word, task ORDER BY emitted_at, update_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM u)
SELECT word, task, count(*)::BIGINT AS updates,
       count(*) FILTER (WHERE count < before)::BIGINT AS stale
FROM s GROUP BY word, task
"""

PARTITION_LATENESS_SQL = """
WITH m AS (SELECT DISTINCT topic, partition, "offset", timestamp FROM topic_messages),
s AS (SELECT topic, partition, timestamp,
             max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
      FROM m)
SELECT topic, partition, count(*)::BIGINT AS messages,
       count(*) FILTER (WHERE timestamp < before)::BIGINT AS late,
       coalesce(max(CASE WHEN timestamp < before
                         THEN epoch_us(before - timestamp) / 1e6 END), 0)::DOUBLE AS max_late_seconds
FROM s GROUP BY topic, partition
"""

BATCH_JOIN_COVERAGE_SQL = """
WITH c AS (SELECT batch_id, sex_id, count(*) AS copies FROM code_records GROUP BY batch_id, sex_id),
u AS (SELECT u.batch_id, count(*)::BIGINT AS users, count(c.copies)::BIGINT AS matched_users,
             coalesce(sum(c.copies), 0)::BIGINT AS joined_rows
      FROM user_records u LEFT JOIN c ON u.batch_id = c.batch_id AND u.sex_id = c.sex_id
      GROUP BY u.batch_id),
d AS (SELECT batch_id, sum(copies - 1)::BIGINT AS duplicate_codes FROM c GROUP BY batch_id)
SELECT u.batch_id, users, matched_users, coalesce(duplicate_codes, 0)::BIGINT AS duplicate_codes,
       joined_rows
FROM u LEFT JOIN d ON u.batch_id = d.batch_id
"""

UNMATCHED_BATCH_USERS_SQL = """
SELECT u.batch_id, u.record_id, u.user_id, u.sex_id FROM user_records u
WHERE NOT EXISTS (SELECT 1 FROM code_records c WHERE c.batch_id = u.batch_id AND c.sex_id = u.sex_id)
"""
