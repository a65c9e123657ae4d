"""Current state out of logs: the newest record per user, labelled as of its batch, and the
last message per producer key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.operators.prefix import running_sum
from countwise.sources.feeds import order_buckets
from countwise.sources.tables import read_table

#: Batches whose codes are carried forward by one task.
BATCHES_PER_BUCKET = 100_000


def codes_as_of(users: DataFrame, codes: DataFrame, batches_per_bucket: int = BATCHES_PER_BUCKET) -> DataFrame:
    """(sex_id, batch_id, sex) for every code and batch of ``users``: the label from the
    newest batch up to that one which brought the code; the smallest label if it brought several.

    Both sides are reduced to one row per code and batch first, so the work doesn't grow
    with the users that share a code.
    """
    wanted = users.select("sex_id", "batch_id", F.lit(None).cast("string").alias("sex"))
    points = (wanted.unionByName(codes.where(F.col("sex").isNotNull()).select("sex_id", "batch_id", "sex"))
              .where(F.col("sex_id").isNotNull()).groupBy("sex_id", "batch_id").agg(F.min("sex").alias("_sex"))
              .withColumn("_bucket", F.expr(f"batch_id div {int(batches_per_bucket)}")))
    brought = F.when(F.col("_sex").isNotNull(), F.struct("batch_id", "_sex"))
    held = running_sum(points, ["sex_id"], ["batch_id"], brought, "_held", "_bucket", agg="max")
    return held.select("sex_id", "batch_id", F.col("_held._sex").alias("sex"))


def current_users(users: DataFrame, codes: DataFrame,
                  batches_per_bucket: int = BATCHES_PER_BUCKET) -> DataFrame:
    """One row per user_id: its record of the greatest batch (then record_id) as given, and
    ``sex``, the label its code had by that batch (null without one)."""
    record = F.struct("batch_id", "record_id", "name", "sex_id", "tel")
    newest = users.groupBy("user_id").agg(F.max(record).alias("record")).select("user_id", "record.*")
    return (newest.join(codes_as_of(newest, codes, batches_per_bucket), ["sex_id", "batch_id"], "left")
            .select("user_id", "batch_id", "record_id", "name", "sex_id", "tel", "sex"))


def user_history(users: DataFrame, buckets: int | None = None) -> DataFrame:
    """Every version of every user's data: (user_id, version, from_batch, to_batch, name, sex_id, tel, records).

    A record that differs from the user's one before it (by batch_id, then record_id) opens
    a version; ``to_batch`` is where the next one begins, null for the last. Records are
    compared within ordered buckets and across their borders, so a user with very many
    records is followed by many tasks. Records without a user id have no history.
    """
    data, place = F.struct("name", "sex_id", "tel"), F.struct("batch_id", "record_id")
    rows = order_buckets(users.where(F.col("user_id").isNotNull()), "batch_id", buckets).withColumn("_data", data)
    ends = rows.groupBy("user_id", "_bucket").agg(F.max_by("_data", place).alias("_end"))
    earlier = Window.partitionBy("user_id").orderBy("_bucket")
    ends = ends.select("user_id", "_bucket", F.lag("_end").over(earlier).alias("_end"))
    within = Window.partitionBy("user_id", "_bucket").orderBy("batch_id", "record_id")
    before = F.coalesce(F.lag("_data").over(within), F.col("_end"))
    opened = rows.join(ends, ["user_id", "_bucket"]).withColumn("_opens", (~F.col("_data").eqNullSafe(before)).cast("int"))
    numbered = running_sum(opened.drop("_end"), ["user_id"], ["batch_id", "record_id"], "_opens", "version", "_bucket")
    versions = numbered.groupBy("user_id", F.col("version").cast("int").alias("version")).agg(
        F.min("batch_id").alias("from_batch"), F.first("_data").alias("_data"), F.count(F.lit(1)).alias("records"))
    following = versions.select("user_id", (F.col("version") - 1).alias("version"), F.col("from_batch").alias("to_batch"))
    return versions.join(following, ["user_id", "version"], "left").select(
        "user_id", "version", "from_batch", "to_batch", "_data.*", "records")


def latest_by_key(messages: DataFrame) -> DataFrame:
    """The last message of every producer key in each topic partition, without deleted keys.

    A null value deletes its key; messages without a key play no part. Every task keeps one
    message per key before the shuffle, so a hot key costs no more than others.
    """
    last = F.max_by(F.struct("value", "timestamp"), "offset").alias("message")
    newest = (messages.where(F.col("key").isNotNull()).groupBy("topic", "partition", "key")
              .agg(F.max("offset").alias("offset"), last))
    return newest.where(F.col("message.value").isNotNull()).select(
        "topic", "partition", "key", "offset", "message.value", "message.timestamp")


def run_current_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current user table with labels carried forward from earlier batches."""
    return current_users(read_table(spark, tables_dir, "user_records"), read_table(spark, tables_dir, "code_records"))


def run_user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of every user's data and the batches between which they held."""
    return user_history(read_table(spark, tables_dir, "user_records"))


def run_topic_latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log compacted to current values."""
    return latest_by_key(read_table(spark, tables_dir, "topic_messages"))


# ------------------------------------------ DuckDB statements of the same results, for tests

CURRENT_USERS_SQL = """
WITH u AS (SELECT * FROM user_records
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_id DESC, record_id DESC) = 1)
SELECT user_id, batch_id, record_id, name, sex_id, tel,
       (SELECT min(c.sex) FROM code_records c
        WHERE c.sex_id = u.sex_id AND c.sex IS NOT NULL AND c.batch_id = (
            SELECT max(d.batch_id) FROM code_records d
            WHERE d.sex_id = u.sex_id AND d.sex IS NOT NULL AND d.batch_id <= u.batch_id)) AS sex
FROM u
"""

LATEST_BY_KEY_SQL = """
SELECT topic, partition, key, "offset", value, timestamp FROM (
    SELECT * FROM topic_messages WHERE key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, partition, key ORDER BY "offset" DESC) = 1)
WHERE value IS NOT NULL
"""

USER_HISTORY_SQL = """
WITH r AS (SELECT *, struct_pack(name, sex_id, tel) AS data FROM user_records),
o AS (SELECT *, lag(data) OVER w IS DISTINCT FROM data OR row_number() OVER w = 1 AS opens FROM r
      WINDOW w AS (PARTITION BY user_id ORDER BY batch_id, record_id)),
v AS (SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY batch_id, record_id))::INTEGER AS version FROM o)
SELECT user_id, version, min(batch_id) AS from_batch,
       lead(min(batch_id)) OVER (PARTITION BY user_id ORDER BY version) AS to_batch,
       first(name) AS name, first(sex_id) AS sex_id, first(tel) AS tel, count(*)::BIGINT AS records
FROM v GROUP BY user_id, version
"""
