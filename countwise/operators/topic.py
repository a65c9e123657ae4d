"""Message-bus topic jobs: decoding, key skew, saved consumer positions, lag,
archiving from saved positions, and topic word counts.

Messages use the bus read schema ``(key, value, topic, partition, offset,
timestamp, timestampType)``. A message delivered twice appears as two equal
rows with the same (topic, partition, offset).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions.text import decode_utf8, tokens
from countwise.operators.counts import keyed_count

MESSAGE_ID = ["topic", "partition", "offset"]
#: Saved positions that are sent to every task, at most; more are shuffled.
MOST_BROADCAST = 100_000


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and payload decoded to text; nulls stay null, bad bytes become U+FFFD."""
    return messages.select("topic", "partition", "offset",
                           decode_utf8("key").alias("key_text"), decode_utf8("value").alias("text"),
                           "timestamp", "timestampType")


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Redelivered copies are equal rows, so a plain ``distinct`` over the
    selected columns (which include the message id) removes them with a hash
    aggregate; ``dropDuplicates`` would keep ``first()`` of binary columns
    and fall back to a sort-based aggregate.
    """
    return messages.distinct()


def topic_key_counts(messages: DataFrame) -> DataFrame:
    """(topic, key, messages, share): messages per producer key (null is a key
    of its own) and their share of the topic, each message counted once."""
    per_key = keyed_count(distinct_messages(messages.select("topic", "partition", "offset", "key")),
                          ["topic", "key"], "messages")
    per_topic = per_key.groupBy("topic").agg(F.sum("messages").alias("_topic_total"))
    return (per_key.join(per_topic, "topic")
            .select("topic", "key", "messages",
                    (F.col("messages") / F.col("_topic_total")).cast("double").alias("share")))


def approx_distinct_keys(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per (topic, partition): estimated distinct non-null keys and exact rows."""
    return (messages.groupBy("topic", "partition")
            .agg(F.approx_count_distinct("key", rsd).cast("double").alias("est_keys"),
                 F.count(F.lit(1)).alias("messages")))


def resume_positions(saves: DataFrame) -> DataFrame:
    """Latest save per (consumer, topic, partition) (greatest saved_at, then
    greatest next_offset), the number of saves, and whether the latest rewound
    below the greatest position ever saved."""
    agg = saves.groupBy("consumer", "topic", "partition").agg(
        F.max(F.struct("saved_at", "next_offset")).alias("_latest"),
        F.count(F.lit(1)).alias("saves"), F.max("next_offset").alias("_max_next"))
    return agg.select("consumer", "topic", "partition",
                      F.col("_latest.next_offset").alias("next_offset"),
                      F.col("_latest.saved_at").alias("saved_at"), "saves",
                      (F.col("_latest.next_offset") < F.col("_max_next")).alias("rewound"))


def start_positions(messages: DataFrame, saves: DataFrame, consumer: str,
                    topic: str) -> DataFrame:
    """(partition, start_offset) for one consumer of one topic: its latest saved
    position, else the partition's smallest offset."""
    lo = (messages.where(F.col("topic") == topic).groupBy("partition")
          .agg(F.min("offset").alias("_lo")))
    saved = (resume_positions(saves.where((F.col("consumer") == consumer) & (F.col("topic") == topic)))
             .select("partition", "next_offset"))
    return (lo.join(saved, "partition", "left")
            .select("partition", F.coalesce("next_offset", "_lo").alias("start_offset")))


def offset_lag(messages: DataFrame, saves: DataFrame) -> DataFrame:
    """For every consumer and every topic partition: where reading resumes,
    where the partition ends, and how many distinct offsets are pending.

    Each offset is counted once, under the last start position at or before it.
    What a consumer has pending is the sum of those counts from its start on.
    """
    place = ["topic", "partition"]
    parts = messages.groupBy(*place).agg(F.min("offset").alias("_lo"), (F.max("offset") + 1).alias("end_offset"))
    names = saves.agg(F.collect_set(F.struct("consumer"))).scalar()
    latest = resume_positions(saves).select("consumer", *place, "next_offset")
    starts = (parts.select("*", F.inline(names)).join(latest, ["consumer", *place], "left")
              .groupBy(*place, F.coalesce("next_offset", "_lo").alias("start_offset"), "end_offset")
              .agg(F.collect_list(F.struct("consumer")).alias("consumers")))
    cuts = starts.groupBy(*place).agg(F.collect_list("start_offset").alias("cuts"))
    counted = (distinct_messages(messages.select(*MESSAGE_ID)).join(cuts, place)
               .groupBy(*place, F.array_max(F.filter("cuts", lambda cut: cut <= F.col("offset"))).alias("start_offset"))
               .agg(F.count(F.lit(1)).alias("_offsets")))
    onwards = Window.partitionBy(*place).orderBy(F.desc("start_offset"))
    return (starts.join(counted, [*place, "start_offset"], "left")
            .withColumn("pending", F.coalesce(F.sum("_offsets").over(onwards), F.lit(0)))
            .select(F.inline("consumers"), *place, "start_offset", "end_offset", "pending"))


def archive_rows(messages: DataFrame, saves: DataFrame, topic: str = "wordfeed",
                 consumer: str = "archiver") -> DataFrame:
    """(partition, offset, text) of every message of ``topic`` at or after the
    consumer's start position; copies stay, a null payload prints as ``null``.

    A partition without a saved position is read from its first message, so only the saved
    positions are joined. Their number is checked before they are broadcast.
    """
    saved = (resume_positions(saves.where((F.col("consumer") == consumer) & (F.col("topic") == topic)))
             .select("partition", "next_offset"))
    if saved.count() <= MOST_BROADCAST:
        saved = F.broadcast(saved)
    return (messages.where((F.col("topic") == topic) & F.col("offset").isNotNull())
            .select("partition", "offset", "value").join(saved, "partition", "left")
            .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
            .select("partition", "offset",
                    F.coalesce(decode_utf8("value"), F.lit("null")).alias("text")))


def topic_word_counts(messages: DataFrame, topic: str = "wordfeed") -> DataFrame:
    """(word, count) over the decoded payloads of ``topic``, each message once."""
    msgs = distinct_messages(messages.where(F.col("topic") == topic)
                             .select("topic", "partition", "offset", "value"))
    words = msgs.select(F.explode(tokens(decode_utf8("value"))).alias("word"))
    return keyed_count(words, ["word"])


# ------------------------------------------ DuckDB statements of the same results, for tests

TOPIC_KEY_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", key
           FROM topic_messages),
k AS (SELECT topic, key, count(*)::BIGINT AS messages FROM m GROUP BY topic, key)
SELECT topic, key, messages, (messages / sum(messages) OVER (PARTITION BY topic))::DOUBLE AS share
FROM k
"""

RESUME_POSITIONS_SQL = """
SELECT consumer, topic, partition,
       arg_max(next_offset, (saved_at, next_offset)) AS next_offset,
       max(saved_at) AS saved_at, count(*)::BIGINT AS saves,
       arg_max(next_offset, (saved_at, next_offset)) < max(next_offset) AS rewound
FROM topic_offsets GROUP BY consumer, topic, partition
"""

OFFSET_LAG_SQL = """
WITH ids AS (SELECT DISTINCT topic, partition, "offset" FROM topic_messages),
parts AS (SELECT topic, partition, min("offset") AS lo, max("offset") + 1 AS end_offset
          FROM ids GROUP BY topic, partition),
consumers AS (SELECT DISTINCT consumer FROM topic_offsets),
latest AS (SELECT consumer, topic, partition,
                  arg_max(next_offset, (saved_at, next_offset)) AS next_offset
           FROM topic_offsets GROUP BY consumer, topic, partition),
starts AS (SELECT c.consumer, p.topic, p.partition, coalesce(l.next_offset, p.lo) AS start_offset,
                  p.end_offset
           FROM parts p CROSS JOIN consumers c
           LEFT JOIN latest l ON l.consumer = c.consumer AND l.topic = p.topic
                              AND l.partition = p.partition)
SELECT s.consumer, s.topic, s.partition, s.start_offset, s.end_offset,
       (SELECT count(*) FROM ids i WHERE i.topic = s.topic AND i.partition = s.partition
                                     AND i."offset" >= s.start_offset)::BIGINT AS pending
FROM starts s
"""
