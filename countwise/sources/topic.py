"""Reading a message-bus topic.

A live topic is read with Spark's Kafka source, which yields the bus read
schema ``(key, value, topic, partition, offset, timestamp, timestampType)``;
the same jobs run on a Parquet copy of that schema. The Kafka connector must be
on the classpath for the live path.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", stream: bool = True,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topic``; ``starting_offsets`` is ``earliest``, ``latest``
    or a JSON position map such as :func:`starting_offsets_json` builds."""
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select("key", "value", "topic", "partition", "offset",
                                F.col("timestamp").cast("timestamp_ntz").alias("timestamp"),
                                "timestampType")


# Kafka's offset code for "earliest available" inside a startingOffsets map.
EARLIEST = -2


def saved_starting_offsets(saves: DataFrame, consumer: str, topic: str,
                           partitions: list[int]) -> str:
    """The ``startingOffsets`` map that resumes ``consumer`` on ``topic``: the
    next offset of its latest save per partition (greatest saved_at, then
    greatest next_offset), else the earliest offset. Only one row per saved
    partition reaches the driver."""
    latest = (saves.where((F.col("consumer") == consumer) & (F.col("topic") == topic))
              .groupBy("partition").agg(F.max(F.struct("saved_at", "next_offset")).alias("_l"))
              .select("partition", F.col("_l.next_offset").alias("start_offset")))
    saved = {int(r.partition): int(r.start_offset) for r in latest.collect()}
    return json.dumps({topic: {str(p): saved.get(p, EARLIEST) for p in sorted(partitions)}})


def starting_offsets_json(starts: DataFrame, topic: str) -> str:
    """The Kafka ``startingOffsets`` map for ``topic`` from (partition,
    start_offset) rows, one per partition (small metadata)."""
    positions = {str(r.partition): int(r.start_offset)
                 for r in starts.select("partition", "start_offset").collect()}
    return json.dumps({topic: positions})
