"""Streaming a topic: each message once, and the text archive with its saved positions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.functions.text import decode_utf8
from countwise.sources.tables import stream_table
from countwise.streaming.epochs import EpochHook, EpochLog, TextEpochLog, run_available, start_foreach

ARCHIVE_DDL = "partition INT, offset BIGINT, text STRING"
POSITIONS_DDL = "consumer STRING, topic STRING, partition INT, next_offset BIGINT, saved_at TIMESTAMP_NTZ"

#: Offsets whose deliveries one state entry remembers, one bit each.
OFFSETS_PER_ENTRY = 4096


def _unseen(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The first delivery of each offset in one range; the state has a bit per offset."""
    seen = np.unpackbits(np.frombuffer(state.get[0] if state.exists else bytes(OFFSETS_PER_ENTRY // 8), np.uint8))
    for rows in parts:
        place = rows["offset"].to_numpy() % OFFSETS_PER_ENTRY
        new = (seen[place] == 0) & ~rows["offset"].duplicated().to_numpy()
        seen[place] = 1
        yield rows.loc[new, ["partition", "offset", "value"]]
    state.update((np.packbits(seen).tobytes(),))


def first_deliveries(messages: DataFrame) -> DataFrame:
    """(partition, offset, value) of one topic's messages, each offset once however often it arrives.

    Copies may arrive at any time, so nothing is ever forgotten; a range of offsets takes
    one bitmap of state instead of a row for each.
    """
    ranged = messages.select("partition", "offset", "value",
                             F.floor(F.col("offset") / OFFSETS_PER_ENTRY).alias("offsets"))
    return ranged.groupBy("partition", "offsets").applyInPandasWithState(
        _unseen, "partition int, offset long, value binary", "seen binary", "append", "NoTimeout")


def start_topic_archive(messages: DataFrame, out_dir: str, topic: str = "wordfeed",
                        consumer: str = "archiver", on_epoch: EpochHook | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append every message of ``topic`` to ``<out_dir>/rows`` and, as text
    records, to ``<out_dir>/text``; a null payload prints as ``null``.

    Each micro-batch also saves the next offset of every partition it
    archived to ``<out_dir>/positions`` (the same shape as saved consumer
    positions), from which a Kafka reader can resume.
    """
    spark = messages.sparkSession
    rows = EpochLog(f"{out_dir}/rows", ARCHIVE_DDL)
    text = TextEpochLog(f"{out_dir}/text")
    positions = EpochLog(f"{out_dir}/positions", POSITIONS_DDL)
    archived = (messages.where(F.col("topic") == topic)
                .select("partition", "offset",
                        F.coalesce(decode_utf8("value"), F.lit("null")).alias("text")))

    def handle(batch: DataFrame, epoch: int) -> None:
        rows.write(batch, epoch)
        written = rows.read(spark).where(F.col("epoch") == epoch)
        text.write(written.select("text"), epoch)
        positions.write(written.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
                        .select(F.lit(consumer).alias("consumer"), F.lit(topic).alias("topic"),
                                "partition", "next_offset",
                                F.localtimestamp().alias("saved_at")), epoch)
        if on_epoch:
            on_epoch(epoch)

    return start_foreach(archived, handle, f"{out_dir}/checkpoint", "append", trigger)


def topic_stream_archive(spark: SparkSession, source: str, out_dir: str, topic: str = "wordfeed",
                         on_epoch: EpochHook | None = None) -> DataFrame:
    messages = stream_table(spark, source, "topic_messages")
    run_available(start_topic_archive(messages, out_dir, topic, on_epoch=on_epoch))
    return EpochLog(f"{out_dir}/rows", ARCHIVE_DDL).read(spark).drop("epoch")
