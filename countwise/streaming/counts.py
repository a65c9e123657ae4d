"""Streaming word counts: cumulative totals, the restartable word=count report, running
counts, and greatest-count reports. All totals live in the streams' own state."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.functions.text import decode_utf8, tokens
from countwise.operators.counts import split_words
from countwise.sinks.text import read_report, write_report
from countwise.sources.tables import stream_table
from countwise.streaming.epochs import EpochHook, EpochLog, run_available, start_foreach
from countwise.streaming.state import start_totals, stored_totals
from countwise.streaming.topic import first_deliveries

RUNNING_DDL = "word STRING, count BIGINT"


def start_stream_keyed_count(lines: DataFrame, out_dir: str, on_epoch: EpochHook | None = None,
                             trigger: dict | None = None) -> StreamingQuery:
    """Running totals per word, readable with ``stored_totals(spark, out_dir)`` after every micro-batch."""
    counts = split_words(lines, keep=[]).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return start_totals(counts, out_dir, on_epoch, trigger)


def stream_keyed_count(spark: SparkSession, source: str, out_dir: str, on_epoch: EpochHook | None = None) -> DataFrame:
    """Run over everything new at ``source`` and return the totals so far.

    Calling it again with the same ``out_dir`` resumes from the saved progress.
    """
    run_available(start_stream_keyed_count(stream_table(spark, source, "sentence_lines"), out_dir, on_epoch))
    return stored_totals(spark, out_dir)


def reliable_word_count(spark: SparkSession, source: str, out_dir: str, on_epoch: EpochHook | None = None) -> DataFrame:
    """Streaming word count that survives failures: progress and state are checkpointed, and
    once the input is consumed ``<out_dir>/report`` is rewritten with the totals so far."""
    write_report(stream_keyed_count(spark, source, out_dir, on_epoch), f"{out_dir}/report")
    return read_report(spark, f"{out_dir}/report")


def _count_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of each word in every slice (an Arrow batch) of the input."""
    for batch in batches:
        words, counts = pc.value_counts(batch.column("word")).flatten()
        yield pa.RecordBatch.from_arrays([words, counts], ["word", "n"])


def _number_slices(key: tuple, slices: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The number of tokens of each word before each slice; the state holds the totals of the slot's words."""
    totals = dict(zip(*state.get)) if state.exists else {}
    for rows in slices:
        before = []
        for word, n in zip(rows["word"], rows["n"].tolist()):
            before.append(totals.get(word, 0))
            totals[word] = before[-1] + n
        yield pd.DataFrame({"word": rows["word"], "before": before, "n": rows["n"]})
    state.update((list(totals), list(totals.values())))


def start_stream_running_count(lines: DataFrame, out_dir: str, on_epoch: EpochHook | None = None,
                               trigger: dict | None = None, slots: int = 1024) -> StreamingQuery:
    """One (word, count so far) row per token, counts continuing across micro-batches;
    keys never expire.

    Tokens are counted in slices first. Per slice and word one row reaches the state, which
    answers with the count so far; the rows per token are made after that, in parallel. So
    a very frequent word costs the state no more than one row per slice.

    Words share ``slots`` entries of state by hash, since one call for each word would take
    far longer than its addition. Choose a number that leaves some thousand words to a slot,
    and keep it for as long as the checkpoint is used.
    """
    out = EpochLog(f"{out_dir}/counts", RUNNING_DDL)
    numbered = (split_words(lines, keep=[]).mapInArrow(_count_in_slices, "word string, n long")
                .withColumn("slot", F.pmod(F.xxhash64("word"), F.lit(slots))).groupBy("slot")
                .applyInPandasWithState(_number_slices, "word string, before long, n long",
                                        "words array<string>, totals array<long>", "append", "NoTimeout"))

    def handle(slices: DataFrame, epoch: int) -> None:
        parts = int(slices.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out.write(slices.repartition(parts).select(
            "word", F.explode(F.sequence(F.col("before") + 1, F.col("before") + F.col("n"))).alias("count")), epoch)
        if on_epoch:
            on_epoch(epoch)

    return start_foreach(numbered, handle, f"{out_dir}/checkpoint", "append", trigger)


def stream_running_count(spark: SparkSession, source: str, out_dir: str,
                         on_epoch: EpochHook | None = None) -> DataFrame:
    run_available(start_stream_running_count(stream_table(spark, source, "sentence_lines"), out_dir, on_epoch))
    return EpochLog(f"{out_dir}/counts", RUNNING_DDL).read(spark).select("word", "count")


def start_update_stream_report(updates: DataFrame, out_dir: str, on_epoch: EpochHook | None = None,
                               trigger: dict | None = None) -> StreamingQuery:
    """Greatest positive count per word, with the ``word=count`` report at
    ``<out_dir>/report`` rewritten after each micro-batch."""
    maxima = updates.where(F.col("count") > 0).groupBy("word").agg(F.max("count").alias("count"))

    def handle(totals: DataFrame, epoch: int) -> None:
        write_report(totals, f"{out_dir}/report")
        if on_epoch:
            on_epoch(epoch)

    return start_foreach(maxima, handle, f"{out_dir}/checkpoint", "complete", trigger)


def update_stream_report(spark: SparkSession, source: str, out_dir: str,
                         on_epoch: EpochHook | None = None) -> DataFrame:
    run_available(start_update_stream_report(stream_table(spark, source, "count_updates"), out_dir, on_epoch))
    return stored_totals(spark, out_dir)


def start_stream_topic_word_count(messages: DataFrame, out_dir: str, topic: str = "wordfeed",
                                  on_epoch: EpochHook | None = None,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Word totals of one topic's payloads, redelivered messages counted once."""
    words = (first_deliveries(messages.where(F.col("topic") == topic))
             .select(F.explode(tokens(decode_utf8("value"))).alias("word"))
             .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    return start_totals(words, out_dir, on_epoch, trigger)


def stream_topic_word_count(spark: SparkSession, source: str, out_dir: str,
                            on_epoch: EpochHook | None = None) -> DataFrame:
    messages = stream_table(spark, source, "topic_messages")
    run_available(start_stream_topic_word_count(messages, out_dir, on_epoch=on_epoch))
    return stored_totals(spark, out_dir)
