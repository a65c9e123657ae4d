"""Streams cut into fixed batches: numbering that continues across
micro-batches and restarts, per-batch word counts persisted idempotently, and
a hand-off of each micro-batch to caller code."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.operators.counts import batch_word_counts
from countwise.sinks.batches import add_batch_parts, read_batches, write_audit
from countwise.sources.feeds import fixed_batches
from countwise.sources.tables import stream_table
from countwise.streaming.epochs import EpochHook, EpochLog, read_or_empty, run_available, start_foreach

NUMBERED_DDL = "line_id BIGINT, ordinal BIGINT, batch_id BIGINT"
PARTS_DDL = "batch_id BIGINT, word STRING, count BIGINT"


def _numbering(out_dir: str) -> EpochLog:
    return EpochLog(f"{out_dir}/progress", "rows BIGINT")


def number_micro_batch(batch: DataFrame, progress: EpochLog, epoch: int, size: int) -> DataFrame:
    """Rows of one micro-batch numbered into batches of ``size``, continuing
    after the rows of all earlier epochs (their counts are kept per epoch).
    Rows arrive in ordinal order, so this micro-batch's rows follow theirs."""
    spark = batch.sparkSession
    seen = progress.read(spark, before=epoch).agg(F.sum("rows")).first()[0] or 0
    return fixed_batches(batch, "ordinal", size, first_rank=int(seen))


def start_stream_fixed_batches(lines: DataFrame, out_dir: str, size: int = 3,
                               on_epoch: EpochHook | None = None,
                               trigger: dict | None = None) -> StreamingQuery:
    """(line_id, ordinal, batch_id) for lines arriving in ordinal order, the
    numbering continuing across micro-batches and restarts: each epoch records
    how many rows it numbered, and the next epoch starts after their sum."""
    spark = lines.sparkSession
    out = EpochLog(f"{out_dir}/batches", NUMBERED_DDL)
    progress = _numbering(out_dir)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.select("line_id", "ordinal").persist()
        out.write(number_micro_batch(batch, progress, epoch, size), epoch)
        progress.write(spark.createDataFrame([(batch.count(),)], "rows BIGINT"), epoch)
        batch.unpersist()
        if on_epoch:
            on_epoch(epoch)

    return start_foreach(lines, handle, f"{out_dir}/checkpoint", "append", trigger)


def stream_fixed_batches(spark: SparkSession, source: str, out_dir: str, size: int = 3,
                         on_epoch: EpochHook | None = None) -> DataFrame:
    lines = stream_table(spark, source, "sentence_lines")
    run_available(start_stream_fixed_batches(lines, out_dir, size, on_epoch))
    return EpochLog(f"{out_dir}/batches", NUMBERED_DDL).read(spark).drop("epoch")


def start_resumable_batch_word_count(lines: DataFrame, out_dir: str, size: int = 3,
                                     on_epoch: EpochHook | None = None,
                                     trigger: dict | None = None) -> StreamingQuery:
    """Per-batch word counts of each micro-batch, written idempotently per
    epoch. A batch spanning micro-batches leaves one part per epoch; parts are
    summed when the counts are read."""
    spark = lines.sparkSession
    parts = EpochLog(f"{out_dir}/parts", PARTS_DDL)
    progress = _numbering(out_dir)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.select("ordinal", "sentence").persist()
        numbered = number_micro_batch(batch, progress, epoch, size)
        parts.write(batch_word_counts(numbered), epoch)
        progress.write(spark.createDataFrame([(batch.count(),)], "rows BIGINT"), epoch)
        batch.unpersist()
        if on_epoch:
            on_epoch(epoch)

    return start_foreach(lines, handle, f"{out_dir}/checkpoint", "append", trigger)


def finish_batch_word_count(spark: SparkSession, out_dir: str) -> DataFrame:
    """Sum the parts per (batch, word), persist them under their batch ids
    in ``<out_dir>/counts`` and write the audit to ``<out_dir>/audit``.

    The audit is written last, so all batches in it are stored. A later call goes on from the
    last of them, which may have been incomplete; without an audit it starts anew.
    """
    parts = EpochLog(f"{out_dir}/parts", PARTS_DDL).read(spark)
    last = read_or_empty(spark, f"{out_dir}/audit", "batch_id BIGINT").agg(F.max("batch_id")).first()[0]
    add_batch_parts(parts, f"{out_dir}/counts", last)
    stored = read_batches(spark, f"{out_dir}/counts")
    write_audit(stored, f"{out_dir}/audit")
    return stored


def resumable_batch_word_count(spark: SparkSession, source: str, out_dir: str, size: int = 3,
                               on_epoch: EpochHook | None = None) -> DataFrame:
    lines = stream_table(spark, source, "sentence_lines")
    run_available(start_resumable_batch_word_count(lines, out_dir, size, on_epoch))
    return finish_batch_word_count(spark, out_dir)


def each_batch(stream: DataFrame, writer: Callable[[DataFrame, int], None], checkpoint: str,
               trigger: dict | None = None) -> StreamingQuery:
    """Hand every micro-batch and its id to ``writer``. Spark reruns a failed
    micro-batch under the same id, so ``writer`` should replace what it
    stored for that id rather than add to it."""
    return start_foreach(stream, writer, checkpoint, "append", trigger)


def epoch_folder_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A writer that stores each micro-batch as ``<path>/epoch=<id>``, replacing a rerun."""
    log = EpochLog(path, "")

    def write(batch: DataFrame, epoch: int) -> None:
        log.write(batch, epoch)

    return write


def write_each_batch(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Sentence lines at ``source`` streamed to a per-micro-batch writer;
    returns what it stored, with each row's micro-batch id in ``epoch``."""
    lines = stream_table(spark, source, "sentence_lines")
    run_available(each_batch(lines, epoch_folder_writer(f"{out_dir}/batches"), f"{out_dir}/checkpoint"))
    return spark.read.parquet(f"{out_dir}/batches")
