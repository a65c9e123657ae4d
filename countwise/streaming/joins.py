"""Batch-scoped joins of two streams, with the state of finished batches released.

Both sides carry the batch id as an event time (one second per batch) with a
one-batch watermark delay. The time is part of the join key, so Spark drops a
side's buffered rows once both streams have moved past their batch. Batches
must arrive in order on each stream; the two streams need not be aligned,
since the watermark follows the slower one. A row that comes after its batch was released
is never passed over silently: the job fails, or lists such rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.operators.relational import JOINED_COLUMNS, export_columns, prefix_filter
from countwise.sources.tables import stream_table
from countwise.streaming.epochs import EpochHook, EpochLog, TextEpochLog, run_available, start_foreach

# Event time of batch 0 in seconds; leaves room for a billion negative ids.
FIRST_BATCH_SECOND = 1_000_000_000

JOINED_DDL = ("batch_id BIGINT, record_id BIGINT, sex_id STRING, user_id STRING, name STRING, "
              "tel STRING, sex STRING")
EXPORT_DDL = JOINED_DDL + ", money STRING, line STRING"
LATE_DDL = "stream STRING, batch_id BIGINT, record_id BIGINT, sex_id STRING, behind BIGINT"
LATE_COLUMNS = ["stream", "batch_id", "record_id", "sex_id", "behind"]


def batch_time(stream: DataFrame, delay: str = "1 second") -> DataFrame:
    """The stream with its batch id as event time, after FIRST_BATCH_SECOND.

    A stream's watermark starts at the epoch and a row at or below it counts as
    late, so batch 0 must lie above it.
    """
    return stream.withColumn("_batch_time", F.timestamp_seconds(F.col("batch_id") + FIRST_BATCH_SECOND)).withWatermark(
        "_batch_time", delay)


def stream_user_code_join(users: DataFrame, codes: DataFrame, delay: str = "1 second") -> DataFrame:
    u = batch_time(users, delay).alias("u")
    c = batch_time(codes.select("batch_id", "sex_id", "sex"), delay).alias("c")
    joined = u.join(c, (F.col("u.batch_id") == F.col("c.batch_id"))
                    & (F.col("u.sex_id") == F.col("c.sex_id"))
                    & (F.col("u._batch_time") == F.col("c._batch_time")))
    return joined.select(*[F.col(f"u.{c}") for c in JOINED_COLUMNS if c != "sex"], F.col("c.sex"))


class LateRows(RuntimeError):
    """Rows arrived after the state of their batch was released, so they could not be joined."""


def dropped_rows(query: StreamingQuery) -> int:
    """How many rows the query's latest micro-batches dropped because they came too late."""
    return sum(operator["numRowsDroppedByWatermark"]
               for progress in query.recentProgress for operator in progress["stateOperators"])


def _too_late(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Rows of one batch if the watermark has passed it, with the number of batches they are behind."""
    newest = state.getCurrentWatermarkMs() // 1000 - FIRST_BATCH_SECOND
    if key[0] <= newest:
        for rows in parts:
            yield rows.assign(behind=newest - key[0] + 1)[LATE_COLUMNS]


def late_rows(users: DataFrame, codes: DataFrame, delay: str = "1 second") -> DataFrame:
    """The rows of both streams that :func:`stream_user_code_join` drops in the same query."""
    rows = [batch_time(stream, delay).select(
        F.lit(name).alias("stream"), "batch_id", record_id.alias("record_id"), "sex_id", "_batch_time")
        for name, stream, record_id in (("users", users, F.col("record_id")),
                                        ("codes", codes, F.lit(None).cast("long")))]
    return rows[0].unionByName(rows[1]).groupBy("batch_id").applyInPandasWithState(
        _too_late, LATE_DDL, "unused int", "append", "NoTimeout")


def start_stream_join(users: DataFrame, codes: DataFrame, out_dir: str, prefix: str | None = None,
                      export: bool = False, on_epoch: EpochHook | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Join the streams into ``<out_dir>/rows``; with ``export`` also append the
    lines to ``<out_dir>/lines`` as text. ``prefix`` filters users by tel."""
    if prefix is not None:
        users = prefix_filter(users, "tel", prefix)
    joined = stream_user_code_join(users, codes).select(*JOINED_COLUMNS)
    if export:
        joined = export_columns(joined)
    rows = EpochLog(f"{out_dir}/rows", EXPORT_DDL if export else JOINED_DDL)
    lines = TextEpochLog(f"{out_dir}/lines")

    def handle(batch: DataFrame, epoch: int) -> None:
        rows.write(batch, epoch)
        if export:
            lines.write(rows.read(batch.sparkSession).where(F.col("epoch") == epoch).select("line"), epoch)
        if on_epoch:
            on_epoch(epoch)

    return start_foreach(joined, handle, f"{out_dir}/checkpoint", "append", trigger)


def stream_join(spark: SparkSession, users_source: str, codes_source: str, out_dir: str,
                prefix: str | None = None, export: bool = False, on_epoch: EpochHook | None = None) -> DataFrame:
    """Join everything new and return all joined rows; a row that came too late raises LateRows."""
    users, codes = (stream_table(spark, users_source, "user_records"), stream_table(spark, codes_source, "code_records"))
    query = start_stream_join(users, codes, out_dir, prefix, export, on_epoch)
    run_available(query)
    if dropped := dropped_rows(query):
        raise LateRows(f"{dropped} rows came after their batch was finished; stream_join_late_rows lists such rows")
    return EpochLog(f"{out_dir}/rows", EXPORT_DDL if export else JOINED_DDL).read(spark).drop("epoch")


def stream_join_late_rows(spark: SparkSession, users_source: str, codes_source: str, out_dir: str,
                          on_epoch: EpochHook | None = None) -> DataFrame:
    """Join everything new into ``<out_dir>/rows`` and return all rows so far that came too late for it.

    One query does both, so both see the same watermark. A late row has its stream, batch,
    record and code, and ``behind``: how many batches earlier it would have been in time.
    """
    users, codes = (stream_table(spark, users_source, "user_records"), stream_table(spark, codes_source, "code_records"))
    both = stream_user_code_join(users, codes).unionByName(late_rows(users, codes), allowMissingColumns=True)
    log = EpochLog(f"{out_dir}/rows", f"{JOINED_DDL}, stream STRING, behind BIGINT")

    def handle(batch: DataFrame, epoch: int) -> None:
        log.write(batch, epoch)
        if on_epoch:
            on_epoch(epoch)

    run_available(start_foreach(both, handle, f"{out_dir}/checkpoint"))
    return log.read(spark).where("stream IS NOT NULL").select(*LATE_COLUMNS)
