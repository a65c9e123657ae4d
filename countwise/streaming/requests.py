"""Requests arriving as a stream, answered against committed word totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from countwise.operators.lookup import lookup_responses
from countwise.sources.tables import stream_table
from countwise.streaming.epochs import EpochHook, EpochLog, run_available, start_foreach

RESPONSES_DDL = "request_id BIGINT, args STRING, response STRING"


def start_stream_request_lookup(requests: DataFrame, totals_path: str, out_dir: str,
                                on_epoch: EpochHook | None = None,
                                trigger: dict | None = None) -> StreamingQuery:
    """Answer each micro-batch of requests from the totals committed at
    ``totals_path`` (re-read every micro-batch, so fresh totals are seen)."""
    out = EpochLog(f"{out_dir}/responses", RESPONSES_DDL)

    def handle(batch: DataFrame, epoch: int) -> None:
        totals = batch.sparkSession.read.parquet(totals_path)
        out.write(lookup_responses(batch, totals), epoch)
        if on_epoch:
            on_epoch(epoch)

    return start_foreach(requests, handle, f"{out_dir}/checkpoint", "append", trigger)


def stream_request_lookup(spark: SparkSession, source: str, out_dir: str, totals_path: str,
                          on_epoch: EpochHook | None = None) -> DataFrame:
    """Answer the requests that are new at ``source`` and return all responses so far."""
    requests = stream_table(spark, source, "lookup_requests")
    run_available(start_stream_request_lookup(requests, totals_path, out_dir, on_epoch))
    return EpochLog(f"{out_dir}/responses", RESPONSES_DDL).read(spark).drop("epoch")
