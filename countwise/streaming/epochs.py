"""Per-epoch outputs of stream jobs.

A micro-batch writes its rows under ``epoch=<id>`` with overwrite. Spark
reruns a failed micro-batch under the same id and the same input offsets, so
the rerun replaces its own earlier, partial output: writes are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from countwise.sinks.text import read_records, write_records

EpochHook = Callable[[int], None]


# What Spark reports when a table has no files yet.
NOTHING_YET = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], StructType.fromDDL(ddl))


def read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Parquet at ``path``, or an empty frame of schema ``ddl`` if nothing is there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in NOTHING_YET:
            raise
        return _empty(spark, ddl)


class EpochLog:
    """Rows of each micro-batch kept under ``<path>/epoch=<id>``."""

    def __init__(self, path: str, ddl: str):
        self.path = path.rstrip("/")
        self.ddl = ddl

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/epoch={int(epoch)}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows with their ``epoch``; with ``before`` only earlier epochs."""
        df = read_or_empty(spark, self.path, f"{self.ddl}, epoch INT")
        if before is not None:
            df = df.where(F.col("epoch") < F.lit(int(before)))
        return df


class TextEpochLog:
    """Text records of each micro-batch under ``<path>/epoch=<id>``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, lines: DataFrame, epoch: int) -> None:
        write_records(lines, f"{self.path}/epoch={int(epoch)}")

    def read(self, spark: SparkSession) -> DataFrame:
        try:
            return read_records(spark, self.path)
        except AnalysisException as error:
            if error.getCondition() not in NOTHING_YET:
                raise
            return _empty(spark, "value STRING, epoch INT")


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger; failures raise."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_foreach(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", trigger: dict | None = None,
                  name: str | None = None) -> StreamingQuery:
    """Start ``stream`` with ``handler`` called on every micro-batch.

    The default trigger processes everything available and stops; pass e.g.
    ``{"processingTime": "1 minute"}`` to keep running.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()
