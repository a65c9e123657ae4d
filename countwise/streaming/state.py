"""Keyed totals that live in a stream's own checkpointed state and are read from there."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.streaming.epochs import EpochHook, start_foreach


def start_totals(totals: DataFrame, out_dir: str, on_epoch: EpochHook | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep ``totals``, a streaming aggregate, up to date under ``<out_dir>/checkpoint``.

    Nothing is written but the state itself: a micro-batch updates the keys it holds, so
    its cost does not depend on how many came before.
    """
    def handle(changed: DataFrame, epoch: int) -> None:
        changed.write.format("noop").mode("overwrite").save()
        if on_epoch:
            on_epoch(epoch)

    return start_foreach(totals, handle, f"{out_dir}/checkpoint", "update", trigger)


def stored_totals(spark: SparkSession, out_dir: str, key: str = "word", value: str = "count") -> DataFrame:
    """(key, value) of the aggregate kept under ``out_dir``, as of its last finished micro-batch."""
    checkpoint = f"{out_dir}/checkpoint"
    aggregate = (spark.read.format("state-metadata").load(checkpoint)
                 .where("operatorName = 'stateStoreSave'").select("operatorId").first())
    state = spark.read.format("statestore").option("operatorId", aggregate.operatorId).load(checkpoint)
    kept = state.schema["value"].dataType.fieldNames()[0]
    return state.select(F.col("key")[key].alias(key), F.col("value")[kept].cast("long").alias(value))
