"""Replaying stored tables as streams: rows are appended to a feed in order, and the job
catches up after each append, so its totals, numbering and joins must carry over."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.sources.tables import read_table


def _order_value(df: DataFrame, order: str) -> Column:
    """The order expression as a whole number that sorts alike; timestamps become microseconds."""
    value = F.expr(order)
    if df.select(value).schema[0].dataType.typeName().startswith("timestamp"):
        return F.unix_micros(value.cast("timestamp"))
    return value


def ordered_ranges(df: DataFrame, order: str, ranges: int) -> Iterator[DataFrame]:
    """``df`` cut into ``ranges`` parts of about equal size that follow each other in order.

    Equal values stay together, nulls come first, and a part can be empty.
    """
    if ranges == 1:
        yield df
        return
    value = _order_value(df, order)
    cuts = df.select(value.alias("value")).approxQuantile("value", [i / ranges for i in range(1, ranges)], 0.01)
    cuts = [int(cut) for cut in cuts] or [0] * (ranges - 1)  # no rows, no cuts
    yield df.where((value <= cuts[0]) | value.isNull())
    for low, high in zip(cuts, cuts[1:]):
        yield df.where((value > low) & (value <= high))
    yield df.where(value > cuts[-1])


class StopOnce:
    """Makes a stream fail once, right after a micro-batch has written its output."""

    def __init__(self) -> None:
        self.stopped = False

    def __call__(self, epoch: int) -> None:
        if not self.stopped:
            self.stopped = True
            raise RuntimeError("stopped on purpose after a micro-batch was written")


def replay_tables(spark: SparkSession, tables_dir: str, orders: dict[str, str], out_dir: str,
                  job: Callable[..., DataFrame], appends: int = 4, rehearse_failure: bool = False) -> DataFrame:
    """Run a resumable stream job over stored tables that arrive bit by bit.

    ``orders`` names each table and the column or expression it is delivered by. ``job`` gets the feeds'
    paths, works off what is new there and returns its result so far. It is called after
    every append, so each call is a restart from saved progress. With ``rehearse_failure``
    the first call also fails half-way (through the job's ``on_epoch``) and is repeated.
    """
    feeds = {name: f"{out_dir}/feed_{name}" for name in orders}
    parts = [ordered_ranges(read_table(spark, tables_dir, name), order, appends) for name, order in orders.items()]
    for nth, arrived in enumerate(zip(*parts)):
        for path, rows in zip(feeds.values(), arrived):
            rows.write.mode("append").parquet(path)
        if rehearse_failure and nth == 0:
            stop = StopOnce()
            try:
                job(*feeds.values(), on_epoch=stop)
            except StreamingQueryException:
                if not stop.stopped:
                    raise
        result = job(*feeds.values())
    return result
