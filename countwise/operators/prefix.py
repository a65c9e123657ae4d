"""Running sums and maxima per key that stay parallel when one key holds most rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


AGGREGATES = {"sum": F.sum, "max": F.max}


def running_sum(df: DataFrame, keys: list[str], order_cols: list[str], value: str | Column,
                out_col: str, bucket_col: str | None = None, agg: str = "sum",
                exclusive: bool = False, partitions: int | None = None) -> DataFrame:
    """Running sum (or max, with ``agg="max"``) of ``value`` per key, in
    ``order_cols`` order; inclusive of the row itself unless ``exclusive``.

    A plain window sorts all rows of a key in one task, so a key holding a
    third of the data would stall the job. With ``bucket_col`` (a number that
    never decreases along the order) each key is split into (key, bucket)
    windows, the bucket totals are summed over the buckets before (a table with
    one row per key and bucket), and the two are joined back. Without it a
    plain window is used, which suits inputs small enough for one task per key.
    ``partitions`` deals the (key, bucket) windows out to more tasks than usual.
    """
    fn = AGGREGATES[agg]
    val = F.col(value) if isinstance(value, str) else value
    order = [F.col(c) for c in order_cols]
    end = -1 if exclusive else Window.currentRow
    if bucket_col is None:
        w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        running = fn(val).over(w)
        return df.withColumn(out_col, F.coalesce(running, F.lit(0)) if agg == "sum" else running)
    part = keys + [bucket_col]
    w_local = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    dealt = df.repartition(partitions, *part) if partitions else df
    local = dealt.withColumn("_local_sum", fn(val).over(w_local))
    totals = df.groupBy(*part).agg(fn(val).alias("_bucket_sum"))
    w_prev = Window.partitionBy(*keys).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1)
    offset = fn("_bucket_sum").over(w_prev)
    offsets = totals.select(*part, (F.coalesce(offset, F.lit(0)) if agg == "sum" else offset)
                            .alias("_offset"))
    offsets = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in part], "_offset")
    # Null keys are keys too. Columns without nulls are compared plainly, which lets the
    # join use the windows' shuffle again.
    cond = reduce(lambda a, b: a & b, [
        local[c].eqNullSafe(offsets[f"_o_{c}"]) if df.schema[c].nullable else local[c] == offsets[f"_o_{c}"]
        for c in part])
    joined = local.join(offsets, cond, "inner")
    if agg == "sum":
        combined = F.coalesce(F.col("_local_sum"), F.lit(0)) + F.col("_offset")
    else:
        combined = F.greatest(F.col("_local_sum"), F.col("_offset"))
    return (joined.withColumn(out_col, combined)
            .drop("_local_sum", "_offset", *[f"_o_{c}" for c in part]))
