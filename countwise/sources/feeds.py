"""Feeds that replay or number their input: repeat a table, resend it as
numbered batches, or cut it into consecutive fixed-size batches."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeat_feed(df: DataFrame, copies: int = 3, copy_col: str = "copy") -> DataFrame:
    """Every row ``copies`` times, numbered 1..copies; 0 copies gives no rows."""
    if copies <= 0:
        return df.withColumn(copy_col, F.lit(0)).where(F.lit(False))
    return df.withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.lit(copies))))


def repeat_batches(df: DataFrame, batches: int = 9, batch_col: str = "batch_id") -> DataFrame:
    """The whole input resent as each of ``batches`` batches numbered from 1.

    The rows of a batch depend only on its number, so a retried batch carries
    the same rows.
    """
    if batches <= 0:
        return df.withColumn(batch_col, F.lit(0).cast("bigint")).where(F.lit(False))
    ids = F.sequence(F.lit(1).cast("bigint"), F.lit(batches).cast("bigint"))
    return df.withColumn(batch_col, F.explode(ids))


def order_buckets(df: DataFrame, order_col: str, buckets: int | None = None,
                  bucket_col: str = "_bucket", bounds_from: DataFrame | None = None) -> DataFrame:
    """Tag rows with a bucket number that never decreases along ``order_col``.

    Bucket bounds are approximate quantiles, so buckets hold about equally many
    rows however the values are spread. There are as many buckets as shuffle
    partitions unless ``buckets`` says otherwise, so the bounds, which pass
    through the driver, do not grow with the rows. Nulls come before all values,
    as in Spark's ascending order. ``bounds_from`` is a cheaper frame whose
    ``order_col`` is spread alike; the bounds are then taken from it.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = (df if bounds_from is None else bounds_from).approxQuantile(order_col, [i / n for i in range(1, n)] or [0.5], 1.0 / (4 * n))
    splits = [float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    tmp = "_order_as_double"
    tagged = Bucketizer(splits=splits, inputCol=tmp, outputCol=bucket_col, handleInvalid="keep").transform(
        df.withColumn(tmp, F.col(order_col).cast("double")))
    number = F.when(F.col(tmp).isNotNull(), F.col(bucket_col).cast("int"))
    return tagged.withColumn(bucket_col, F.coalesce(number, F.lit(-1))).drop(tmp)


def rank_by(df: DataFrame, order_col: str, rank_col: str = "rank", buckets: int | None = None) -> DataFrame:
    """1-based rank of every row by a unique column, computed in parallel.

    A global ``row_number`` would sort every row in one task. Instead rows are
    cut into ordered buckets, ranked inside each bucket, and shifted by the
    sizes of the buckets before them. The bucket-size table has one row per
    bucket, so broadcasting it is safe. Bucket bounds are a deterministic
    function of the data, so a recomputed task gets the same ranks.
    """
    tagged = order_buckets(df, order_col, buckets)
    local = tagged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col)))
    sizes = tagged.groupBy("_bucket").count()
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_off"))
    return (local.join(F.broadcast(offsets), "_bucket")
            .withColumn(rank_col, (F.col("_local") + F.col("_off")).cast("bigint"))
            .drop("_bucket", "_local", "_off"))


def fixed_batches(df: DataFrame, order_col: str = "ordinal", size: int = 3,
                  batch_col: str = "batch_id", first_rank: int | None = None,
                  buckets: int | None = None) -> DataFrame:
    """Consecutive batches of ``size`` rows in ``order_col`` order, numbered from 1.

    The row at 1-based rank r goes to batch ``(r - 1) div size + 1``; numbering
    follows rank, so gaps in the order column do not matter. ``first_rank``
    shifts the ranks, which lets a stream continue the numbering of the rows
    that came before.
    """
    ranked = rank_by(df, order_col, "_rank", buckets)
    shift = int(first_rank or 0)
    batch = F.expr(f"(_rank + {shift} - 1) div {int(size)} + 1")
    return ranked.withColumn(batch_col, batch.cast("bigint")).drop("_rank")
