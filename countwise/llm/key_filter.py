"""Bloom filters over 64-bit keys, built and probed with DataFrame functions.

A filter is a small table of 64-bit words: ``word`` (its number) and ``mask`` (its
bits). A key sets two bits of one word. ``FILTER_BITS`` bounds the table at one row
per 64 bits, whatever the input, so it can be broadcast. Beyond about that many keys
the filter fills up and lets more keys through; callers check what it lets through,
so their results never depend on its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 26


def _word(key: Column) -> Column:
    return F.pmod(key, F.lit(FILTER_BITS // 64))


def _bits(key: Column) -> tuple[Column, Column]:
    """Two different bit numbers from 0 to 63, from the upper half of the key."""
    first = F.shiftrightunsigned(key, 58)
    step = F.pmod(F.shiftrightunsigned(key, 40), F.lit(63)) + 1
    return first, F.pmod(first + step, F.lit(64))


def key_filter(keys: DataFrame, key: str, least: int = 1) -> DataFrame:
    """The filter of the keys whose bits are hit at least ``least`` times.

    With ``least=2`` it holds every key that occurs twice, and a few others. Hits are
    summed per bit before they are shuffled.
    """
    hits = keys.where(F.col(key).isNotNull()).select(
        _word(F.col(key)).alias("word"), F.explode(F.array(*_bits(F.col(key)))).alias("bit"))
    hits = hits.groupBy("word", "bit").count().where(F.col("count") >= least)
    return hits.groupBy("word").agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit AS INT))")).alias("mask"))


def flag_members(rows: DataFrame, key: str, members: DataFrame, flag: str) -> DataFrame:
    """``rows`` with a boolean ``flag``: true for every key in the filter, seldom for others."""
    words = F.broadcast(members.select(F.col("word").alias("__word"), F.col("mask").alias("__mask")))
    first, second = _bits(F.col(key))
    hit = F.expr("coalesce(bit_get(__mask, __first) + bit_get(__mask, __second) = 2, false)")
    return (rows.withColumns({"__first": first.cast("int"), "__second": second.cast("int")})
            .join(words, _word(F.col(key)) == F.col("__word"), "left")
            .withColumn(flag, hit).drop("__word", "__mask", "__first", "__second"))
