import pytest
from pyspark.sql import functions as F

from countwise.sinks.text import read_records, read_report, write_records, write_report


def test_records_round_trip_line_breaks(spark, scratch):
    # made up for the test: line breaks, '=' and a byte-order mark inside records
    texts = ["a\nb", "", "x\r\ny", "=", "a=b=3", "\ufeffbom", "tab\there"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    write_records(df, f"{scratch}/r")
    assert sorted(r.value for r in read_records(spark, f"{scratch}/r").collect()) == sorted(texts)
    # a byte-order mark opening every file still reads back
    boms = spark.createDataFrame([("\ufeffa",), ("\ufeffb",)], "t string").repartition(2)
    write_records(boms, f"{scratch}/bom")
    assert sorted(r.value for r in read_records(spark, f"{scratch}/bom").collect()) == ["\ufeffa", "\ufeffb"]


def test_report_parses_at_last_equals(spark, scratch):
    rows = [("a=b", 3), ("line\nbreak", 2), ("", 7), ("=", 1)]
    df = spark.createDataFrame(rows, "word string, count long")
    write_report(df, f"{scratch}/rep")
    assert sorted(tuple(r) for r in read_report(spark, f"{scratch}/rep").collect()) == sorted(rows)
    write_report(df.limit(1), f"{scratch}/rep")
    assert read_report(spark, f"{scratch}/rep").count() == 1


def test_separators_inside_records_survive(spark, scratch):
    # made up for the test: record separators, escapes and byte-order marks in every position
    texts = ["a\x1eb", "\x1f", "\x1fE", "\x1fF\x1f", "\x1e", "\ufeff\x1fB", "\x1fB", "x\ufeff\x1e\x1fFE"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    write_records(df, f"{scratch}/seps")
    assert sorted(r.value for r in read_records(spark, f"{scratch}/seps").collect()) == sorted(texts)


def test_failed_report_keeps_the_old_one(spark, scratch):
    df = spark.createDataFrame([("a", 1)], "word string, count long")
    write_report(df, f"{scratch}/kept")
    with pytest.raises(Exception):
        write_report(df.withColumn("count", F.raise_error(F.lit("failure raised by the test"))), f"{scratch}/kept")
    assert [tuple(r) for r in read_report(spark, f"{scratch}/kept").collect()] == [("a", 1)]


def test_null_key_prints_null(spark, scratch):
    df = spark.createDataFrame([(None, 4)], "word string, count long")
    write_report(df, f"{scratch}/n")
    assert read_records(spark, f"{scratch}/n").first().value == "null=4"
    assert df.select(F.lit(1)).count() == 1
