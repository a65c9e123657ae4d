import inspect

from countwise import cli


def test_every_job_takes_a_tables_folder():
    for name, fn in cli.JOBS.items():
        params = list(inspect.signature(fn).parameters)
        assert params[:2] == ["spark", "tables_dir"], name


def test_cli_writes_the_result(spark, sf001, scratch):
    cli.main(["keyed_count", sf001, "--out", f"{scratch}/result"])
    got = spark.read.parquet(f"{scratch}/result")
    assert got.columns == ["word", "count"] and got.count() > 0
    cli.main(["word_count_report", sf001, "--out", f"{scratch}/r2", "--work", f"{scratch}/work"])
    assert spark.read.option("lineSep", "\x1e").text(f"{scratch}/work/word_count_report/report").count() \
        == spark.read.parquet(f"{scratch}/r2").count()
