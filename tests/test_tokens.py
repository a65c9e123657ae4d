from pathlib import Path

from pyspark.sql import functions as F

from countwise.functions.text import decode_utf8, tap_line, tokens
from countwise.operators.counts import split_words, split_words_indexed, token_rows
from countwise.operators.custom import flat_map

EDGE_CASES = [
    ("", [""]),
    (" ", []),
    (" a", ["", "a"]),
    ("a  a", ["a", "", "a"]),
    ("a a  ", ["a", "a"]),
    ("a \n", ["a", "\n"]),
    ("a\ta", ["a\ta"]),
    ("A a.", ["A", "a."]),
    ("a b c", ["a b", "c"]),
    ("x = y", ["x", "=", "y"]),
]


def test_tokenizer_matches_java_split(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(EDGE_CASES)] + [(99, None)],
                               "line_id long, sentence string")
    got = {r.line_id: r.t for r in df.select("line_id", tokens("sentence").alias("t")).collect()}
    for i, (_, want) in enumerate(EDGE_CASES):
        assert got[i] == want, (EDGE_CASES[i], got[i])
    assert got[99] is None


def test_split_rows_and_positions(spark):
    df = spark.createDataFrame([(1, "the cow jumped over the moon"), (2, None), (3, " "), (4, "")],
                               "line_id long, sentence string")
    rows = split_words_indexed(df).orderBy("line_id", "index").collect()
    assert [(r["line_id"], r["index"], r["word"]) for r in rows] == [
        (1, 0, "the"), (1, 1, "cow"), (1, 2, "jumped"), (1, 3, "over"), (1, 4, "the"),
        (1, 5, "moon"), (4, 0, "")]
    assert split_words(df).count() == 7
    assert dict(split_words_indexed(df).dtypes)["index"] == "int"
    assert token_rows(df).columns == ["line_id", "sentence", "word"]


def test_utf8_decoding_replaces_bad_bytes(spark):
    # deliberately corrupted byte strings, made up for the test
    cases = [b"hi", b"\xc3\xa9", b"a\xff", b"", b"\xef\xbb\xbfA", b"\xe2\x82", b"\xed\xa0\x80",
             b"\xf4\x90\x80\x80", b"\xe0\x80\x8fA", None]
    df = spark.createDataFrame([(c,) for c in cases], "b binary")
    got = [r.t for r in df.select(decode_utf8("b").alias("t")).collect()]
    assert got == [None if c is None else c.decode("utf-8", "replace") for c in cases]


def test_tap_line_format(spark):
    df = spark.createDataFrame([("1", "Jack", None)], "sexId string, name string, tel string")
    line = df.select(tap_line(["sexId", "name", "tel"]).alias("l")).first().l
    assert line == "{sexId =1, name=Jack, tel=null}"
    assert df.select(F.length(tap_line(["sexId"])).alias("n")).first().n == len("{sexId =1}")


def _java_split_on_space(s: str) -> list[str]:
    """Java's String.split(" "): no match gives the string itself; otherwise
    split on every space and drop the trailing empty strings."""
    if " " not in s:
        return [s]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_tokenizer_on_every_short_string(spark):
    import itertools

    alphabet = ["a", " ", "\n", "\t", "\u00a0"]
    texts = ["".join(p) for n in range(6) for p in itertools.product(alphabet, repeat=n)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, s string")
    got = {r.i: r.t for r in df.select("i", tokens("s").alias("t")).collect()}
    bad = [(texts[i], got[i]) for i in range(len(texts)) if got[i] != _java_split_on_space(texts[i])]
    assert len(texts) == 3906 and not bad, bad[:5]


def test_rows_that_repeat_their_line_are_stored_compactly(spark, scratch):
    # 20,000 different lines of 80 tokens in one partition: 3.2 MB of text, 250 MB of rows
    lines = spark.range(0, 20_000, 1, 1).select(F.expr(
        "rtrim(regexp_replace(substring(concat(sha2(string(id), 256), sha2(string(-id), 256)), 1, 80), '(.)', '$1 '))")
        .alias("sentence"))
    rows = {"tokens": token_rows(lines), "mapped": flat_map(lines, F.expr(
        "transform(split(sentence, ' '), word -> struct(word))"))}
    for name, df in rows.items():
        df.write.parquet(f"{scratch}/{name}")
        assert spark.read.parquet(f"{scratch}/{name}").count() == 1_600_000
        assert sum(f.stat().st_size for f in Path(scratch, name).glob("*.parquet")) < 2 * 3_200_000
