"""Keyed counts: totals, per-batch counts, maxima, running and cumulative
counts, frequent words and distinct estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.functions.sql import DUCKDB_BATCHES_OF_THREE, duck_tokens
from countwise.functions.text import tokens
from countwise.operators.prefix import running_sum
from countwise.sources.feeds import fixed_batches, order_buckets
from countwise.sources.tables import read_table


def spread(df: DataFrame) -> DataFrame:
    """Spread a frame over all cores when it has fewer input splits than cores.

    Large inputs have many splits and pass through unchanged; a small table
    stored as one row group would otherwise be tokenized by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


#: Text that one task may turn into rows which each repeat their whole line.
REPEATED_TEXT = 3 << 18


def spread_text(df: DataFrame) -> DataFrame:
    """Deal out the rows so that a task holds about REPEATED_TEXT bytes of text, if it has more.

    Rows that repeat a line for each of its tokens take hundreds of times its size. Parquet stores a
    repeated value once, as long as the different values in a file take less than 1 MB.
    """
    texts = [F.coalesce(F.octet_length(F.col(f"`{f.name}`")), F.lit(0)) for f in df.schema
             if f.dataType.typeName() in ("string", "binary")]
    size = df.agg(F.sum(sum(texts, F.lit(0).cast("bigint")))).first()[0] or 0
    parts = size // REPEATED_TEXT + 1
    return df.repartition(parts) if parts > 1 else df


# ---------------------------------------------------------------- tokens

def split_words(df: DataFrame, text_col: str = "sentence", keep: list[str] | None = None,
                word_col: str = "word") -> DataFrame:
    """One row per token: the ``keep`` columns and the word."""
    keep = ["line_id"] if keep is None else keep
    return df.select(*keep, F.explode(tokens(text_col)).alias(word_col))


def split_words_indexed(df: DataFrame, text_col: str = "sentence",
                        keep: list[str] | None = None) -> DataFrame:
    """One row per token with its position in the text, from 0."""
    keep = ["line_id"] if keep is None else keep
    return (df.select(*keep, F.posexplode(tokens(text_col)).alias("index", "word"))
            .withColumn("index", F.col("index").cast("int")))


def token_rows(df: DataFrame, text_col: str = "sentence") -> DataFrame:
    """Every input column followed by one token; rows with no token vanish."""
    return spread_text(df).select("*", F.explode(tokens(text_col)).alias("word"))


# ---------------------------------------------------------------- counts

def keyed_count(df: DataFrame, keys: list[str], count_col: str = "count") -> DataFrame:
    """Rows per key. Partial counts are combined before the shuffle, so a hot
    key costs one row per task, not one per occurrence."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))


def word_counts(lines: DataFrame, text_col: str = "sentence") -> DataFrame:
    """(word, count): the tokens of every word over all lines."""
    return keyed_count(split_words(spread(lines.select(text_col)), text_col, keep=[]), ["word"])


def batch_keyed_count(df: DataFrame, keys: list[str], batch_col: str = "batch_id") -> DataFrame:
    """Rows per key within each batch, from zero in every batch. Nulls form
    groups of their own."""
    return keyed_count(df, [batch_col, *keys])


def keyed_max(df: DataFrame, key: str = "word", value: str = "count") -> DataFrame:
    """The greatest positive value per key; stale or repeated updates do no
    harm, and keys whose values are all <= 0 do not appear."""
    return df.where(F.col(value) > 0).groupBy(key).agg(F.max(value).alias(value))


def running_count(lines: DataFrame, order_col: str = "ordinal", id_col: str = "line_id",
                  text_col: str = "sentence",
                  buckets: int | None = None) -> DataFrame:
    """For every token in feed order (line order, then position), the count of
    its word so far: 1, 2, ..., n per word.

    Lines are tagged with ordered buckets first, so a very frequent word is
    counted in many (word, bucket) windows rather than one.
    """
    tagged = order_buckets(lines.select(id_col, order_col, text_col), order_col, buckets)
    toks = spread(tagged).select(id_col, order_col, "_bucket",
                                 F.posexplode(tokens(text_col)).alias("index", "word"))
    counted = running_sum(toks, ["word"], [order_col, "index"], F.lit(1).cast("bigint"), "count",
                          "_bucket")
    return counted.select(id_col, F.col("index").cast("int").alias("index"), "word",
                          F.col("count").cast("bigint").alias("count"))


def batch_word_counts(batched: DataFrame, text_col: str = "sentence",
                      batch_col: str = "batch_id") -> DataFrame:
    """(batch_id, word, count): tokens of each word within each batch."""
    toks = split_words(batched, text_col, keep=[batch_col])
    return keyed_count(toks, [batch_col, "word"])


def cumulative_counts(batch_counts: DataFrame, batch_col: str = "batch_id",
                      batches_per_bucket: int | None = None) -> DataFrame:
    """Per (batch, word) of the input, the word's total through that batch.

    ``batches_per_bucket`` splits each word's batches into ranges so that a
    word present in every batch is summed by many tasks.
    """
    bucket = None
    df = batch_counts
    if batches_per_bucket:
        df = df.withColumn("_bucket", F.expr(f"{batch_col} div {int(batches_per_bucket)}"))
        bucket = "_bucket"
    out = running_sum(df, ["word"], [batch_col], "count", "_cum", bucket)
    return out.select(batch_col, "word", F.col("_cum").cast("bigint").alias("count"))


# ---------------------------------------------------------------- sketches

def frequent_words(words: DataFrame, support: float = 0.001) -> DataFrame:
    """(word, est_count): words making up at least ``support`` of all tokens, counted exactly."""
    counted = words.groupBy("word").agg(F.count(F.lit(1)).alias("est_count"))
    total = words.count()
    return counted.where(F.col("est_count") >= F.lit(support * total))


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values (1% relative error)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("est_distinct"))


# ---------------------------------------------------------------- next words

def next_words(lines: DataFrame, most: int = 5, text_col: str = "sentence") -> DataFrame:
    """(word, rank, next_word, count, share): the words that most often follow each word in a line.

    Pairs are counted before they are ranked, and every task keeps its best ``most`` pairs of
    a word, so a word with very many followers is no hot spot.
    """
    words = spread(lines.select(text_col)).select(tokens(text_col).alias("t")).where(F.size("t") > 1)
    pairs = words.select(F.explode(F.arrays_zip(
        F.slice("t", 1, F.size("t") - 1).alias("word"), F.slice("t", 2, F.size("t") - 1).alias("next_word"))).alias("p"))
    counted = keyed_count(pairs.select("p.word", "p.next_word"), ["word", "next_word"])
    totals = counted.groupBy("word").agg(F.sum("count").alias("pairs"))
    order = Window.partitionBy("word").orderBy(F.desc("count"), "next_word")
    best = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return best.join(totals, "word").select("word", "rank", "next_word", "count",
                                            (F.col("count") / F.col("pairs")).alias("share"))


# ---------------------------------------------------------------- jobs

def run_split_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence line split into (line_id, word) token rows."""
    return split_words(read_table(spark, tables_dir, "sentence_lines"))


def run_split_words_indexed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence line split into (line_id, index, word) token rows."""
    return split_words_indexed(read_table(spark, tables_dir, "sentence_lines"))


def run_sentence_token_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each token appended to its whole sentence line."""
    return token_rows(read_table(spark, tables_dir, "sentence_lines"))


def run_keyed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per word over all sentence lines."""
    return word_counts(read_table(spark, tables_dir, "sentence_lines"))


def run_batch_keyed_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User records per (batch_id, sex_id)."""
    return batch_keyed_count(read_table(spark, tables_dir, "user_records"), ["sex_id"])


def run_keyed_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest reported running count per word."""
    return keyed_max(read_table(spark, tables_dir, "count_updates").select("word", "count"))


def run_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of every token's word in feed order."""
    return running_count(read_table(spark, tables_dir, "sentence_lines"))


def run_cumulative_counts_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word totals through each batch of three sentence lines."""
    lines = read_table(spark, tables_dir, "sentence_lines")
    batched = fixed_batches(lines.select("ordinal", "sentence"))
    per_batch = batch_word_counts(batched)
    buckets = 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return cumulative_counts(per_batch, batches_per_bucket=lines.count() // buckets + 1)


def run_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with at least 0.1% of all tokens, counts within 0.01% of all tokens."""
    lines = read_table(spark, tables_dir, "sentence_lines")
    return frequent_words(split_words(spread(lines.select("sentence")), keep=[]))


def run_next_word_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every word, the five words that most often follow it."""
    return next_words(read_table(spark, tables_dir, "sentence_lines"))


def run_approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct words over all sentence lines."""
    lines = read_table(spark, tables_dir, "sentence_lines")
    return approx_distinct(split_words(spread(lines.select("sentence")), keep=[]), "word")


# ------------------------------------------ DuckDB statements of the same results, for tests

SPLIT_WORDS_SQL = f"""
SELECT line_id, unnest({duck_tokens('sentence')}) AS word FROM sentence_lines
"""

SPLIT_WORDS_INDEXED_SQL = f"""
SELECT line_id, unnest(range(len(t)))::INTEGER AS index, unnest(t) AS word
FROM (SELECT line_id, {duck_tokens('sentence')} AS t FROM sentence_lines)
"""

SENTENCE_TOKEN_ROWS_SQL = f"""
SELECT line_id, ordinal, emitted_at, sentence, unnest({duck_tokens('sentence')}) AS word
FROM sentence_lines
"""

WORD_COUNTS_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({duck_tokens('sentence')}) AS word FROM sentence_lines)
GROUP BY word
"""

BATCH_SEX_COUNTS_SQL = """
SELECT batch_id, sex_id, count(*)::BIGINT AS count FROM user_records GROUP BY batch_id, sex_id
"""

GREATEST_POSITIVE_COUNT_SQL = """
SELECT word, max(count)::BIGINT AS count FROM count_updates WHERE count > 0 GROUP BY word
"""

RUNNING_WORD_COUNT_SQL = f"""
SELECT line_id, index, word,
       (row_number() OVER (PARTITION BY word ORDER BY ordinal, index))::BIGINT AS count
FROM (SELECT line_id, ordinal, unnest(range(len(t)))::INTEGER AS index, unnest(t) AS word
      FROM (SELECT line_id, ordinal, {duck_tokens('sentence')} AS t FROM sentence_lines))
"""

CUMULATIVE_COUNTS_BY_BATCH_SQL = f"""
WITH b AS ({DUCKDB_BATCHES_OF_THREE}),
per_batch AS (
  SELECT batch_id, word, count(*) AS n
  FROM (SELECT batch_id, unnest({duck_tokens('sentence')}) AS word FROM b)
  GROUP BY batch_id, word)
SELECT batch_id, word,
       (sum(n) OVER (PARTITION BY word ORDER BY batch_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS count
FROM per_batch
"""

RUNNING_COUNTS_PER_WORD_SQL = f"""
SELECT word, count FROM ({RUNNING_WORD_COUNT_SQL})
"""

NEXT_WORDS_SQL = f"""
WITH t AS (SELECT {duck_tokens('sentence')} AS t FROM sentence_lines),
p AS (SELECT unnest(t[1:len(t) - 1]) AS word, unnest(t[2:len(t)]) AS next_word FROM t WHERE len(t) > 1),
c AS (SELECT word, next_word, count(*)::BIGINT AS count FROM p GROUP BY word, next_word)
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY count DESC, next_word))::INTEGER AS rank, next_word, count,
       count / sum(count) OVER (PARTITION BY word) AS share
FROM c QUALIFY rank <= 5
"""
