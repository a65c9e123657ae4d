"""Exact duplicates of whole texts.

Two passes: the first builds a Bloom filter of text hashes that may occur twice, the
second reads the documents again and sends only the rows it flags through a shuffle.
Documents outside the filter are surely unique and pass straight through.

Edge cases: a null text counts as the empty text; a null id never stays while the
group has a known id; of rows that repeat both id and text, one stays; an empty table
gives an empty result; other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.llm.hot_keys import join_groups
from countwise.llm.key_filter import flag_members, key_filter
from countwise.llm.tables import read_corpus, settled

#: Reference SQL for exact_duplicates over documents with unique ids.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW g AS (PARTITION BY coalesce(text, ''))
"""


def _flag_repeats(rows: DataFrame) -> DataFrame:
    """``rows`` (with a ``text_key``) plus ``maybe_repeated``."""
    return flag_members(rows, "text_key", key_filter(rows.select("text_key"), "text_key", least=2),
                        "maybe_repeated")


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = _flag_repeats(documents.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"),
        F.sha2(text, 256).alias("text_sha256")))
    alone = rows.where(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    # Numbering within (text, id) lets one of several identical rows stay.
    again = settled(rows.where("maybe_repeated").select(
        "doc_id", "text_sha256",
        F.row_number().over(Window.partitionBy("text_sha256", "doc_id").orderBy("doc_id")).alias("nth")))
    groups = settled(again.groupBy(F.col("text_sha256").alias("group_sha256")).agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    grouped = join_groups(again, "text_sha256", groups, "group_sha256", "group_size").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256")
    return alone.unionByName(grouped)


def drop_exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns.

    Each task reduces its copies of a text to one row before the shuffle, so a text
    held by a third of all rows is no hot spot.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = _flag_repeats(documents.select(
        F.struct("*").alias("document"), F.xxhash64(text).alias("text_key")))
    kept = (rows.where("maybe_repeated")
            .groupBy(F.sha2(F.coalesce(F.col("document")[text_col], F.lit("")), 256))
            .agg(F.max_by("document", F.struct(F.col("document")[id_col].isNotNull(),
                                               F.col("document")[id_col])).alias("document")))
    return rows.where(~F.col("maybe_repeated")).select("document.*").unionByName(kept.select("document.*"))


def run_exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicate groups over the whole documents table."""
    return exact_duplicates(read_corpus(spark, tables_dir, "documents"))
