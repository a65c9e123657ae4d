"""Mixing the sources of a corpus to target weights by systematic sampling.

Every source gets a target number of words. A document's expected copies are its
source's target divided by the source's size. Documents are put in order of source and
size, the expected copies are summed up to each document, one random offset is added
per source, and a document is emitted once for every whole number its interval
crosses. The words taken from a source so differ from its target by less than its
longest document.

The sums come from one distributed sort: each partition counts its rows per source,
and only those counts are summed across partitions, so a source holding a third of
all rows is shared by many tasks.

Edge cases: a null text has size 0; a null source is a source of its own, after all
others; repeated rows are separate documents; an empty table gives an empty result;
other columns are carried along unread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.llm.tables import read_corpus, settled

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """``sources`` (one row per source) with a ``weight``: the given ones, repeating, by code point."""
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(listed, ((nth - 1) % len(weights) + 1).cast("int")))


def capped_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``.

    Targets split ``share`` times all sizes by weight. None exceeds ``most`` times its
    source's size; what a capped source can't take goes to the others by weight. Sources
    are capped in order of size per weight, so the capped ones come first and one running
    sum finds the last of them.
    """
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    cap = F.col("source_size") * most
    # The level (words per unit of weight) if all sources before this one are capped and no other.
    level = ((F.sum("source_size").over(everything) * share - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
             / F.sum("weight").over(rest))
    levels = sources.withColumn("level", level)
    free = levels.withColumn("final", F.max(F.when(cap > F.col("level") * F.col("weight"), F.col("level")))
                             .over(everything))
    return free.withColumn("target", F.least(cap, F.coalesce(F.col("final") * F.col("weight"), cap))) \
        .drop("level", "final")


def _placed(documents: DataFrame, carry: list[str], id_col: str, source_col: str, text_col: str) -> DataFrame:
    """Documents in mixing order, each with its partition and its row number there."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.struct(*carry).alias("document"), F.col(source_col).alias("source"),
                            F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long").alias("size"),
                            F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("text_key"))
    order = ["source", "size", "doc_id", "text_key"]
    return settled(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}))


def mix_sources(documents: DataFrame, share: float = 1.5, most: float = 2.0,
                weights: tuple[float, ...] = SOURCE_WEIGHTS, seed: int = 17, carry: list[str] | None = None,
                id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``document``, doc_id, source, size, source_size, target and ``copies`` of every document.

    ``document`` holds the columns named in ``carry`` (all, if none are named).
    """
    placed = _placed(documents, carry or documents.columns, id_col, source_col, text_col)
    parts = placed.groupBy("part", "source").agg(
        F.min("row").alias("first_row"), F.count(F.lit(1)).alias("rows"), F.sum("size").alias("part_size"))
    sources = capped_targets(cycled_weights(
        parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights), share, most)
    parts = parts.withColumn("earlier", F.sum("rows").over(Window.partitionBy("source").orderBy("part"))
                             - F.col("rows"))
    parts = parts.alias("p").join(sources.alias("s"), F.expr("p.source <=> s.source")).select(
        "p.part", F.col("p.source").alias("part_source"), "source_size", "target",
        (F.col("earlier") - F.col("first_row")).alias("shift"),
        F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("expected"),
        (F.pmod(F.xxhash64(F.lit(seed), F.col("p.source")), F.lit(1 << 30)) / (1 << 30)).alias("offset"))
    rows = placed.alias("d").join(parts.alias("q"), F.expr("d.part = q.part AND d.source <=> q.part_source"))
    rank = F.col("row") + F.col("shift")
    crossed = F.floor((rank + 1) * F.col("expected") + F.col("offset")) \
        - F.floor(rank * F.col("expected") + F.col("offset"))
    return rows.select("document", "doc_id", "source", "size", "source_size", "target", crossed.alias("copies"))


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document once per copy taken, numbered from 1 in ``mix_copy``.

    A column of that name in the documents is replaced.
    """
    mixed = mix_sources(documents, **options).where("copies > 0")
    copies = mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("nth"))
    return copies.select(F.col("document").withField("mix_copy", F.col("nth")).alias("document")).select("document.*")


def run_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    documents = read_corpus(spark, tables_dir, "documents")
    return mix_sources(documents, carry=["doc_id"]).select("doc_id", "source", "size", "source_size", "target", "copies",
                                         (F.col("copies") * F.col("size")).alias("taken"))
