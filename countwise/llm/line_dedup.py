"""Lines that repeat across documents, kept only where they first occur.

Documents are taken in batches, in id order. Each batch merge-anti-joins the sorted runs
of line keys that earlier batches left; the keys it finds new form a run of its own, so
every key is stored once, with the first document that holds it. Runs of one level are
merged into the next whenever ``fanout`` of them have gathered, which keeps the number of
runs logarithmic. Runs are bucketed by key: a batch's new keys move to them, and the runs
themselves are never shuffled again.

Lines are compared without the white space at both ends and with A-Z lower-cased.

Edge cases: a null or empty text is one empty line; a null id counts as the least id
there is; rows that share an id count as one document, so they drop none of each other's
lines; an empty table gives an empty result; very long texts only cost memory in
proportion to their own length; other columns are carried along.
"""

from __future__ import annotations

import uuid
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.tables import read_corpus
from countwise.session import job_dir

WHITE_SPACE = " \t\n\x0b\x0c\r"
KEY = ["key_1", "key_2"]
LEAST_ID = -(1 << 63)
RUN_DDL = "key_1 long, key_2 long, __id long"


def without_case(line: Column) -> Column:
    """``line`` with A-Z lower-cased and all other letters as they are."""
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, ascii_uppercase, ascii_lowercase))


class SortedRuns:
    """Levelled runs of line keys, each with the document that first held it."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        self.spark, self.folder, self.fanout = spark, folder, fanout
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.repartition(self.buckets, *KEY).write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", f"{self.folder}/{name}").saveAsTable(name))
        return name

    def unseen(self, keys: DataFrame) -> DataFrame:
        """The rows of ``keys`` that no run holds."""
        for name in sum(self.levels, []):
            keys = keys.join(self.spark.table(name).select(*KEY).hint("merge"), KEY, "left_anti")
        return keys

    def add(self, keys: DataFrame) -> None:
        """Keep ``keys`` as a new run and merge levels that are full."""
        run = self._write(keys)
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            run = self._write(self._union(self.levels[level]))
            self._forget(self.levels[level])
            self.levels[level] = []

    def _union(self, names: list[str]) -> DataFrame:
        return self.spark.read.schema(RUN_DDL).parquet(*[f"{self.folder}/{name}" for name in names])

    def _forget(self, names: list[str]) -> None:
        """Take runs out of the catalog; their files stay in the job's folder."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> DataFrame:
        """All keys with their first documents, as plain files."""
        names = sum(self.levels, [])
        rows = self._union(names)
        self._forget(names)
        self.levels = []
        return rows


def _keyed_lines(documents: DataFrame, least: int, batches: int, folder: str) -> DataFrame:
    """Every line of at least ``least`` characters: its document, place, key and batch."""
    cuts = sorted(set(documents.approxQuantile("__id", [i / batches for i in range(1, batches)], 0.01)))
    batch = sum([(F.col("__id") > F.lit(int(cut))).cast("int") for cut in cuts], F.lit(0))
    lines = documents.select("__id", "__text_key", batch.alias("batch"),
                             F.posexplode(F.split("__text", "\n", -1)).alias("place", "line"))
    lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where(F.char_length("line") >= least)
    line = without_case(F.col("line"))
    # The constant before the line seeds the second hash, so the two are independent.
    lines.select("__id", "__text_key", "place", F.xxhash64(line).alias(KEY[0]),
                 F.xxhash64(F.lit(1), line).alias(KEY[1]), "batch").write.partitionBy("batch").parquet(folder)
    return documents.sparkSession.read.schema(
        f"{RUN_DDL}, __text_key long, place int, batch int").parquet(folder)


def repeated_lines(documents: DataFrame, least: int, batches: int) -> DataFrame:
    """Per document (__id, __text_key), the sorted places of lines that an earlier one holds."""
    spark = documents.sparkSession
    folder = job_dir(spark, "line_dedup")
    lines = _keyed_lines(documents, least, batches, f"{folder}/lines")
    runs = SortedRuns(spark, folder)
    for batch in range(batches):
        first = lines.where(F.col("batch") == batch).groupBy(*KEY).agg(F.min("__id").alias("__id"))
        runs.add(runs.unseen(first))
    # The id is part of the join key, so a line held by very many documents is no hot key.
    later = lines.join(runs.close(), [*KEY, "__id"], "left_anti")
    return later.groupBy("__id", "__text_key").agg(F.array_sort(F.collect_set("place")).alias("__dropped"))


def _without(lines: Column, dropped: Column) -> Column:
    """The lines between the dropped places, joined again."""
    before = F.concat(F.array(F.lit(-1)), dropped)
    after = F.concat(dropped, F.array(F.size(lines)))
    between = F.transform(before, lambda place, i: F.slice(lines, place + 2, after[i] - place - 1))
    return F.array_join(F.flatten(between), "\n")


def drop_repeated_lines(documents: DataFrame, least: int = 10, batches: int = 4, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``documents`` without the lines of ``least`` or more characters that an earlier document holds.

    All columns stay; ``n_lines`` (before dropping) and ``n_dropped`` are added or replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = documents.withColumns({"__id": F.coalesce(F.col(id_col).cast("long"), F.lit(LEAST_ID)),
                                   "__text": text, "__text_key": F.xxhash64(text)})
    marked = keyed.join(repeated_lines(keyed.select("__id", "__text_key", "__text"), least, batches),
                        ["__id", "__text_key"], "left")
    # One-element arrays bind the split text to a name, so that it is split once.
    kept = F.transform(F.array(F.split("__text", "\n", -1)), lambda lines: _without(lines, F.col("__dropped")))[0]
    return marked.withColumns({
        text_col: F.when(F.col("__dropped").isNull(), F.col("__text")).otherwise(kept),
        "n_lines": (F.regexp_count("__text", F.lit("\n")) + 1).cast("long"),
        "n_dropped": F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"),
    }).drop("__id", "__text", "__text_key", "__dropped")


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and the hash of the text that stays."""
    documents = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped",
                                                 F.sha2("text", 256).alias("kept_sha256"))


#: Reference SQL for run_line_dedup over documents with unique ids.
LINE_DEDUP_SQL = """
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines),
marked AS (
  SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
