"""Finding benchmark items that leaked into documents, despite small edits.

A passage of m characters with at most e edits still shares m + 1 - q(e + 1) of its runs
of q characters (the q-gram lemma), on diagonals at most e apart. So shared runs are
counted in overlapping bands of diagonals, bands below that bound are dropped, and the
others are verified by banded alignment. Long items are searched in overlapping pieces, so
that a partial copy is found too.

Benchmarks are indexed in blocks of bounded size, and every document is searched for
every block.

Edge cases: a null text, and an item shorter than one run, match nothing; repeated
documents and items are reported under their ids once; empty tables give an empty
result; other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.passage_search import Passage, PassageIndex, batches, normalised
from countwise.llm.tables import read_corpus

GRAM = 10
#: One edit is allowed for this many characters.
CHARS_PER_EDIT = 15
#: Items longer than 1.5 pieces are searched piece by piece, each overlapping the next by half.
PIECE = 120
#: Benchmark items indexed at once.
BLOCK = 20_000


def item_pieces(key: int, text: str) -> list[Passage]:
    """The pieces of a benchmark item, each with its edit budget and the runs a match must share."""
    codes = normalised([text]).codes
    codes = codes[codes < 0x10FFFF]
    codes = codes[:-1] if len(codes) and codes[-1] == 32 else codes
    if len(codes) < GRAM:
        return []
    if len(codes) <= PIECE * 3 // 2:
        pieces = [codes]
    else:
        starts = [*range(0, len(codes) - PIECE, PIECE // 2), len(codes) - PIECE]
        pieces = [codes[s:s + PIECE] for s in starts]
    out = []
    for piece in pieces:
        edits = min(len(piece) // CHARS_PER_EDIT, (len(piece) + 1) // GRAM - 1)
        out.append(Passage(key, piece, edits, np.arange(len(piece) - GRAM + 1),
                           len(piece) + 1 - GRAM * (edits + 1)))
    return out


def _search_block(documents: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    """(doc_id, item, edits, start, end) for one block of benchmark items."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = PassageIndex([p for number, (_, text) in enumerate(items) for p in item_pieces(number, text)], GRAM)
        for frame in frames:
            texts, ids = frame["text"].tolist(), frame["doc_id"]
            rows = [(first + n, items[key][0], edits, start, end) for first, some in batches(texts)
                    for n, key, edits, _, start, end in index.search(some)]
            found = pd.DataFrame(rows, columns=["row", "item_id", "edits", "start", "end"])
            found.insert(0, "doc_id", ids.iloc[found.pop("row").astype(int)].to_numpy())
            yield found

    return documents.mapInPandas(search, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, "
                                         "item_id long, edits long, start long, end long")


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, item_id, edits, start, end): where each leaked item begins and ends in the text.

    ``edits`` is the lowest count among the item's matching pieces.
    """
    rows = documents.where(F.col(text_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // BLOCK))
    found = [_search_block(rows, [tuple(r) for r in items.where(
        F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()]) for i in range(blocks)]
    return reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(
        F.min("edits").alias("edits"), F.min("start").alias("start"), F.max("end").alias("end"))


def drop_leaked(documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The documents, with all columns, that hold no benchmark item."""
    leaked = benchmark_leaks(documents, benchmark, id_col, text_col).select(F.col("doc_id").alias("leaked")).distinct()
    rows = documents.select(F.struct("*").alias("document"), F.col(id_col).alias("id"))
    return rows.join(leaked, F.col("id") == F.col("leaked"), "left_anti").select("document.*")


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return benchmark_leaks(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
