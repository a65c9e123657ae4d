"""Caller-supplied code: row predicates, flat maps and mergeable folds per
(batch, key) group. Column expressions stay on the JVM; Python callables run
on Arrow batches, never one Python call per row for filters."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from countwise.functions.sql import duck_tokens
from countwise.operators.counts import spread, spread_text
from countwise.sources.tables import read_table


def keep_rows(df: DataFrame, predicate: Column | Callable[[pd.DataFrame], pd.Series]) -> DataFrame:
    """Rows for which ``predicate`` holds.

    A Column predicate is a plain ``where`` (pushed down where possible); a
    Python predicate receives pandas batches and returns a boolean Series. Only
    that answer comes back from Python, so the kept rows are unchanged.
    """
    if isinstance(predicate, Column):
        return df.where(predicate)

    @F.pandas_udf("boolean")
    def holds(rows: pd.DataFrame) -> pd.Series:
        return predicate(rows).fillna(False).astype(bool)

    return df.where(holds(F.struct("*")))


def flat_map(df: DataFrame, produce: Column | Callable[[dict], Iterable[tuple]],
             out_schema: str | StructType | None = None) -> DataFrame:
    """Each row followed by zero or more produced rows; no output drops the row.

    ``produce`` is either a Column yielding an array of structs (kept on the
    JVM) or a Python function from a row (a dict of column values) to tuples matching
    ``out_schema``. Only the produced tuples come back from Python, so the
    input values are unchanged.
    """
    df = spread_text(df)
    if isinstance(produce, Column):
        return df.select("*", F.inline(produce))
    extra = StructType.fromDDL(out_schema) if isinstance(out_schema, str) else out_schema
    call = F.udf(lambda row: [tuple(out) for out in produce(row.asDict())], ArrayType(extra), useArrow=True)
    return df.select("*", F.inline(call(F.struct("*"))))


@dataclass
class Fold:
    """A mergeable fold over the rows of one group.

    ``init(key)`` makes an empty state, ``step(state, rows)`` folds a pandas
    chunk of the group's rows in, ``merge(a, b)`` combines two partial states
    of the same group, and ``finish(key, state)`` emits any number of output
    tuples. Folding happens in two phases, so a group spread over many
    partitions is never gathered into one task.
    """
    init: Callable[[tuple], Any]
    step: Callable[[Any, pd.DataFrame], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[tuple, Any], Iterable[tuple]]


def _keyed(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """(key, rows) of sorted batches; a group that spans batches comes in several pieces."""
    for batch in batches:
        for key, rows in batch.groupby(keys, dropna=False, sort=False):
            yield tuple(None if pd.isna(value) else value for value in key), rows


def _frames(rows: Iterator[tuple], columns: list[str], size: int = 1000) -> Iterator[pd.DataFrame]:
    """``rows`` as frames of at most ``size`` rows."""
    while chunk := list(islice(rows, size)):
        yield pd.DataFrame(chunk, columns=columns)


def fold_groups(df: DataFrame, keys: list[str], fold: Fold, out_schema: str) -> DataFrame:
    """Fold the rows of every ``keys`` group with ``fold``.

    Phase one folds each partition's rows into one partial state per group it
    holds; the states are then hash-partitioned by key, and phase two merges
    each group's partial states (one per input partition at most) and
    finishes. Only states are shuffled. Both phases read their partition sorted by
    key, so a task holds the state of one group at a time.
    """
    key_fields = [df.schema[k] for k in keys]
    out_names = [f.name for f in StructType.fromDDL(out_schema).fields]
    partial_schema = StructType(key_fields).add("_state", "binary")

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states = ((*key, pickle.dumps(reduce(fold.step, (rows for _, rows in pieces), fold.init(key))))
                  for key, pieces in groupby(_keyed(batches, keys), itemgetter(0)))
        yield from _frames(states, [*keys, "_state"])

    def merge_finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finished = (row for key, pieces in groupby(_keyed(batches, keys), itemgetter(0))
                    for row in fold.finish(key, reduce(fold.merge, (
                        pickle.loads(state) for _, rows in pieces for state in rows["_state"]))))
        yield from _frames(finished, out_names)

    parts = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return (spread(df).sortWithinPartitions(*keys).mapInPandas(partials, partial_schema)
            .repartition(int(parts), *keys).sortWithinPartitions(*keys)
            .mapInPandas(merge_finish, out_schema))


# ---------------------------------------------------------------- jobs

def full_phone_number(users: pd.DataFrame) -> pd.Series:
    """A predicate written by a caller: tel is exactly 11 digits starting with 1."""
    return users["tel"].str.fullmatch(r"1\d{10}", na=False)


def run_custom_row_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User records kept by a caller's pandas predicate (full 11-digit numbers)."""
    return keep_rows(read_table(spark, tables_dir, "user_records"), full_phone_number)


def sentence_tokens(row: dict) -> list[tuple[str, int]]:
    """A function written by a caller: a sentence's tokens, split on spaces, with their positions."""
    text = row["sentence"]
    if text is None:
        return []
    words = text.rstrip(" ").split(" ") if text.strip(" ") or not text else []
    return [(word, index) for index, word in enumerate(words)]


def run_custom_flat_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sentence line followed by each pair that a caller's function returns for it."""
    return flat_map(read_table(spark, tables_dir, "sentence_lines"), sentence_tokens, "word string, index int")


DELIVERY_FOLD = Fold(
    init=lambda key: {"n": 0, "rows": 0, "attempts": set()},
    step=lambda s, rows: {"n": s["n"] + int(rows["n"].sum()), "rows": s["rows"] + len(rows),
                          "attempts": s["attempts"] | set(int(a) for a in rows["attempt"])},
    merge=lambda a, b: {"n": a["n"] + b["n"], "rows": a["rows"] + b["rows"],
                        "attempts": a["attempts"] | b["attempts"]},
    finish=lambda key, s: [(key[0], key[1], s["n"], s["rows"], len(s["attempts"]))],
)


def run_custom_batch_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (batch_id, word) of the deliveries, a caller's fold: total n, rows
    and distinct attempts."""
    deliveries = read_table(spark, tables_dir, "batch_deliveries").select("batch_id", "attempt", "word", "n")
    return fold_groups(deliveries, ["batch_id", "word"], DELIVERY_FOLD,
                       "batch_id long, word string, n long, rows long, attempts int")


SENTENCE_TOKENS_WITH_POSITION_SQL = f"""
SELECT line_id, ordinal, emitted_at, sentence, unnest(words) AS word,
       (generate_subscripts(words, 1) - 1)::INTEGER AS index
FROM (SELECT *, {duck_tokens('sentence')} AS words FROM sentence_lines)
"""

DELIVERY_FOLD_SQL = """
SELECT batch_id, word, sum(n)::BIGINT AS n, count(*)::BIGINT AS rows,
       count(DISTINCT attempt)::INTEGER AS attempts
FROM batch_deliveries GROUP BY batch_id, word
"""
