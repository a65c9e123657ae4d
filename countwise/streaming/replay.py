"""Replay-safe totals over a stream of delivered batches.

The state holds one entry per batch: what each of its words counts now, and from which
delivery. When rows of a delivery arrive, the replay policy is applied to that entry and
only the changes go on to the totals per word, which are kept in state as well. A replay
that arrives many micro-batches later finds its batch's entry and corrects the totals.
A batch has to fit in memory, as it did when it was sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.sources.tables import stream_table
from countwise.streaming.epochs import EpochHook, run_available
from countwise.streaming.state import start_totals, stored_totals

#: What a batch's words count now: word -> (delivery attempt, count).
Kept = dict[str, tuple[int, int]]
#: Takes a delivered row into ``Kept`` and returns the changes (word, n) of the totals.
Policy = Callable[[Kept, int, str, int], list[tuple[str, int]]]

ENTRY_DDL = "words array<string>, attempts array<int>, counts array<long>"


def keep_first_delivery(kept: Kept, attempt: int, word: str, n: int) -> list[tuple[str, int]]:
    """Transactional: a word counts as in the lowest attempt that holds it."""
    first, count = kept.get(word, (attempt, 0))
    if attempt > first:
        return []
    replaced = count if attempt < first else 0
    kept[word] = (attempt, count - replaced + n)
    return [(word, n - replaced)]


def keep_last_delivery(kept: Kept, attempt: int, word: str, n: int) -> list[tuple[str, int]]:
    """Opaque: the highest attempt replaces everything that earlier ones brought."""
    last = next(iter(kept.values()))[0] if kept else attempt
    if attempt < last:
        return []
    undone = []
    if attempt > last:
        undone = [(old, -count) for old, (_, count) in kept.items()]
        kept.clear()
    kept[word] = (attempt, kept.get(word, (attempt, 0))[1] + n)
    return [*undone, (word, n)]


def total_changes(deliveries: DataFrame, policy: Policy) -> DataFrame:
    """(word, n): by how much each delivery changes the word totals under ``policy``."""
    def apply(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        words, attempts, counts = state.get if state.exists else ([], [], [])
        kept = dict(zip(words, zip(attempts, counts)))
        for rows in parts:
            changes = [change for row in zip(rows["attempt"].tolist(), rows["word"].tolist(), rows["n"].tolist())
                       for change in policy(kept, *row)]
            yield pd.DataFrame(changes, columns=["word", "n"])
        state.update((list(kept), [attempt for attempt, _ in kept.values()], [count for _, count in kept.values()]))

    return deliveries.groupBy("batch_id").applyInPandasWithState(apply, "word string, n long", ENTRY_DDL, "append",
                                                                 "NoTimeout")


def start_stream_merge(deliveries: DataFrame, policy: Policy, out_dir: str, on_epoch: EpochHook | None = None,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the word totals of ``deliveries`` under ``policy`` in the stream's state."""
    totals = total_changes(deliveries, policy).groupBy("word").agg(F.sum("n").alias("count"))
    return start_totals(totals, out_dir, on_epoch, trigger)


def stream_merge(spark: SparkSession, source: str, out_dir: str, policy: Policy,
                 on_epoch: EpochHook | None = None) -> DataFrame:
    """Totals (word, count) after everything new at ``source``; words whose count was taken back are gone."""
    deliveries = stream_table(spark, source, "batch_deliveries")
    run_available(start_stream_merge(deliveries, policy, out_dir, on_epoch))
    return stored_totals(spark, out_dir).where(F.col("count") > 0)
