"""Stretches of text that repeat themselves: runs of words with a short period.

Each text's suffixes are put in order by doubling, and the stretches that neighbours
share give its tree of LCP intervals. Walking that tree from the leaves up, every node
joins its children's positions, listed by the word to their left. Two positions from
different children and different lists form a maximal pair: what they share can be
extended neither way. A maximal pair whose distance fits the length limits is a run, with
the distance as its period, so no run needs to be extended.

Words are separated by white space (space, tab, line breaks). A run is reported once,
with its smallest period.

Edge cases: a null or empty text has no runs and collapses to the empty text; repeated
rows are handled each on its own; very long texts take memory in proportion to their
length; an empty table gives an empty result; other columns are carried along, and
columns named like an output are replaced.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Texts are searched together until they hold this many words.
WORDS_AT_ONCE = 1 << 20

FOUND_DDL = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed binary"
RUN_FIELDS = ("start", "length", "period")

Run = tuple[int, int, int]


# ---------------------------------------------------------------- suffixes in order

def repeated_suffixes(words: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose next few words occur again, in suffix order, and what neighbours share.

    Entry i of the second array is the number of words that suffixes i and i+1 have in
    common (0 at the end). All pairs sharing ``least`` words or more are among the positions.
    The last word must occur once only.
    """
    n = len(words)
    size = np.bincount(words)
    rank = (np.cumsum(size) - size)[words]
    levels = [rank]  # levels[k][i] == levels[k][j]: the next 2^k words are the same
    open_ = np.flatnonzero(size[words] > 1)
    found = open_
    step = 1
    while open_.size:
        key = rank[open_] * n + rank[open_ + step]
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        before = rank[open_]
        index = np.arange(len(open_))
        group = np.maximum.accumulate(np.where(np.r_[True, before[1:] != before[:-1]], index, 0))
        first = np.r_[True, key[1:] != key[:-1]]
        part = np.maximum.accumulate(np.where(first, index, 0))
        rank = rank.copy()
        rank[open_] = before + part - group
        levels.append(rank)
        open_ = open_[~(first & np.r_[first[1:], True])]
        step *= 2
        if step <= least:
            found = open_
    found = found[np.argsort(rank[found])]
    here, after = found[:-1], found[1:]
    for level in reversed(range(len(levels))):
        jump = (levels[level][here] == levels[level][after]) * (1 << level)
        here, after = here + jump, after + jump
    return found, np.append(here - found[:-1], np.zeros(min(1, len(found)), np.int64))


# ---------------------------------------------------------------- maximal pairs

class Node:
    """Positions below a node of the LCP-interval tree, listed by the word to their left."""

    def __init__(self, position: int, left: int):
        self.by_left = {left: [position]}
        self.left_of = {position: left}

    def near(self, position: int, left: int, reach: int) -> Iterator[int]:
        """Positions within ``reach`` that have another word to their left."""
        if 2 * reach < len(self.by_left):
            for other in range(position - reach, position + reach + 1):
                if self.left_of.get(other, left) != left:
                    yield other
            return
        for word, places in self.by_left.items():
            if word != left:
                yield from places[bisect_left(places, position - reach):bisect_right(places, position + reach)]

    def add(self, position: int, left: int) -> None:
        self.left_of[position] = left
        insort(self.by_left.setdefault(left, []), position)


def maximal_pairs(positions: list[int], shared: list[int], lefts: list[int], times: int) -> Iterator[Run]:
    """(start, distance, words shared) of maximal pairs that share ``times - 1`` distances or more.

    ``positions`` are in suffix order and ``shared`` is what each shares with the next.
    """
    def join(one: Node, other: Node, depth: int) -> Iterator[Run]:
        large, small = (one, other) if len(one.left_of) >= len(other.left_of) else (other, one)
        for position, left in small.left_of.items():
            for match in large.near(position, left, depth // (times - 1)):
                yield min(position, match), abs(position - match), depth
        for position, left in small.left_of.items():
            large.add(position, left)
        joined[0] = large

    joined: list[Node] = [Node(positions[0], lefts[0])]
    waiting: list[tuple[int, Node]] = []  # nodes that lack their last children, deepest last
    for position, left, depth in zip(positions[1:] + [-1], lefts[1:] + [-1], shared[:-1] + [0]):
        while waiting and waiting[-1][0] >= depth:
            below, node = waiting.pop()
            yield from join(node, joined[0], below)
        waiting.append((depth, joined[0]))
        joined[0] = Node(position, left)


def find_runs(texts: list[list[bytes]], least: int, times: int) -> list[list[Run]]:
    """Per text (a list of words), its runs (start, length, period) in order."""
    number = count()
    parts = []
    for text in texts:
        own = defaultdict(number.__next__)  # texts share no numbers, so suffixes match within one text only
        parts.append(np.fromiter(map(own.__getitem__, text), np.int64, len(text)))
        parts.append(np.array([next(number)]))  # the end of the text, a word of its own
    numbers = np.concatenate(parts)
    starts = np.cumsum([0, *[len(text) + 1 for text in texts]]).tolist()
    # The least that the two positions of a run's maximal pair can share.
    overlap = min(max(least - period, (times - 1) * period) for period in range(1, least + 1))
    positions, shared = repeated_suffixes(numbers, overlap)
    runs: dict[tuple[int, int], int] = {}
    for part in _promising(numbers, positions, shared, overlap, times):
        own = positions[part]
        for start, period, depth in maximal_pairs(own.tolist(), shared[part].tolist(),
                                                  numbers[own - 1].tolist(), times):
            if depth + period >= least:
                span = (start, depth + period)
                runs[span] = min(period, runs.get(span, period))
    found: list[list[Run]] = [[] for _ in texts]
    for start, period, length in sorted((start, period, length) for (start, length), period in runs.items()):
        text = bisect_right(starts, start) - 1
        found[text].append((start - starts[text], length, period))
    return found


def _promising(numbers: np.ndarray, positions: np.ndarray, shared: np.ndarray, overlap: int,
               times: int) -> Iterator[slice]:
    """Subtrees sharing ``overlap`` words whose positions differ to the left and come close enough."""
    if not len(positions):
        return
    first = np.r_[True, shared[:-1] < overlap]
    cuts, part = np.flatnonzero(first), np.cumsum(first)
    left = numbers[positions - 1]
    differ = np.minimum.reduceat(left, cuts) != np.maximum.reduceat(left, cuts)
    gaps = np.diff(positions[np.lexsort((positions, part))], prepend=0)
    gaps[cuts] = len(numbers)  # parts keep their places in this order, and no gap leads into one
    close = np.minimum.reduceat(gaps, cuts) * (times - 1) <= np.maximum.reduceat(shared, cuts)
    ends = np.append(cuts[1:], len(positions))
    for i in np.flatnonzero(differ & close):
        yield slice(cuts[i], ends[i])


# ---------------------------------------------------------------- texts

def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by one space, each run cut down to its first period."""
    if not runs:
        return b" ".join(words)
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(kept)])


def _some_at_once(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in groups of about WORDS_AT_ONCE."""
    group: list[list[bytes]] = []
    held = 0
    for text in texts:
        group.append((text.as_py() or b"").split())
        held += len(group[-1])
        if held >= WORDS_AT_ONCE:
            yield group
            group, held = [], 0
    if group:
        yield group


def _search(texts: pa.Array, least: int, times: int) -> list[pa.Array]:
    """The runs and the collapsed text of every text."""
    runs, collapsed = [], []
    for group in _some_at_once(texts):
        found = find_runs(group, least, times)
        runs += found
        collapsed += map(collapse, group, found)
    flat = np.array(list(chain.from_iterable(runs)), np.int64).reshape(-1, 3)
    offsets = np.cumsum([0, *map(len, runs)])
    spans = pa.StructArray.from_arrays([pa.array(column) for column in flat.T], RUN_FIELDS)
    return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans), pa.array(collapsed, pa.binary())]


def periodic_runs(documents: DataFrame, least: int = 6, times: int = 4, text_col: str = "text") -> DataFrame:
    """``documents`` with ``runs`` (start, length, period in words) and ``collapsed``.

    A run has at least ``least`` words and ``times`` periods. ``collapsed`` is the text
    without the repetitions: of every run only the first period stays.
    """
    rows = documents.drop("runs", "collapsed")
    rows = rows.withColumn(text_col, F.col(text_col).cast("binary"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _search(batch.column(text_col), least, times)
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "runs", "collapsed"])

    found = rows.mapInArrow(search, StructType([*rows.schema.fields, *StructType.fromDDL(FOUND_DDL).fields]))
    return found.withColumns({name: F.col(name).cast("string") for name in (text_col, "collapsed")})


def run_report(documents: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Per document: the number of runs, its most repetitive run, and hashes of all runs and the collapsed text.

    The most repetitive run has the greatest length per period; of equals the first, then
    the one with the smallest period. ``exponent_milli`` is that ratio in thousandths.
    """
    found = periodic_runs(documents, **options)
    # Ratios are compared by cross-multiplication, so that they are exact.
    best = F.reduce(F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))), F.get("runs", F.lit(0)),
                    lambda top, run: F.when(run["length"] * top["period"] > top["length"] * run["period"], run)
                    .otherwise(top))
    lines = F.transform("runs", lambda run: F.concat_ws(",", *[run[name] for name in RUN_FIELDS]))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.withColumn("best", best).select(
        F.col(id_col), F.size("runs").cast("long").alias("n_runs"), *[F.col(f"best.{name}") for name in RUN_FIELDS],
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
