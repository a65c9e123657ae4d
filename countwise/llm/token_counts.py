"""Exact token counts at every prefix of a text.

For a byte-pair vocabulary, the encoding of a prefix is the encoding of a shorter prefix
plus one last token, and that token is the only one that merges next to its predecessor
the way the encoder would. So one pass from left to right finds the exact count at every
prefix. Counts are stored as one signed byte per character, the change from the prefix
before, and their running sum answers how many tokens a cut text has and where a token
budget ends, without encoding again.

Pieces of the vocabulary hold spaces only at their start, so every word is counted by
itself, and repeated words come from a bounded cache.

Edge cases: a null text counts as empty and has no tokens; repeated rows are counted row
by row; an empty table gives an empty result; other columns play no part.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.tables import read_corpus

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words and token pairs that a worker remembers before it starts over.
REMEMBERED = 400_000


class PrefixCounter:
    """Counts the tokens of every prefix, as the model's own library encodes it."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        plain = (i for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        self.pieces = ahocorasick.Automaton()
        for piece in self.scores:
            self.pieces.add_word(piece, piece)
        self.pieces.make_automaton()
        self.words: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """Byte-pair merges of a short text: the best-scored pair first, ties from the left."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(-self.scores[p], i) for i, p in enumerate(map("".join, zip(parts, parts[1:])))
                      if p in self.scores]
            if not scored:
                break
            i = min(scored)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, before: str, last: str) -> bool:
        """Whether the encoder keeps ``last`` apart from the token before it."""
        known = self.pairs.get((before, last))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self._merged(before + last) == ([before, last] if before else [last])
            self.pairs[before, last] = known
        return known

    @staticmethod
    def _spell(word: str, counts: list, start: int, stop: int) -> None:
        """Characters outside the vocabulary take one token for each of their bytes."""
        for i in range(start, stop):
            counts[i + 1] = counts[i] + len(word[i].encode("utf-8", "replace"))

    def _word(self, word: str) -> bytes:
        """The change of the token count at each character of a word, as signed bytes."""
        pairs, ends, counts = self.pairs, ["", *word], [0, *[None] * len(word)]
        done = 0
        for at, piece in self.pieces.iter(word):  # all pieces that end at each character, in order
            stop = at + 1
            if counts[stop] is not None:
                continue
            if stop - done > 1:
                self._spell(word, counts, done, at)
            start = stop - len(piece)
            before = ends[start]
            fits = pairs.get((before, piece))
            if fits or fits is None and self._fits(before, piece):
                ends[stop], counts[stop], done = piece, counts[start] + 1, stop
        self._spell(word, counts, done, len(word))
        return bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])

    def changes(self, text: str) -> np.ndarray:
        """For each character, how much the token count changes when the prefix takes it in."""
        if not text:
            return np.zeros(0, np.int8)
        parts = []
        for word in WORDS.findall(SPACE + text.replace(" ", SPACE)):
            known = self.words.get(word)
            if known is None:
                known = self._word(word)
                if len(word) <= 64:
                    if len(self.words) >= REMEMBERED:
                        self.words.clear()
                    self.words[word] = known
            parts.append(known)
        found = np.frombuffer(b"".join(parts), np.int8).copy()
        found[1] += found[0]  # the library puts a space before every text
        return found[1:]


def prefix_counts(changes: np.ndarray) -> np.ndarray:
    """The exact token count of each prefix of one or more characters."""
    return np.cumsum(changes, dtype=np.int64)


def _counters(model_path: str, frames: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, list]]:
    counter = PrefixCounter(model_path)
    for frame in frames:
        yield frame, [counter.changes(text) for text in frame["text"]]


def store_prefix_counts(documents: DataFrame, model_path: str, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """(doc_id, changes): the stored prefix counts, one byte for each character of the text.

    ``prefix_counts`` turns them into counts for any later truncation or budget.
    """
    def store(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame, changes in _counters(model_path, frames):
            yield pd.DataFrame({"doc_id": frame["doc_id"], "changes": [c.tobytes() for c in changes]})

    rows = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(store, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, changes binary")


def count_tokens(documents: DataFrame, model_path: str, limit: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """doc_id, n_bytes, n_tokens, over_limit and n_chars_within of every document.

    ``n_chars_within`` is the length of the longest prefix of at most ``limit`` tokens.
    """
    @F.pandas_udf("n_tokens long, n_chars_within long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = PrefixCounter(model_path)
        for texts in batches:
            rows = []
            for text in texts:
                counts = prefix_counts(counter.changes(text))
                within = np.flatnonzero(counts <= limit)
                rows.append((counts[-1] if len(counts) else 0, within[-1] + 1 if len(within) else 0))
            yield pd.DataFrame(rows, columns=["n_tokens", "n_chars_within"], dtype="int64")

    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = documents.select(F.col(id_col).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                            counted(text).alias("found"))
    return rows.select("doc_id", "n_bytes", "found.n_tokens", (F.col("found.n_tokens") > limit).alias("over_limit"),
                       "found.n_chars_within")


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the whole documents table; TOKENIZER_DIR names the vocabulary's folder."""
    return count_tokens(read_corpus(spark, tables_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
