"""Language identification in two steps: first the family, then the language within it.

Both steps use linear support vector machines, one for every pair of classes, over hashed
counts of letter pairs and triples. Few classes compete in each step, so closely related
languages are told apart by the features that differ between them.

The classifier is fitted on at most SAMPLE labelled documents, taken in the order of their
hashed ids. Every document is then read whole and classified where it lies.

Edge cases: a null text, or one without a letter of any script, is ``und`` with score 0
(digits, fractions and emoji are no letters); very long texts are read whole; a language
missing from FAMILIES is a family of its own; without labelled rows every text is ``und``;
repeated rows are classified row by row; an empty table gives an empty result; other
columns play no part.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.passage_search import ALPHABET
from countwise.llm.tables import read_corpus

#: Labelled documents that the classifier is fitted on, at most.
SAMPLE = 4000
FEATURES = 2048
UNDETERMINED = "und"

#: Language families, by ISO 639-1 code.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("ar", "he", "mt"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}


def letter_features(text: str) -> np.ndarray | None:
    """Hashed counts of letter pairs and triples, as square roots of length 1; None without letters."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    far = codes >= 1 << 16  # beyond the table: rare characters, old scripts, emoji
    rare = [code for code in np.unique(codes[far]) if chr(code).isalpha()]
    codes = np.where(far, np.where(np.isin(codes, rare), codes, 32), ALPHABET[codes & 0xFFFF]).astype(np.uint32)
    if (codes == 32).all():
        return None
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
    inner = codes[1:-1] != 32  # runs around a letter
    slots = np.concatenate([pairs[1:][inner], triples[inner]]) * np.uint32(0xC2B2AE35) >> np.uint32(21)
    counts = np.sqrt(np.bincount(slots, minlength=FEATURES)).astype(np.float32)
    return counts / np.linalg.norm(counts)


def fit_machine(rows: np.ndarray, signs: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Weights and bias of a linear support vector machine with squared hinge loss."""
    rows = np.concatenate([rows, np.ones((len(rows), 1), np.float32)], axis=1)
    share = np.where(signs > 0, 0.5 / max(1, (signs > 0).sum()), 0.5 / max(1, (signs < 0).sum())).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):  # accelerated gradient; rows have length sqrt(2), so 1/4 is a safe rate
        short = np.maximum(0, 1 - signs * (rows @ ahead))
        after = ahead - 0.25 * (penalty * ahead - 2 * rows.T @ (share * signs * short))
        ahead = after + step / (step + 3) * (after - weights)
        weights = after
    return weights


class OneVersusOne:
    """A machine for every pair of classes; the class that wins the most pairs is chosen."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        machines = []
        for a, b in self.pairs:
            own = np.isin(labels, [self.classes[a], self.classes[b]])
            machines.append(fit_machine(rows[own], np.where(labels[own] == self.classes[a], 1, -1).astype(np.float32)))
        self.weights = np.array(machines, np.float32).reshape(len(self.pairs), rows.shape[1] + 1)

    def predict(self, row: np.ndarray) -> tuple[str, float]:
        """The chosen class and how surely it won its closest pair, from 0 to 1."""
        votes, sure = np.zeros(len(self.classes)), np.ones(len(self.classes))
        for (a, b), margin in zip(self.pairs, self.weights[:, :-1] @ row + self.weights[:, -1]):
            share = 1 / (1 + np.exp(-4 * float(margin)))
            votes[a], votes[b] = votes[a] + share, votes[b] + 1 - share
            sure[a], sure[b] = min(sure[a], share), min(sure[b], 1 - share)
        best = int(votes.argmax())
        return self.classes[best], float(sure[best])


class LanguageModel:
    """Families first, then the languages of the chosen family."""

    def __init__(self, texts: list[str], languages: list[str]):
        rows, labels = [], []
        for text, language in zip(texts, languages):
            found = letter_features(text)
            if found is not None:
                rows.append(found)
                labels.append(language)
        matrix, names = np.array(rows, np.float32).reshape(len(rows), FEATURES), np.array(labels, object)
        families = np.array([FAMILY_OF.get(x, x) for x in labels], object)
        self.family = OneVersusOne(matrix, families)
        self.within = {f: OneVersusOne(matrix[families == f], names[families == f]) for f in self.family.classes}

    def predict(self, text: str | None) -> tuple[str, float]:
        row = letter_features(text) if text else None
        if row is None or not self.within:
            return UNDETERMINED, 0.0
        family, first = self.family.predict(row)
        language, second = self.within[family].predict(row)
        return language, first * second


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  lang_col: str = "lang") -> LanguageModel:
    """A model from at most SAMPLE of the rows that have a text and a language."""
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    # Ids are chosen first, so that texts outside the sample are not sorted.
    keys = rows.select(F.xxhash64(id_col).alias("order")).orderBy("order").limit(SAMPLE)
    last = keys.agg(F.max("order")).first()[0]
    sample = rows.where(F.xxhash64(id_col) <= F.lit(last)).select(text_col, lang_col).limit(SAMPLE).collect()
    return LanguageModel([r[0] for r in sample], [r[1] for r in sample])


def identify_languages(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every document."""
    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    found = documents.select(F.col(id_col).alias("doc_id"), predicted(F.col(text_col)).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")


def run_language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the whole documents table; a fifth of the ids is held out from fitting."""
    documents = read_corpus(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = fit_languages(documents.where(~held_out))
    return identify_languages(documents, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
