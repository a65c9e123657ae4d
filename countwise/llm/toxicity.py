"""Toxicity scores from a weighted grammar of insulting and threatening clauses.

Finite-state transducers turn a clause into a string of word classes (insult, threat,
target, negation, reported speech) and read it from left to right into one of five forms:
a plain insult, an insult aimed at someone, a denied insult, a reported insult, a threat
against someone. Each form has a weight, and the weights of a text's clauses add up to its
score. A word by itself decides nothing: an insult counts less when denied or quoted.

The insults known beforehand are extended by word stems learned from labelled documents:
a stem is taken if most documents full of it are toxic and no stem taken before explains
them, and it weighs as much as its share of toxic documents. Ordinary words may begin like a
learned stem, so its weight is spread over the pages of a long text. The forms' weights are
fitted to the same documents, starting from the defaults.
Learning uses at most SAMPLE labelled documents, in the order of their hashed ids.

Edge cases: a null or empty text has no clauses and gets the base score; repeated rows are
scored row by row; without labels the default lexicon and weights are used; an empty table
gives an empty result; columns other than id and text play no part in a score.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.tables import read_corpus

#: Labelled documents learned from, at most.
SAMPLE = 10_000
#: Lengths of the word stems that may be learned.
STEM_LENGTHS = (4, 5, 6, 7, 8)
#: A stem needs so many toxic documents of its own, and so large a share of toxic ones.
LEAST_DOCUMENTS = 3
LEAST_PRECISION = 0.5
#: Characters of a page. A document is full of a stem if it has one on every page.
PAGE = 1200
#: Candidate stems that are compared with each other, at most.
MOST_STEMS = 5000
#: From this score on, a text counts as toxic.
THRESHOLD = 0.3

#: Word classes of the grammar. Insults match as stems, the others as whole words.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "trash", "clown", "worthless", "pathetic", "disgusting",
           "imbecile", "bastard", "asshole", "dumbass", "arschloch", "dummkopf", "trottel", "connard", "abruti",
           "salaud", "estúpido", "imbécil", "gilipollas", "cabrón")
THREATS = ("kill", "hurt", "murder", "shoot", "stab", "strangle", "töten", "umbringen", "tuer", "frapper", "matar",
           "golpear")
TARGETS = ("you", "your", "he", "she", "they", "them", "him", "her", "dich", "dir", "euch", "tu", "toi", "vous",
           "usted", "ustedes", "ti")
NEGATIONS = ("not", "no", "never", "isn't", "aren't", "nicht", "kein", "keine", "nie", "pas", "jamais", "nunca",
             "ningún")
REPORTS = ("said", "says", "called", "calls", "wrote", "claimed", "quoted", "sagte", "nannte", "schrieb", "dit",
           "appelé", "écrit", "dijo", "llamó", "escribió")

FORMS = ("plain", "aimed", "denied", "reported", "threat")
#: Weights before any labels are seen: the base score and one weight for each form.
DEFAULT_WEIGHTS = (-3.0, 4.0, 5.0, 1.0, 1.0, 4.0)

#: The forms over class letters: I insult, H threat, T target, N negation, R reported speech.
GRAMMAR = re.compile(r"(?P<reported>R[TN]*I)|(?P<denied>NT?I)|(?P<aimed>TI|IT)|(?P<threat>H+T|TH)|(?P<plain>I)")
#: Characters that end a clause, and the widest gap between two of its classed words.
CLAUSE_END = re.compile(r"[.!?;:\n]")
WIDEST_GAP = 30


class Grammar:
    """The transducers over one lexicon: from text to counts of clause forms."""

    def __init__(self, stems: dict[str, float]):
        self.words = ahocorasick.Automaton()
        for stem, weight in stems.items():
            self.words.add_word(stem, ("I", len(stem), weight, True))
        for letter, words in (("T", TARGETS), ("N", NEGATIONS), ("R", REPORTS), ("H", THREATS), ("I", INSULTS)):
            for word in words:
                self.words.add_word(word, (letter, len(word), 1.0, False))
        self.words.make_automaton()

    def clauses(self, text: str) -> list[tuple[str, list[float]]]:
        """Class letters of each clause that has any, and each letter's weight."""
        text = text.lower()
        pages = max(1.0, len(text) / PAGE)
        found, last = [], -WIDEST_GAP - 1
        for end, (letter, length, weight, learned) in self.words.iter(text):
            start = end - length + 1
            if start and text[start - 1].isalpha() or letter != "I" and text[end + 1:end + 2].isalpha():
                continue
            if start < last:  # a longer stem of the same word
                continue
            if start - last > WIDEST_GAP or CLAUSE_END.search(text, last, start):
                found.append(("", []))
            found[-1] = found[-1][0] + letter, found[-1][1] + [weight / pages if learned else weight]
            last = end + 1
        return found

    def forms(self, text: str) -> np.ndarray:
        """How strongly each form occurs: the logarithm of one plus its summed weights, base 2."""
        counts = dict.fromkeys(FORMS, 0.0)
        for letters, weights in self.clauses(text):
            for match in GRAMMAR.finditer(letters):
                counts[match.lastgroup] += min(weights[match.start():match.end()])
        return np.log2(1 + np.array([counts[form] for form in FORMS], np.float64))


class ToxicityModel(NamedTuple):
    """Learned stems with their weights, and the weights of base and forms."""
    stems: dict[str, float] = {}
    weights: tuple[float, ...] = DEFAULT_WEIGHTS


def choose_stems(stems: list[str], documents: list[tuple[bool, list[int]]]) -> dict[str, float]:
    """Stems that explain toxic documents, the one that explains most first, with their toxic share.

    ``documents`` holds, for each document, whether it is toxic and which stems it has.
    """
    toxic: list[set[int]] = [set() for _ in stems]
    clean = [0] * len(stems)
    for number, (is_toxic, held) in enumerate(documents):
        for k in held:
            if is_toxic:
                toxic[k].add(number)
            else:
                clean[k] += 1
    share = [len(t) / max(1, len(t) + c) for t, c in zip(toxic, clean)]
    left, chosen = set(range(len(stems))), {}
    unexplained = set().union(*toxic)

    def gain(k: int) -> tuple:
        return len(toxic[k] & unexplained) * share[k] ** 2, -len(stems[k]), stems[k]

    while left:
        best = max(left, key=gain)
        if len(toxic[best] & unexplained) < LEAST_DOCUMENTS:
            break
        chosen[stems[best]] = share[best]
        unexplained -= toxic[best]
        left.remove(best)
    return chosen


def _learn_stems(sample: DataFrame) -> dict[str, float]:
    """Stems from ``sample`` (doc_id, text, toxic); counting is done by Spark."""
    words = F.filter(F.split(F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " "), " "),
                     lambda w: F.length(w) >= min(STEM_LENGTHS))
    cut = F.filter(F.flatten(F.transform(words, lambda w: F.array(
        *[F.when(F.length(w) >= n, F.substring(w, 1, n)) for n in STEM_LENGTHS]))), lambda s: s.isNotNull())
    # In sorted order, a stem that occurs n times stands n - 1 places further on once more.
    pages = F.greatest(F.lit(1), F.ceil(F.length("text") / PAGE).cast("int"))
    listed = sample.select("doc_id", "toxic", pages.alias("pages"), F.sort_array(cut).alias("stems"))
    full_of = F.zip_with("stems", F.slice("stems", F.col("pages"), F.size("stems")), lambda a, b: F.when(a == b, a))
    held = listed.select("doc_id", "toxic", F.explode(F.array_compact(F.array_distinct(full_of))).alias("stem"))
    bad = F.sum(F.col("toxic").cast("int"))
    stems = [r[0] for r in held.groupBy("stem").agg(bad.alias("bad"), F.count(F.lit(1)).alias("all"))
             .where((F.col("bad") >= LEAST_DOCUMENTS) & (F.col("bad") >= LEAST_PRECISION * F.col("all")))
             .orderBy(F.desc("bad"), "stem").limit(MOST_STEMS).collect()]
    if not stems:
        return {}
    listed = sample.sparkSession.createDataFrame(list(enumerate(stems)), "number int, stem string")
    rows = held.join(F.broadcast(listed), "stem").groupBy("doc_id", "toxic").agg(F.collect_list("number")).collect()
    chosen = choose_stems(stems, [(bool(r[1]), r[2]) for r in rows])
    return {stem: weight for stem, weight in chosen.items() if not any(word.startswith(stem) for word in INSULTS)}


def fit_weights(forms: np.ndarray, toxic: np.ndarray, pull: float = 2.0) -> tuple[float, ...]:
    """Logistic weights of the forms, pulled towards the defaults where labels say little."""
    start = np.array(DEFAULT_WEIGHTS)
    rows = np.column_stack([np.ones(len(forms)), forms])
    weights = start.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - toxic) + pull * (weights - start)
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + pull * np.eye(len(start))
        weights -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return tuple(float(w) for w in weights)


def fit_toxicity(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                 text_col: str = "text") -> ToxicityModel:
    """A model from ``labels`` (doc_id, toxic 0 or 1) and the texts of their documents."""
    chosen = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(
        (F.max("toxic") > 0).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id")
    stems = _learn_stems(sample)

    @F.pandas_udf("array<double>")
    def forms(values: pd.Series) -> pd.Series:
        grammar = Grammar(stems)
        return pd.Series([grammar.forms(v) for v in values])

    rows = sample.select(forms("text"), "toxic").collect()
    if not rows:
        return ToxicityModel()
    return ToxicityModel(stems, fit_weights(np.array([r[0] for r in rows]), np.array([float(r[1]) for r in rows])))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``document`` (the given row) and its ``score`` from 0 to 1."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        grammar, weights = Grammar(model.stems), np.array(model.weights)
        return pd.Series([1 / (1 + np.exp(-np.clip(weights[0] + grammar.forms(t) @ weights[1:], -30, 30)))
                          for t in texts], dtype="float64")

    return documents.select(F.struct("*").alias("document"),
                            scored(F.coalesce(F.col(text_col), F.lit(""))).alias("score"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD,
               text_col: str = "text") -> DataFrame:
    """The documents, with all columns, that score below the threshold."""
    return score_toxicity(documents, model, text_col).where(F.col("score") < threshold).select("document.*")


def held_out(id_col: str = "doc_id"):
    """The quarter of the ids that is never learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the whole documents table, learned from the labels that are not held out."""
    documents = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, read_corpus(spark, tables_dir, "labels").where(~held_out()))
    return score_toxicity(documents, model).select(
        "document.doc_id", held_out("document.doc_id").alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
