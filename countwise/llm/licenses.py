"""Finding license notices in texts, with matched coverage and spans.

Every template is winnowed: of each window of neighbouring character runs, the one with
the least hash is its fingerprint. An inverted index from fingerprints to templates picks
candidate places, and banded alignment of the template there tells how much of it the text
holds, and where. Any unchanged stretch of at least GRAM + WINDOW - 1 characters of a
template yields a candidate. Long templates are aligned piece by piece.

The templates are one parameter of bounded size, so each task holds their index whole.

Edge cases: a null text holds no notice; repeated rows are reported row by row; an empty
table gives an empty result; other columns play no part.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm.passage_search import Passage, PassageIndex, batches, gram_hashes, normalised
from countwise.llm.tables import read_corpus

GRAM = 8
WINDOW = 5
PIECE = 120
CHARS_PER_EDIT = 10
#: A character that no template holds.
NOTHING = chr(0x10FFFE)
#: Share of a template's characters that a text must hold.
LEAST_COVERAGE = 0.8

#: Common notices, by license.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
)


def winnowed(codes: np.ndarray) -> np.ndarray:
    """Positions of the character runs with the least hash of each window, the last of equal ones."""
    hashes = gram_hashes(codes, GRAM)
    if len(hashes) <= WINDOW:
        return np.arange(len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)[:, ::-1]
    return np.unique(np.arange(len(windows)) + WINDOW - 1 - windows.argmin(1))


class LicenseFinder:
    """The indexed templates."""

    def __init__(self, templates):
        self.names, self.lengths, pieces, self.owners = [], [], [], []
        for name, text in templates:
            codes = normalised([text.strip(" .")]).codes
            codes = codes[codes < 0x10FFFF]
            self.names.append(name)
            self.lengths.append(len(codes))
            for start in range(0, len(codes), PIECE):
                piece = codes[start:start + PIECE]
                if len(piece) >= GRAM:
                    pieces.append(Passage(len(self.owners), piece, len(piece) // CHARS_PER_EDIT, winnowed(piece), 1))
                    self.owners.append(len(self.names) - 1)
        self.index = PassageIndex(pieces, GRAM)

    def _places(self, texts: list[str]) -> dict[tuple[int, int], list[tuple[int, int, int]]]:
        """(start, end, characters held) of every place of each piece, by text number and piece.

        Of two equal places near each other one search finds only the first, so texts are
        searched again without what was found until nothing is left.
        """
        places: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        left = dict(enumerate(texts))
        while left:
            numbers, spans = list(left), {}
            for n, piece, edits, length, start, end in self.index.search(list(left.values())):
                places.setdefault((numbers[n], piece), []).append((start, end, length - edits))
                spans.setdefault(numbers[n], set()).add((start, end))
            left = {n: _without(left[n], found) for n, found in spans.items()}
        return places

    def search(self, texts: list[str], least: float) -> list[tuple[int, str, float, int, int]]:
        """(text number, license, coverage, start, end); of overlapping notices the best-covered one."""
        hits: dict[tuple[int, int], list[tuple[int, int, int, int]]] = {}
        for (text, piece), places in self._places(texts).items():
            hits.setdefault((text, self.owners[piece]), []).extend(
                (start, end, piece, held) for start, end, held in _distinct(places))
        rows = sorted((text, -held / self.lengths[k], start - end, self.names[k], start, end)
                      for (text, k), found in hits.items() for start, end, held in _copies(found)
                      if held >= least * self.lengths[k])
        kept: list[tuple[int, str, float, int, int]] = []
        taken: list[tuple[int, int, int]] = []
        for text, coverage, _, name, start, end in rows:
            at = bisect_left(taken, (text, end, 0))  # the last one that starts before this one's end
            if not at or taken[at - 1][0] != text or taken[at - 1][2] <= start:
                taken.insert(at, (text, start, end))
                kept.append((text, name, -coverage, start, end))
        return kept


def _without(text: str, spans: set[tuple[int, int]]) -> str:
    """The text with the spans replaced by as many characters that match nothing."""
    parts, at = [], 0
    for start, end in sorted(spans):
        parts += [text[at:start], NOTHING * (end - max(at, start))]
        at = max(at, end)
    return "".join(parts) + text[at:]


def _distinct(places: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The best of places (start, end, held) that overlap by more than half."""
    kept: list[tuple[int, int, int]] = []
    for start, end, held in sorted(places):
        if kept and 2 * (kept[-1][1] - start) > end - start:
            kept[-1] = max(kept[-1], (start, end, held), key=lambda place: place[2])
        else:
            kept.append((start, end, held))
    return kept


def _copies(hits: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int]]:
    """(start, end, characters held) of each copy of a template, from hits (start, end, piece, held).

    A piece belongs to the copy whose last piece comes before it in the template and ends
    close before it in the text.
    """
    reach = 2 * PIECE * (1 + max(hit[2] for hit in hits) - min(hit[2] for hit in hits))
    done, near = [], []
    for start, end, piece, held in sorted(hits):
        done += [copy for copy in near if start - copy[1] > reach]
        near = [copy for copy in near if start - copy[1] <= reach]
        fits = [copy for copy in near if copy[3] < piece
                and -GRAM <= start - copy[1] <= PIECE * (2 * (piece - copy[3]) - 1)]
        if fits:
            copy = max(fits, key=lambda c: c[3])
            copy[1:] = end, copy[2] + held, piece
        else:
            near.append([start, end, held, piece])
    return [(start, end, held) for start, end, held, _ in done + near]


def license_notices(documents: DataFrame, templates=TEMPLATES, least: float = LEAST_COVERAGE,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, license, coverage, start, end) of each notice, in characters of the text."""
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = LicenseFinder(templates)
        for frame in frames:
            rows = [(first + n, *rest) for first, some in batches(frame["text"].tolist())
                    for n, *rest in finder.search(some, least)]
            found = pd.DataFrame(rows, columns=["row", "license", "coverage", "start", "end"])
            found.insert(0, "doc_id", frame["doc_id"].iloc[found.pop("row").astype(int)].to_numpy())
            yield found

    rows = documents.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("doc_id"),
                                                               F.col(text_col).alias("text"))
    return rows.mapInPandas(search, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                                    "license string, coverage double, start long, end long")


def run_license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the whole documents table."""
    return license_notices(read_corpus(spark, tables_dir, "documents"))
