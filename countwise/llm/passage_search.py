"""Finding known passages in texts, allowing for edits.

Texts are searched many at a time as one array of characters. Case, punctuation and the
width of gaps don't count: letters and digits are lower-cased and everything between
them becomes one space. Positions refer to the original text.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

#: Characters searched at once; a longer text is one batch of its own.
BATCH_CHARS = 1 << 20
#: Stands between texts; a run of them costs more edits than any passage may have.
BORDER = 0x10FFFF
BORDER_RUN = 64


def _lowered(kept: Callable[[str], bool]) -> np.ndarray:
    """For each character up to U+FFFF: its lower case if it is kept, else a space."""
    table = np.full(1 << 16, 32, np.uint32)
    for code in range(1 << 16):
        char = chr(code)
        if kept(char):
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


LETTERS = _lowered(str.isalnum)
#: Keeps letters only.
ALPHABET = _lowered(str.isalpha)
#: Keeps punctuation, so that words are those of ``str.split``.
VISIBLE = _lowered(lambda char: not char.isspace())


class Characters(NamedTuple):
    """Normalised characters, where each stood, and where each text starts."""
    codes: np.ndarray
    places: np.ndarray
    starts: np.ndarray


def normalised(texts: list[str], table: np.ndarray = LETTERS) -> Characters:
    """The texts as one array, with borders between them."""
    border = chr(BORDER) * BORDER_RUN
    joined = np.frombuffer((border.join(texts) + border).encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(joined < 1 << 16, table[joined & 0xFFFF], joined)
    gap = codes == 32
    places = np.flatnonzero(~(gap & np.concatenate([[True], gap[:-1]])))
    starts = np.cumsum([0] + [len(t) + BORDER_RUN for t in texts[:-1]]) if texts else np.zeros(0, np.int64)
    return Characters(codes[places], places, starts)


def gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` characters.

    Hashes of runs twice as long are put together from two shorter ones.
    """
    count = max(0, len(codes) - length + 1)
    base, power, span = 0x9E3779B97F4A7C15, 1, 1
    doubled, out, used = codes.astype(np.uint64), np.zeros(count, np.uint64), 0
    while used < length:
        if length & span:
            out += doubled[used:used + count] * np.uint64(power)
            power, used = power * pow(base, span, 1 << 64) % (1 << 64), used + span
        doubled = doubled[:-span] + doubled[span:] * np.uint64(pow(base, span, 1 << 64))
        span *= 2
    out ^= out >> np.uint64(29)
    return out


def edit_distances(passages: list[np.ndarray], codes: np.ndarray, begins: np.ndarray,
                   band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Banded alignment of each passage to ``codes`` near its ``begin``.

    Returns the fewest edits with free ends in the text, and the aligned start and end. The
    alignment may drift from the diagonal of ``begin`` by up to ``band`` characters.
    All passages advance together, one character a step.
    """
    n, width = len(passages), 2 * band + 1
    lengths = np.array([len(p) for p in passages])
    own = np.zeros((n, lengths.max()), np.uint32)
    for row, passage in zip(own, passages):
        row[:len(passage)] = passage
    offsets = np.arange(width)
    cost = np.zeros((n, width), np.int32)
    came = begins[:, None] - band + offsets[None, :]
    best = cost.copy(), came.copy()
    for i in range(own.shape[1]):
        at = begins[:, None] + i - band + offsets[None, :]
        there = codes[np.clip(at, 0, len(codes) - 1)]
        differs = (there != own[:, i:i + 1]) | (at < 0) | (at >= len(codes))
        step = cost + differs  # the passage's character against the text's
        skip = np.full_like(cost, 1 << 20)
        skip[:, :-1] = cost[:, 1:] + 1  # the passage's character left out of the text
        skipped = skip < step
        from_next = np.concatenate([came[:, 1:], came[:, -1:]], axis=1)
        step, start = np.where(skipped, skip, step), np.where(skipped, from_next, came)
        # Characters added in the text: the least cost to the left, plus the distance.
        packed = (step - offsets).astype(np.int64) * width + offsets
        source = np.minimum.accumulate(packed, axis=1) % width
        cost = np.take_along_axis(step, source, 1) + (offsets - source)
        came = np.take_along_axis(start, source, 1)
        ended = lengths == i + 1
        if ended.any():
            best[0][ended], best[1][ended] = cost[ended], came[ended]
    column = best[0].argmin(1)
    rows = np.arange(n)
    return best[0][rows, column], best[1][rows, column], begins + lengths - band + column


class Passage(NamedTuple):
    """A piece of a known text: the text's id, the normalised characters and the edits allowed."""
    key: int
    codes: np.ndarray
    edits: int
    #: Positions of the character runs to index, and how many of them a match must share.
    grams: np.ndarray
    shared: int


class PassageIndex:
    """An inverted index from character runs to the passages that hold them."""

    def __init__(self, passages: list[Passage], gram: int):
        self.passages, self.gram = passages, gram
        self.band = max([p.edits for p in passages], default=0) + 1
        hashes = [gram_hashes(p.codes, gram)[p.grams] for p in passages]
        every = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.owner = np.repeat(np.arange(len(passages)), [len(h) for h in hashes])[order]
        self.offset = np.concatenate([p.grams for p in passages])[order] if passages else order
        self.hashes, self.first, self.count = np.unique(every[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.hashes & np.uint64((1 << 22) - 1)] = True
        self.shared = np.array([p.shared for p in passages])

    def _regions(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages and the diagonals where enough of their character runs occur.

        Hits are counted in bands of diagonals, each overlapping the next by half.
        """
        hashes = gram_hashes(codes, self.gram)
        at = np.flatnonzero(self.seen[hashes & np.uint64((1 << 22) - 1)])
        slot = np.searchsorted(self.hashes, hashes[at])
        slot[slot == len(self.hashes)] = 0
        true = self.hashes[slot] == hashes[at] if len(self.hashes) else np.zeros(0, bool)
        at, slot = at[true], slot[true]
        count = self.count[slot]
        which = np.repeat(self.first[slot] - np.cumsum(count) + count, count) + np.arange(count.sum())
        diagonal = np.repeat(at, count) - self.offset[which] + BORDER_RUN * 64
        lines = len(codes) // self.band + BORDER_RUN * 64
        key, found = np.unique(self.owner[which] * lines + diagonal // self.band, return_counts=True)
        after = np.zeros_like(found)
        near = np.flatnonzero(key[1:] == key[:-1] + 1)
        after[near] = found[near + 1]
        enough = found + after >= self.shared[key // lines]
        # A match whose hits start in the second half is found from the band after it.
        return (key // lines)[enough], (key % lines)[enough] * self.band - BORDER_RUN * 64 + self.band

    def search(self, texts: list[str]) -> list[tuple[int, int, int, int, int, int]]:
        """(text number, key, edits, passage length, start, end) of each passage found."""
        out = []
        if not self.passages or not texts:
            return out
        chars = normalised(texts)
        owners, begins = self._regions(chars.codes)
        for i in range(0, len(owners), 512):
            which, begin = owners[i:i + 512], begins[i:i + 512]
            own = [self.passages[k] for k in which]
            edits, start, end = edit_distances([p.codes for p in own], chars.codes, begin, 2 * self.band)
            for p, e, a, b in zip(own, edits, start, end):
                if e <= p.edits:
                    a, b = chars.places[max(a, 0)], chars.places[min(b, len(chars.places)) - 1] + 1
                    text = int(np.searchsorted(chars.starts, a, "right")) - 1
                    out.append((text, p.key, int(e), len(p.codes), int(a - chars.starts[text]),
                                int(b - chars.starts[text])))
        return out


def batches(texts: list[str]):
    """(first number, texts) in runs of about BATCH_CHARS characters."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BATCH_CHARS:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text) + BORDER_RUN
    if start < len(texts):
        yield start, texts[start:]
