"""Texts as numpy arrays: characters, words and word shingles of many texts at once.

The hashes depend on the characters alone, so every worker and every run agrees.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# Characters handled in one go; a longer text is a slice of its own.
SLICE_CHARS = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A fixed one-to-one scrambling of 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: Iterable[str | None], max_chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Groups of consecutive texts (null as empty) with about ``max_chars`` characters."""
    group, size = [], 0
    for text in texts:
        text = text or ""
        if group and size + len(text) > max_chars:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and the offset at which each text starts
    (with the total length at the end)."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    return codes, np.cumsum([0, *map(len, texts)])


@lru_cache(maxsize=1)
def _word_characters() -> np.ndarray:
    return np.fromiter((chr(c).isalnum() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


@lru_cache(maxsize=4)
def _powers(base: int, length: int) -> np.ndarray:
    powers = np.full(length, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word (run of letters and digits, in lower case), and the
    number of the text that holds it."""
    codes, offsets = characters([t.lower() for t in texts])
    if not len(codes):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    inside = _word_characters()[codes]
    # Starts at a word character behind another kind of character or a text's start.
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(codes))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    # Polynomial hash of a word from the running hash of the whole slice.
    size = 1 << int(len(codes)).bit_length()
    inverse = pow(int(_BASE), -1, 1 << 64)
    running = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers(int(_BASE), size)[: len(codes)], out=running[1:])
    hashes = (running[ends] - running[starts]) * _powers(inverse, size)[starts]
    return mix(hashes), np.searchsorted(offsets, starts, side="right") - 1


def shingle_hashes(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's shingles of ``width`` words, ordered by text and
    hash, and the number of the text of each.  A text of fewer words has one shingle,
    all its words; a text without words has none."""
    words, owner = word_hashes(texts)
    if not len(words):
        return words, owner
    counts = np.bincount(owner, minlength=len(texts))
    first = np.cumsum(counts) - counts
    short = (counts > 0) & (counts < width)
    place = np.arange(len(words)) - first[owner]
    starts = (place + width <= counts[owner]) | (short[owner] & (place == 0))
    at = np.flatnonzero(starts)
    hashes = np.zeros(len(at), np.uint64)
    for k in range(width):
        there = place[at] + k < counts[owner[at]]
        word = np.where(there, words[np.minimum(at + k, len(words) - 1)], np.uint64(0))
        hashes = hashes * _BASE + word
    hashes, owner = mix(hashes), owner[at]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[fresh], owner[fresh]
