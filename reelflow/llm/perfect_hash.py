"""A minimal perfect hash: every key of a fixed set has its own number below the set's size.

Keys are hashed to twice as many slots as there are keys.  Those alone in their slot are done
and get the next numbers; the others go on to the next, smaller table, until none is left.
"""

from __future__ import annotations

import numpy as np

from reelflow.llm.text_arrays import mix

SLOTS_PER_KEY = 2


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64((level + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    return (mix(keys.view(np.uint64) + seed) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """``keys`` are different 64-bit integers; afterwards they are in order of their numbers."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, done, placed = keys, 0, []
        while len(left):
            size = SLOTS_PER_KEY * len(left)
            slots = _slots(left, len(self.levels), size)
            alone = np.bincount(slots, minlength=size)[slots] == 1
            numbers = np.full(size, -1, np.int32)
            numbers[slots[alone]] = np.arange(done, done + alone.sum())
            self.levels.append(numbers)
            placed.append(left[alone])
            done += len(placed[-1])
            left = left[~alone]
        self.keys = np.concatenate(placed) if placed else keys

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, and -1 for keys outside the set."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, numbers in enumerate(self.levels):
            here = numbers[_slots(keys[left], level, len(numbers))]
            found[left[here >= 0]] = here[here >= 0]
            left = left[here < 0]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)
