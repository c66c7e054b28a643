"""Links found between two blocks of items, boiled down before they leave a task."""

from __future__ import annotations

import numpy as np


def spanning_links(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few links that connect what the true cells of ``near`` connect.

    ``near[i, j]`` says that item ``left[i]`` is linked with ``right[j]``.  Every linked
    item is tied to the smallest item of its component, so their number grows with the
    items and not with the links.
    """
    rows, columns = np.nonzero(near)
    if not len(rows):
        return left[:0], right[:0]
    items, places = np.unique(np.concatenate([left[rows], right[columns]]), return_inverse=True)
    a, b = places[: len(rows)], places[len(rows) :]
    root = np.arange(len(items))
    while True:
        least = np.minimum(root[a], root[b])
        lower = root.copy()
        np.minimum.at(lower, a, least)
        np.minimum.at(lower, b, least)
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    tied = root != np.arange(len(items))
    return items[tied], items[root[tied]]
