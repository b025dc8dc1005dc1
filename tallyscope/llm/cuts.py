"""Encoding texts cut by cut, so that a cut met before costs one dictionary lookup."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import islice

import numpy as np

#: Cuts kept before starting afresh, which bounds a task's memory.
KEPT_CUTS = 1_000_000


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of the consecutive runs of the given sizes begins, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes)])


class _Numbers(dict):
    """Numbers its keys in the order in which they are first looked up."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class CutCache:
    """``encode`` turns a list of new cuts into all their ids and each cut's number of ids."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], kept: int = KEPT_CUTS):
        self.encode, self.kept = encode, kept
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbers()
        self.ids, self.offsets = np.empty(0, np.int32), np.zeros(1, np.int64)

    def ids_of(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, given as lists of cuts, and where each text's ids begin (and end)."""
        seen, rows, counts = self._known_before(), [], []
        for cuts in texts:
            rows.extend(map(self.known.__getitem__, cuts))
            counts.append(len(cuts))
        return self._found(seen, np.array(rows, np.int64), np.array(counts, np.int64))

    def ids_of_numbered(self, cuts: Sequence[str], rows: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts of ``counts`` cuts each, all given one after another as ``rows`` of ``cuts``."""
        seen = self._known_before()
        known = np.fromiter(map(self.known.__getitem__, cuts), np.int64, len(cuts))
        return self._found(seen, known[rows], counts)

    def _known_before(self) -> int:
        if len(self.known) > self.kept:
            self._forget()
        return len(self.known)

    def _found(self, seen: int, row: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > seen:
            ids, sizes = self.encode(list(islice(self.known, seen, None)))
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])
        sizes = self.offsets[row + 1] - self.offsets[row]
        bounds = offsets(sizes)
        found = self.ids[np.repeat(self.offsets[row] - bounds[:-1], sizes) + np.arange(bounds[-1])]
        return found, bounds[offsets(counts)]
