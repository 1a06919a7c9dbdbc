"""Token ids of whole texts, encoding each distinct word once.

Many tokenizers never join text across white space. For them a text's ids are its words' ids
in a row, and most words of a corpus have been seen before.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

#: Ids kept for known words; beyond it the memory starts afresh, which costs time only.
MEMORY_IDS = 4_000_000


def flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many of them each word has."""
    counts = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, int(counts.sum())), counts


class WordCodes:
    """Ids of byte spans, remembered by their content.

    ``encode`` turns words into all their ids in a row and the number of ids of each.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[bytes, int] = {}
        self._ids = np.zeros(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        ids, counts = self._encode([word.decode() for word in words])
        self._slots.update(zip(words, range(len(self._slots), len(self._slots) + len(words))))
        self._ends = np.concatenate([self._ends, len(self._ids) + np.cumsum(counts)])
        self._ids = np.concatenate([self._ids, ids])

    def encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each span."""
        if len(self._ids) > MEMORY_IDS:
            self._forget()
        _, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        new = [word for word in words if word not in self._slots]
        if new:
            self._learn(new)
        slots = np.fromiter(map(self._slots.__getitem__, words), np.int64, len(words))
        bounds = self._ends
        counts = (bounds[slots + 1] - bounds[slots])[place]
        begin = bounds[slots][place]
        total = int(counts.sum())
        index = np.arange(total) + np.repeat(begin - (np.cumsum(counts) - counts), counts)
        return self._ids[index], counts
