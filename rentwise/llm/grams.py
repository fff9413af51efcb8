"""Byte q-grams of many texts at once: normalised buffers and exact lookup in a fixed set."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Letters A to Z in lower case, every other ASCII character but letters and digits as a space.
PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)
POSITIONS_AT_ONCE = 1 << 20
FILTER_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one buffer, with a space around each and eight more at the end, and their starts."""
    starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return np.frombuffer(b" " + b" ".join(texts) + b" " * 9, np.uint8), starts


def grams(data: np.ndarray, start: int, stop: int, width: int) -> np.ndarray:
    """The ``width`` bytes from each position on, up to eight, as one number each."""
    whole = np.ndarray((max(0, min(stop, len(data) - 7) - start),), "<u8", data, start, (1,))
    return whole & np.uint64((1 << 8 * width) - 1)


class GramSet:
    """A sorted set of q-grams; a small bit table turns away most of the others before the search."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys.astype(np.uint64))
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self._slots(self.keys)] = True

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys * _SPREAD) >> np.uint64(64 - FILTER_BITS)

    def find(self, data: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in ``data`` whose q-gram is in the set, and its place in ``keys``, part by part."""
        for start in range(0, len(data), POSITIONS_AT_ONCE):
            found = grams(data, start, start + POSITIONS_AT_ONCE, width)
            at = np.flatnonzero(self.seen[self._slots(found)])
            index = np.searchsorted(self.keys, found[at])
            same = index < len(self.keys)
            same[same] = self.keys[index[same]] == found[at[same]]
            yield at[same] + start, index[same]


def in_parts(texts: list[bytes], size: int = 4 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """Groups of neighbouring texts of about ``size`` bytes each, with the place of their first."""
    first, total = 0, 0
    for i, text in enumerate(texts):
        if total and total + len(text) > size:
            yield first, texts[first:i]
            first, total = i, 0
        total += len(text)
    if first < len(texts):
        yield first, texts[first:]
