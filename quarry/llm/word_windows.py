"""Hashes of all word windows of many texts at once.

Words are the stretches between ASCII white space. Hashes have 64 bits; two different windows
share one with a probability of about 5e-20.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np

#: Odd multipliers of the rolling hashes over the bytes of a word and the words of a window.
BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
#: Texts are hashed in groups of this many characters, to bound memory.
GROUP_CHARS = 500_000


@functools.lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``base`` and of its inverse modulo 2**64."""
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def _rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for each start and end, equal for equal slices."""
    up, down = _powers(base, 1 << max(16, int(len(values)).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * down[starts])


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class WordStream:
    """The words of a group of texts in one row, with the place of each text in it."""

    def __init__(self, words: list[list[bytes]]):
        self.counts = np.array([len(w) for w in words], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])
        joined = np.frombuffer(b" ".join([b" ".join(w) for w in words if w]), np.uint8)
        blanks = np.flatnonzero(joined == 32)
        if len(joined):
            begin, end = np.append(0, blanks + 1), np.append(blanks, len(joined))
            self.hashes = _rolling(joined.astype(np.uint64) + np.uint64(1), begin, end, BYTE_BASE)
        else:
            self.hashes = np.zeros(0, np.uint64)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each window of ``size`` words within one text starts in the row, and its hash."""
        full = np.maximum(self.counts - size + 1, 0)
        skipped = np.cumsum(self.counts - full) - (self.counts - full)
        at = np.arange(full.sum()) + np.repeat(skipped, full)
        return at, _rolling(self.hashes, at, at + size, WORD_BASE)

    def routes(self, size: int, unit: int = 4) -> np.ndarray:
        """For the window of ``size`` words at each place the smallest hash of its ``unit``-word stretches.

        Equal windows have equal routes, and most neighbours share one. Places from which no
        window fits into its text have no meaningful route.
        """
        at = np.arange(max(0, len(self.hashes) - unit + 1))
        least, width, wanted = _rolling(self.hashes, at, at + unit, WORD_BASE), 1, size - unit + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[: len(least) - step], least[step:])
            width += step
        return least

    def text_of(self, at: np.ndarray) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.searchsorted(self.starts, at, side="right") - 1


def word_streams(texts: Iterable[str | None]) -> Iterator[tuple[int, list[list[bytes]], WordStream]]:
    """Split texts in groups: the number of the group's first text, its words, and their stream."""
    first, size, words = 0, 0, []
    for text in texts:
        words.append((text or "").encode().split())
        size += len(text or "")
        if size >= GROUP_CHARS:
            yield first, words, WordStream(words)
            first, size, words = first + len(words), 0, []
    if words:
        yield first, words, WordStream(words)
