"""Vectorised word and n-gram hashing over Arrow text columns.

Texts are processed as UTF-8 bytes, many documents at a time, without a
Python object per word.  A token is a longest run of word bytes (ASCII
letters, digits, underscore and every non-ASCII character) or of punctuation;
white space separates tokens.  Case is folded for ASCII and Latin-1 letters.
Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Documents are taken together up to about this many bytes; a longer document
# is taken alone, whole.  Hashing holds several 8-byte numbers for each byte.
CHUNK_BYTES = 1 << 18

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x100000001B3)
_BASE_INVERSE = np.uint64(pow(0x100000001B3, -1, 1 << 64))

SPACE, WORD, MARK = 0, 1, 2


def _byte_classes() -> np.ndarray:
    classes = np.full(256, MARK, np.uint8)
    for b in range(256):
        if b >= 0x80 or chr(b).isalnum() or b == ord("_"):
            classes[b] = WORD
        elif b <= 0x20 or b == 0x7F:
            classes[b] = SPACE
    return classes


_CLASSES = _byte_classes()
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can be used."""
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIER
    return x ^ (x >> np.uint64(29))


class _Powers:
    """Powers of the hash base and of its inverse, kept as long as needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            step = np.full(size, _BASE)
            back = np.full(size, _BASE_INVERSE)
            step[0] = back[0] = 1
            self.up, self.down = np.multiply.accumulate(step), np.multiply.accumulate(back)
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class Texts:
    """The bytes of some documents: ``data``, and where each begins and ends.

    ``first`` is the position of the first document in its column.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray, first: int) -> None:
        self.bounds, self.first = bounds, first
        self.lower = _LOWER[data]
        # Capital Latin-1 letters are 0xC3 0x80-0x9E, lower-case ones 0xC3 0xA0-0xBE.
        if len(data) > 1:
            capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
            self.lower[1:][capital] += 32
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the folded bytes of each span."""
        up, down = _POWERS.get(len(self.lower) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.lower) + 1, np.uint64)
            np.cumsum((self.lower + np.uint64(1)) * up[: len(self.lower)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def tokens(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, end, class and document of every token, in text order."""
        n = len(self.lower)
        if n == 0:
            none = np.zeros(0, np.int64)
            return none, none, none.astype(np.uint8), none
        kind = _CLASSES[self.lower]
        edge = np.ones(n + 1, bool)
        edge[1:n] = kind[1:] != kind[:-1]
        edge[self.bounds] = True
        cuts = np.flatnonzero(edge)
        starts, ends = cuts[:-1], cuts[1:]
        kept = kind[starts] != SPACE
        starts, ends = starts[kept], ends[kept]
        docs = np.searchsorted(self.bounds, starts, side="right") - 1
        return starts, ends, kind[starts], docs


def texts(column: pa.Array) -> Iterator[Texts]:
    """The documents of a string column in chunks, in order, each exactly once."""
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        span = offsets[first : last + 1]
        yield Texts(data[span[0] : span[-1]], span - span[0], first)
        first = last
