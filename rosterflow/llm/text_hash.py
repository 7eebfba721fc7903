"""Vectorised hashing of the words of whole Arrow string columns.

A word is a run of bytes other than space and U+0009 to U+000D. Words are hashed straight from the
UTF-8 buffer with prefix sums of a polynomial, a piece of the buffer at a time, so memory stays
bounded for texts of any length and no Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
PIECE = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Finalizer that spreads every input bit over the 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its rows in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    return (np.cumprod(np.full(n + 1, BASE, U64)), np.cumprod(np.full(n + 1, inverse, U64)))


class WordHasher:
    """Hashes the words of a column; ``lower`` folds A-Z, ``stems`` adds hashes of the first bytes."""

    def __init__(self, lower: bool = True, stems: tuple[int, ...] = ()):
        self.lower, self.stems, self.powers = lower, stems, _powers(PIECE + 4096)

    def words(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hashes, a row of stem hashes for each length, first word of each row with the total at the end)."""
        data, offsets = utf8(column)
        first, last = int(offsets[0]), int(offsets[-1])
        out, stems, starts = [np.zeros(0, U64)], [np.zeros((len(self.stems), 0), U64)], [np.zeros(0, np.int64)]
        at = first
        while at < last:
            end = min(at + PIECE, last)
            while end < last and not SEPARATOR[data[end]]:
                rest = SEPARATOR[data[end:end + PIECE]]
                end += int(rest.argmax()) if rest.any() else len(rest)
            h, s, p = self._piece(data[at:end], offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at)
            out.append(h), stems.append(s), starts.append(p + at)
            at = end
        return (np.concatenate(out), np.concatenate(stems, 1), np.searchsorted(np.concatenate(starts), offsets))

    def _piece(self, data, breaks):
        inside = ~SEPARATOR[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[breaks] = inside[breaks]
        starts = np.flatnonzero(opens)
        if not len(starts):
            return np.zeros(0, U64), np.zeros((len(self.stems), 0), U64), starts
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | opens[1:]
        ends = np.flatnonzero(closes) + 1
        if len(data) >= len(self.powers[0]):
            self.powers = _powers(len(data))
        power, inverse = self.powers
        total = np.zeros(len(data) + 1, U64)
        np.cumsum(((LOWER[data] if self.lower else data).astype(U64) + U64(1)) * power[:len(data)], out=total[1:])
        hashed = mix((total[ends] - total[starts]) * inverse[starts])
        cuts = [np.minimum(ends, starts + n) for n in self.stems]
        stems = [mix((total[cut] - total[starts]) * inverse[starts] + U64(n)) for n, cut in zip(self.stems, cuts)]
        return hashed, np.array(stems, U64).reshape(len(stems), len(hashed)), starts


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Sorted distinct hashes of the ``n``-word shingles; fewer words make one shingle, none make none."""
    if len(words) < n:
        n = max(len(words), 1)
    rolled = np.full(max(len(words) - n + 1, 0), n, U64)
    for j in range(n):
        rolled = rolled * U64(BASE) + words[j:j + len(rolled)]
    return np.unique(mix(rolled))
