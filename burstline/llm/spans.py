"""Words and rolling hashes of many texts at once, as flat numpy arrays.

Hashes are Karp-Rabin polynomials modulo 2**64. Prefix sums of them are taken
once over a batch, after which the hash of any run of words is one
subtraction and one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd, so both have an inverse
_WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)


def pieces(batch: pa.RecordBatch, column: int, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cuts a batch so that the texts of each part take at most ``limit`` bytes, or are one text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        before = int(sizes[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield batch.slice(at, end - at)
        at = end


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The powers 0 to n of a base; those for a usual piece of text are kept."""
    powers = _POWERS.get(base)
    if powers is None or len(powers) <= n:
        powers = np.full(max(n, 1 << 20) + 1, base, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        if n <= 8 << 20:
            _POWERS[base] = powers
    return powers[: n + 1]


def _prefix(values: np.ndarray, base: int) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values))[:-1], out=sums[1:])
    return sums


class Words:
    """The words of a batch of texts: ``start`` and ``end`` (bytes in ``data``), ``row``, and ``first`` word of each row.

    Words are runs of bytes other than white space. With ``letters_only``,
    ASCII punctuation separates words too and A-Z count as a-z; without
    ``digits``, so do digits. Null texts have no words.
    """

    def __init__(self, texts: pa.Array, letters_only: bool = False, digits: bool = True):
        texts = pc.fill_null(texts, "").cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.zeros(0, np.uint8)
        self.data, self.text_start = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        gap, values = _WHITE_SPACE, _BYTE_VALUES
        if letters_only:
            codes = np.arange(256)
            lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
            gap, values = (codes < 128) & ~((lower >= 97) & (lower <= 122)), values[lower]
            if digits:
                gap = gap & ~((codes >= 48) & (codes <= 57))
        inside = ~gap[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        bounds = self.text_start[1:-1]
        bounds = bounds[(bounds > 0) & (bounds < len(inside))]
        opens[bounds] |= inside[bounds]  # a text's end also ends its last word
        closes[bounds - 1] |= inside[bounds - 1]
        self.start, self.end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.start, self.text_start)
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.first))
        sums = _prefix(values[self.data], _BASE)
        self._inverse = pow(_WORD_BASE, -1, 2**64)
        hashes = (sums[self.end] - sums[self.start]) * _powers(pow(_BASE, -1, 2**64), len(self.data))[self.start]
        hashes ^= hashes >> np.uint64(29)
        self._sums = _prefix(hashes * np.uint64(0xBF58476D1CE4E5B9), _WORD_BASE)

    def __len__(self) -> int:
        return len(self.start)

    def spelled(self, which: np.ndarray) -> pa.Array:
        """Some of the words as text, A-Z as a-z."""
        size = self.end[which] - self.start[which]
        ends = np.append(0, np.cumsum(size))
        data = self.data[np.repeat(self.start[which] - ends[:-1], size) + np.arange(ends[-1])]
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        return pa.Array.from_buffers(pa.large_string(), len(which), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())

    def run_hash(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes, as signed longs, of the runs of words from ``first`` up to ``end``; white space doesn't count."""
        hashes = (self._sums[end] - self._sums[first]) * _powers(self._inverse, len(self.start))[first]
        return (hashes ^ (hashes >> np.uint64(32))).view(np.int64)
