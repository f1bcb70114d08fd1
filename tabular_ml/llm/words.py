"""Words of Arrow text columns as 64-bit hashes, computed on the UTF-8 bytes with numpy.

A word's hash depends only on its bytes, so it is the same in every process and session.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

# Every ASCII character that is neither letter nor digit parts words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_ODD = 0xD6E8FEB86659FD93
_BLOCK = 1 << 19  # bytes hashed at once; longer words get a block of their own


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finalizer); a different function per seed."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % (1 << 64))
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(256, dtype=np.uint64), 7) | np.uint64(1)
_BYTE_LOWER = _BYTE[_LOWER]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base % (1 << 64), dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_ODD, _BLOCK)
_DOWN = _powers(pow(_ODD, -1, 1 << 64), _BLOCK)


@dataclass
class Words:
    """All words of a batch of texts: ``first[i]:first[i + 1]`` are the words of text i."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray  # byte positions in ``data``
    end: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text's number for every word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets in them; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def words(column: pa.Array, gaps: np.ndarray = SPACE, lower: bool = False) -> Words:
    """Split texts at the bytes marked in ``gaps`` and hash every word (A-Z folded if ``lower``)."""
    data, offsets = text_bytes(column)
    inside = ~gaps[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    table, hashes = (_BYTE_LOWER if lower else _BYTE), np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        at = start[i]
        j = max(i + 1, int(np.searchsorted(end, at + _BLOCK, side="right")))
        n = int(end[j - 1] - at)
        up, down = (_UP, _DOWN) if n <= _BLOCK else (_powers(_ODD, n), _DOWN)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(table[data[at:at + n]] * up[:n], out=sums[1:])
        hashes[i:j] = (sums[end[i:j] - at] - sums[start[i:j] - at]) * down[start[i:j] - at]
        i = j
    return Words(mix(hashes), np.searchsorted(start, offsets), start, end, data)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, built by doubling shorter runs."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    size, out = 1, hashes
    while size < length:
        step = min(size, length - size)
        out = mix(out[:len(out) - step] * np.uint64(_ODD) + out[step:], size)
        size += step
    return out


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``limit`` bytes at most."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            base = int(sizes[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, base + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to
