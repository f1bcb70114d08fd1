"""Send 64-bit hashes through a shuffle in bulk: one row per sender and bucket, not per hash."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SCHEMA = "bucket int, sender int, hashes binary, owners binary"
ARROW = pa.schema([("bucket", pa.int32()), ("sender", pa.int32()), ("hashes", pa.binary()), ("owners", pa.binary())])


def pack(hashes: np.ndarray, owners: np.ndarray | None, buckets: int, sender: int = 0) -> pa.RecordBatch:
    """One row per bucket that has hashes; ``hashes`` must be sorted, so each bucket is a range."""
    edges = np.array([(1 << 64) * i // buckets for i in range(1, buckets)], np.uint64)
    cuts = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
    rows = [(i, sender, hashes[a:b].tobytes(), None if owners is None else owners[a:b].tobytes())
            for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
    return pa.RecordBatch.from_pylist([dict(zip(ARROW.names, row, strict=True)) for row in rows], ARROW)


def unpack(column: pa.ChunkedArray, kind=np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows in one array, and the row number of each."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return np.concatenate(parts) if parts else np.zeros(0, kind), rows


def added(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different values in order, with the sum of each one's counts."""
    if not len(values):
        return values, counts
    order = np.argsort(values)
    values, counts = values[order], counts[order]
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return values[starts], np.add.reduceat(counts, starts)
