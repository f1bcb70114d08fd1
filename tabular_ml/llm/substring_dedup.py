"""Remove passages that an earlier document already has, found by level-wise doubling.

A window of words can only repeat if its parts do.  So the search starts with short runs of
words, and only windows whose short runs repeat in another document are looked at with runs of
twice the length, until the runs are as long as the window or no candidates survive.  On every
level a window is represented by the smallest hash among its runs: neighbouring windows mostly
share it, so the first level, which sees all text, sends about a quarter of all words' hashes.

Documents are dealt to chunks of bounded size.  A chunk sends each hash once, however often it
holds it, so a passage that a third of all documents share costs a row per chunk.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_ml.llm import buckets
from tabular_ml.llm.words import Words, window_hashes, words

CHUNK_BYTES = 12 << 20

_NO_ID = np.iinfo(np.int64).max
_MARKS = "sender int, hashes binary"


def levels(window: int, shortest: int = 7) -> list[int]:
    """Run lengths from about ``shortest`` up to ``window``, each at most twice the one before."""
    out = [window]
    while out[0] >= 2 * shortest - 1:
        out.insert(0, -(-out[0] // 2))
    return out


def _runs(found: Words, length: int, window: int) -> np.ndarray:
    """For the window at each word, the smallest hash of its runs of ``length`` words."""
    out, covered, wanted = window_hashes(found.hashes, length), 1, window - length + 1
    while covered < wanted:
        step = min(covered, wanted - covered)
        out = np.minimum(out[:len(out) - step], out[step:])
        covered += step
    return out


class _Chunk:
    """Words of a chunk's documents, the windows that lie within one document, and their owners."""

    def __init__(self, table: pa.Table, window: int):
        text = table.column("text")
        self.found = words(pa.concat_arrays(text.chunks) if text.num_chunks else pa.array([], pa.string()))
        ids = table.column("doc_id").fill_null(_NO_ID).to_numpy()
        owner, last = self.found.owner(), self.found.first[1:]
        starts = np.arange(max(0, len(owner) - window + 1))
        self.at = starts[starts + window <= last[owner[:len(starts)]]]
        self.ids = ids[owner[self.at]]
        self.window = window

    def runs(self, length: int) -> np.ndarray:
        return _runs(self.found, length, self.window)[self.at]

    def keep(self, alive: np.ndarray) -> None:
        self.at, self.ids = self.at[alive], self.ids[alive]


def _first_owners(runs: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Different runs in order, the smallest and largest document of each, and each run's number."""
    values, number = np.unique(runs, return_inverse=True)
    low, high = np.full(len(values), _NO_ID), np.full(len(values), np.iinfo(np.int64).min)
    np.minimum.at(low, number, ids)
    np.maximum.at(high, number, ids)
    return values, low, high, number


def remove_repeats(docs: DataFrame, window: int = 13, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Drop each word that lies in a window of ``window`` words which starts in an earlier document too.

    ``docs`` has doc_id (integer) and text; other columns are ignored.  Earlier means a smaller
    doc_id; a null id counts as the largest, and rows with equal ids leave each other alone.
    Windows are judged on the input.  Returns doc_id, n_words, n_removed and text (the kept words,
    joined by one space; empty for null texts) for every row.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, -(-size // chunk_bytes))
    dealt = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
             .withColumn("sender", F.pmod(F.xxhash64("doc_id"), F.lit(chunks)).cast("int"))
             .repartition("sender"))
    steps = levels(window)

    def send(chunk: _Chunk, sender: int, length: int) -> pa.Table:
        values, low, high, _ = _first_owners(chunk.runs(length), chunk.ids)
        if length < window:  # which document comes first matters for whole windows only
            low = (low != high).astype(np.uint8)
        return pa.Table.from_batches([buckets.pack(values, low, chunks, sender)])

    def first(key: tuple, table: pa.Table) -> pa.Table:
        return send(_Chunk(table, window), key[0].as_py(), steps[0])

    def marked(chunk: _Chunk, marks: pa.Table, length: int) -> np.ndarray:
        hashes, _ = buckets.unpack(marks.column("hashes"))
        return np.isin(chunk.runs(length), hashes)

    def following(before: int, length: int):
        def step(key: tuple, table: pa.Table, marks: pa.Table) -> pa.Table:
            chunk = _Chunk(table, window)
            chunk.keep(marked(chunk, marks, before))
            return send(chunk, key[0].as_py(), length)
        return step

    def repeats(length: int):
        """Tell each chunk which of its runs others have (for whole windows: have earlier)."""
        def step(table: pa.Table) -> pa.Table:
            hashes, row = buckets.unpack(table.column("hashes"))
            owners, _ = buckets.unpack(table.column("owners"), np.int64 if length == window else np.uint8)
            values, number, count = np.unique(hashes, return_inverse=True, return_counts=True)
            if length == window:
                low = np.full(len(values), _NO_ID)
                np.minimum.at(low, number, owners)
                told = low[number] < owners
            else:
                told = (count[number] > 1) | (owners > 0)
            senders = table.column("sender").to_pylist()
            order = np.flatnonzero(told)
            cuts = np.searchsorted(row[order], np.arange(len(senders) + 1))
            rows = [(s, hashes[order[a:b]].tobytes()) for s, a, b in zip(senders, cuts, cuts[1:], strict=False) if b > a]
            return pa.table({"sender": pa.array([r[0] for r in rows], pa.int32()),
                             "hashes": pa.array([r[1] for r in rows], pa.binary())})
        return step

    def finish(key: tuple, table: pa.Table, marks: pa.Table) -> pa.Table:
        chunk = _Chunk(table, window)
        runs = chunk.runs(window)
        _, low, _, number = _first_owners(runs, chunk.ids)
        repeated = chunk.at[marked(chunk, marks, window) | (chunk.ids > low[number])]
        found = chunk.found
        cover = np.zeros(len(found.hashes) + 1, np.int64)
        np.add.at(cover, repeated, 1)
        np.add.at(cover, repeated + window, -1)
        removed = np.cumsum(cover[:-1]) > 0
        kept, text = ~removed, kept_text(found, ~removed)
        counts = np.diff(np.concatenate([[0], np.cumsum(kept)])[found.first])
        return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(found.counts),
                         "n_removed": pa.array(found.counts - counts), "text": text})

    by_chunk = dealt.groupBy("sender")
    sent = by_chunk.applyInArrow(first, buckets.SCHEMA)
    for before, length in zip(steps, steps[1:], strict=False):
        marks = sent.groupBy("bucket").applyInArrow(repeats(before), _MARKS)
        sent = by_chunk.cogroup(marks.groupBy("sender")).applyInArrow(following(before, length), buckets.SCHEMA)
    marks = sent.groupBy("bucket").applyInArrow(repeats(window), _MARKS)
    return by_chunk.cogroup(marks.groupBy("sender")).applyInArrow(
        finish, "doc_id long, n_words long, n_removed long, text string")


def kept_text(found: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    data = found.data.copy()
    owner, at = found.owner()[kept], np.flatnonzero(kept)
    inner = at[:-1][owner[1:] == owner[:-1]]  # kept words that another kept word of the text follows
    data[found.end[inner]] = 0x20
    edges = np.zeros(len(data) + 2, np.int8)
    np.add.at(edges, found.start[at], 1)
    stop = found.end[at].copy()
    stop[:-1][owner[1:] == owner[:-1]] += 1
    np.add.at(edges, stop, -1)
    taken = np.cumsum(edges[:len(data)], dtype=np.int8) > 0
    sizes = np.bincount(owner, stop - found.start[at], len(found.first) - 1).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[taken])]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), buffers).cast(pa.string())
