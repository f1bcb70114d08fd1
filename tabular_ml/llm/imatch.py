"""I-Match fingerprints of documents: hashes of their telling terms over random parts of a lexicon.

The lexicon holds the terms whose inverse document frequency lies in a band, so neither the words
of every text nor slips and names of one text count.  A fingerprint has several levels.  Each level
draws SUBSETS random subsets of the lexicon, on every further level of a quarter of the size, and has
one byte for the sorted distinct terms that the document has in each.  So documents of any length have
a level whose subsets hold one or two of their terms, and an edit changes only some of the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_ml.llm import buckets
from tabular_ml.llm.buckets import added
from tabular_ml.llm.words import PUNCTUATION, by_bytes, mix, words

SUBSETS = 24
LEVELS = 5

_PARTS = 64
_SIEVE_BITS = 22


def _distinct_terms(column: pa.Array, sieve=None) -> tuple[np.ndarray, np.ndarray]:
    """The different terms of each text, sorted, with their texts' numbers."""
    found = words(column, PUNCTUATION, lower=True)
    terms, owner = found.hashes, found.owner()
    if sieve is not None:
        kept = sieve(terms)
        bare = np.bincount(owner[kept], minlength=len(column)) == 0
        kept |= bare[owner]  # texts without telling terms are known by all their terms
        terms, owner = terms[kept], owner[kept]
    order = np.lexsort((terms, owner))
    terms, owner = terms[order], owner[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (owner[1:] != owner[:-1])
    return terms[new], owner[new]


def telling_terms(docs: DataFrame, least_share: float = 0.0005, most_share: float = 0.05) -> np.ndarray:
    """Hashes of the terms that between ``least_share`` and ``most_share`` of all ``docs`` have.

    Document frequencies are counted over all documents.  At most (mean distinct terms of a document)
    / ``least_share`` terms can pass, whatever the size of the corpus, so they fit on the driver.
    """
    total = docs.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.unique(_distinct_terms(batch.column("text"))[0], return_counts=True)
                 for batch in by_bytes(batches, "text")]
        if parts:
            terms, counts = added(*map(np.concatenate, zip(*parts, strict=True)))
            yield buckets.pack(terms, counts.astype(np.int32), _PARTS)

    def add(table: pa.Table) -> pa.Table:
        terms, counts = added(buckets.unpack(table.column("hashes"))[0],
                               buckets.unpack(table.column("owners"), np.int32)[0].astype(np.int64))
        telling = (counts >= least_share * total) & (counts <= most_share * total)
        return pa.table({"terms": pa.array([terms[telling].tobytes()], pa.binary())})

    rows = (docs.select("text").mapInArrow(count, buckets.SCHEMA).groupBy("bucket")
            .applyInArrow(add, "terms binary").collect())
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(r["terms"], np.uint64) for r in rows)]))


class Fingerprinter:
    """Fingerprints of text columns for a sorted lexicon of term hashes."""

    def __init__(self, lexicon: np.ndarray):
        self.lexicon = lexicon
        self.shift = np.uint64(64 - _SIEVE_BITS)
        self.seen = np.zeros(1 << _SIEVE_BITS, bool)
        self.seen[lexicon >> self.shift] = True

    def _telling(self, terms: np.ndarray) -> np.ndarray:
        out = self.seen[terms >> self.shift]
        maybe = np.flatnonzero(out)
        if len(maybe):
            at = np.minimum(np.searchsorted(self.lexicon, terms[maybe]), len(self.lexicon) - 1)
            out[maybe] = self.lexicon[at] == terms[maybe]
        return out

    def __call__(self, column: pa.Array) -> np.ndarray:
        """One row of LEVELS * SUBSETS bytes for each text; 0 where it has none of a subset's terms."""
        terms, owner = _distinct_terms(column, self._telling)
        out = np.zeros(len(column) * LEVELS * SUBSETS, np.uint8)
        for level in range(LEVELS):
            subset = (mix(terms, 30 + level) % np.uint64(SUBSETS << 2 * level)).astype(np.int64)
            drawn = subset < SUBSETS
            slot = (owner[drawn] * LEVELS + level) * SUBSETS + subset[drawn]
            order = np.argsort(slot, kind="stable")  # terms stay sorted within a subset
            slot, chosen = slot[order], terms[drawn][order]
            if len(slot):
                starts = np.flatnonzero(np.append(True, slot[1:] != slot[:-1]))
                hashes = mix(np.add.reduceat(mix(chosen, 40), starts))
                out[slot[starts]] = 1 + (hashes % np.uint64(255)).astype(np.uint8)
        return out.reshape(len(column), -1)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of subsets (0 to 1) whose terms agree, for rows of fingerprints.

    Judged on the first level on which some subsets are empty in both; 1 for equal fingerprints.
    """
    a, b = (x.reshape(-1, LEVELS, SUBSETS) for x in (a, b))
    used = ((a > 0) | (b > 0)).sum(2)
    level = np.where((used <= SUBSETS * 5 // 6).any(1), (used <= SUBSETS * 5 // 6).argmax(1), LEVELS - 1)
    rows = np.arange(len(a))
    equal = ((a == b) & (a > 0)).sum(2)[rows, level]
    return np.where((a == b).all((1, 2)), 1.0, equal / np.maximum(used[rows, level], 1))


def add_fingerprints(docs: DataFrame, lexicon: np.ndarray | None = None) -> DataFrame:
    """``docs`` with a hexadecimal ``fingerprint`` in place of its text; null text counts as empty.

    The lexicon is taken from ``docs`` unless given.  Equal texts have equal fingerprints.
    """
    lexicon = telling_terms(docs) if lexicon is None else lexicon
    others = [c for c in docs.columns if c != "text"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fingerprints = Fingerprinter(lexicon)
        for batch in by_bytes(batches, "text"):
            rows = [row.tobytes().hex() for row in fingerprints(batch.column("text"))]
            yield batch.select(others).append_column("fingerprint", pa.array(rows))

    return docs.mapInArrow(add, docs.select(*others, F.lit("").alias("fingerprint")).schema)
