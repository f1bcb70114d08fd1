"""Exact similarity join of documents by the Jaccard distance of their word shingles.

Jaccard distance is a metric, so pivots can part a set of documents into Voronoi regions: a
document belongs to its nearest pivot and is copied to every region whose border is within reach
by the triangle inequality.  Regions are joined on their own, large ones after being parted again.

Unrelated documents are all at distance one from each other, where no pivot tells them apart.  So
the outermost regions come from an exact grouping: shingles are dealt by hash to more slices than
two linked documents can differ in, so linked documents agree in at least one whole slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabular_ml.llm import buckets
from tabular_ml.llm.buckets import added
from tabular_ml.llm.components import connected_components, stored
from tabular_ml.llm.words import by_bytes, mix, window_hashes, words

PARTITION_BYTES = 12 << 20
REGION_SHINGLES = 4_000_000  # a region with more shingles is parted by pivots
SIEVE_BITS = 1 << 23
TEXT_BYTES = 1 << 20
FAR = 0.9  # distance from which documents count as unrelated when a region is parted

_NO_ID = np.iinfo(np.int64).min
_SIZE, _SAME, _NEAR = 0, 1, 2
_PAIRS = "kind int, a long, b long"


def shingle_sets(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text, in order, and where each text's begin.

    Words are parted by ASCII white space and A-Z is folded.  A text with fewer than ``length``
    words has its whole word sequence as its only shingle; a text without words has none.  Texts are
    hashed about ``TEXT_BYTES`` at a time, as that takes many times their size in memory.
    """
    hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in by_bytes([pa.record_batch([column], ["text"])], "text", TEXT_BYTES):
        found, first = _shingles(part.column("text"), length)
        hashes.append(found)
        sizes.append(np.diff(first))
    return np.concatenate(hashes), np.cumsum(np.concatenate(sizes))


def _shingles(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    found = words(column, lower=True)
    owner, counts = found.owner(), found.counts
    hashes = window_hashes(found.hashes, length)
    inside = np.arange(len(hashes)) + length <= found.first[1:][owner[:len(hashes)]]
    parts, owners = [hashes[inside]], [owner[:len(hashes)][inside]]
    for n in range(1, length):
        short = np.flatnonzero(counts == n)
        if len(short):
            parts.append(mix(window_hashes(found.hashes, n)[found.first[short]], n))
            owners.append(short)
    hashes, owner = np.concatenate(parts), np.concatenate(owners)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(column) + 1))


def _sums(slots: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum of 64-bit values for each slot, modulo 2**64 (in halves, which stay exact as floats)."""
    low = np.bincount(slots, (values & np.uint64(0xFFFFFFFF)).astype(np.float64), n).astype(np.uint64)
    high = np.bincount(slots, (values >> np.uint64(32)).astype(np.float64), n).astype(np.uint64)
    return low + (high << np.uint64(32))


@dataclass
class SliceKeys:
    """Keys of which two sets share at least one if their Jaccard similarity is ``percent`` or more.

    Sizes are parted into classes.  For each class, and each border between two, the largest
    possible number of differing shingles is known, and the shingles are dealt to more slices.
    Slices that are empty in both sets say nothing, so a few more are made; a set with
    more empty slices than that sends keys for its empty slices too.
    """

    percent: int

    def __post_init__(self):
        ratio = max(1.5, 101 / self.percent)
        bounds = [1]
        while bounds[-1] < 1 << 40:
            bounds.append(max(bounds[-1] + 1, math.ceil(ratio * bounds[-1])))
        self.bounds = np.array(bounds)
        slices, spare = [], []
        for c in range(len(bounds) - 2):
            most, reach = bounds[c + 1] - 1, 100 * (bounds[c + 1] - 1) // self.percent
            for total, least in ((2 * most, bounds[c]), (most + min(reach, bounds[c + 2] - 1), self.percent * bounds[c + 1] // 100)):
                differing = total * (100 - self.percent) // (100 + self.percent)
                empty = (differing + 1) * math.exp(-least / (differing + 1))
                extra = math.ceil(empty + 3 * math.sqrt(empty)) if differing else 0
                slices.append(differing + 1 + extra)
                spare.append(extra)
        self.slices, self.spare = np.array(slices), np.array(spare)

    def _keys(self, hashes: np.ndarray, first: np.ndarray, chosen: np.ndarray, family: np.ndarray,
              last: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the chosen sets, the set of each, the set's first key (0 there itself), and the sets
        with too many empty slices."""
        sizes, slices = np.diff(first)[chosen], self.slices[family]
        base = np.concatenate([[0], np.cumsum(slices)])
        at = np.repeat(first[chosen] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        draw = mix(hashes[at], 11) >> np.uint64(32)
        slot = (draw * np.repeat(slices, sizes).astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        slot += np.repeat(base[:-1], sizes)
        filled = np.bincount(slot, minlength=base[-1]) > 0
        owner = np.repeat(np.arange(len(chosen)), slices)
        bare = np.bincount(owner, ~filled, len(chosen)) > self.spare[family]
        sent = filled | bare[owner] if last else filled
        place = (np.arange(base[-1]) - base[:-1][owner] + (family[owner] << 40)).astype(np.uint64)
        keys = mix(_sums(slot, mix(hashes[at], 12), base[-1]) + mix(place, 13 + last))
        keys, owner = keys[sent], owner[sent]
        start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[:len(owner)])
        leading = np.repeat(keys[start], np.diff(np.append(start, len(keys))))
        leading[start] = 0
        return keys, chosen[owner], leading, bare

    def __call__(self, hashes: np.ndarray, first: np.ndarray,
                 frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of all sets, the number of the set that each belongs to, and that set's first key.

        Slices leave out ``frequent`` shingles, which leaves no more differences than before.  Sets
        with too many empty slices then send keys of all their shingles as well.
        """
        sizes = np.diff(first)
        size_class = np.searchsorted(self.bounds, sizes, side="right") - 1
        upper = self.bounds[np.maximum(size_class, 0) + 1]
        lower = self.bounds[np.maximum(size_class, 0)]
        families = (np.where(sizes > 0, 2 * size_class, -1),
                    np.where((sizes > 0) & (100 * sizes >= self.percent * upper), 2 * size_class + 1, -1),
                    np.where((size_class > 0) & (self.percent * sizes <= 100 * (lower - 1)), 2 * size_class - 1, -1))
        rare = ~np.isin(hashes, frequent)
        rare_first = np.concatenate([[0], np.cumsum(rare)])[first]
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        for family in families:
            chosen = np.flatnonzero(family >= 0)
            if len(chosen):
                *keys, bare = self._keys(hashes[rare], rare_first, chosen, family[chosen], last=False)
                found.append(keys)
                if bare.any():
                    found.append(self._keys(hashes, first, chosen[bare], family[chosen[bare]], last=True)[:3])
        return tuple(map(np.concatenate, zip(*found, strict=True)))


def frequent_shingles(docs: DataFrame, length: int, least_share: float = 0.0005) -> np.ndarray:
    """Hashes of shingles that about ``least_share`` of all documents have, or more.

    They steer the grouping only, so it does not matter that shingles frequent in no single task are
    missed.  At most (mean shingles of a document) / ``least_share`` can pass in any task.
    """
    total = docs.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, parts = 0, []
        for batch in by_bytes(batches, "text"):
            rows += batch.num_rows
            values, counts = np.unique(shingle_sets(batch.column("text"), length)[0], return_counts=True)
            parts += [(values[counts > 1], counts[counts > 1])]
        if parts:
            values, counts = added(*map(np.concatenate, zip(*parts, strict=True)))
            often = counts >= max(2, least_share * rows)
            yield buckets.pack(values[often], counts[often].astype(np.int32), 16)

    def add(table: pa.Table) -> pa.Table:
        values, counts = added(buckets.unpack(table.column("hashes"))[0],
                               buckets.unpack(table.column("owners"), np.int32)[0].astype(np.int64))
        return pa.table({"values": pa.array([values[counts >= least_share * total].tobytes()], pa.binary())})

    rows = docs.mapInArrow(count, buckets.SCHEMA).groupBy("bucket").applyInArrow(add, "values binary").collect()
    return np.sort(np.concatenate([np.zeros(0, np.uint64), *(np.frombuffer(r["values"], np.uint64) for r in rows)]))


def _stars(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different keys, the owner of each with the smallest id, and different pairs of ids that connect the rest.

    An owner is an id and the first key of its set.  Owners that share that are connected there, so
    documents with many keys in common are not paired at each of them.
    """
    order = np.lexsort((owners[:, 0], keys))
    keys, owners = keys[order], owners[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    low = owners[new]
    to = low[np.cumsum(new) - 1]
    apart = (owners[:, 0] != to[:, 0]) & ((owners[:, 1] != to[:, 1]) | (owners[:, 1] == 0))
    pairs = np.stack([owners[apart, 0], to[apart, 0]], 1)
    return keys[new], low, np.unique(pairs, axis=0) if len(pairs) else pairs


def _gathered(ids: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """For each id the smallest one that ``pairs`` connect it with, itself included."""
    nodes, ends = np.unique(pairs, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root, last = np.arange(len(nodes)), None
    while last is None or (root != last).any():
        last = root.copy()
        np.minimum.at(root, a, last[b])
        np.minimum.at(root, b, last[a])
        root = root[root]
    at = np.minimum(np.searchsorted(nodes, ids), len(nodes) - 1)
    return np.where(nodes[at] == ids, nodes[root[at]], ids) if len(nodes) else ids


def _pair_table(kind: int, pairs: np.ndarray) -> pa.Table:
    return pa.table({"kind": pa.array(np.full(len(pairs), kind, np.int32)),
                     "a": pa.array(pairs[:, 0]), "b": pa.array(pairs[:, 1])})


def candidate_pairs(docs: DataFrame, length: int, percent: int) -> DataFrame:
    """Set sizes and possible links of ``docs`` (doc_id, text), as (kind, a, b).

    Each task links documents that share a key or a whole set to the smallest of them and sends
    every key once, so that frequent keys cost a row per task.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, slice_keys = max(1, -(-size // PARTITION_BYTES)), SliceKeys(percent)
    frequent = frequent_shingles(docs, length)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, int] = {}
        sizes, same, keys, owners = [], [], [], []
        for batch in by_bytes(batches, "text"):
            ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
            hashes, first = shingle_sets(batch.column("text"), length)
            counts = np.diff(first)
            sizes.append(np.stack([ids, counts], 1))
            owner = np.repeat(np.arange(len(ids)), counts)
            marks = zip(counts.tolist(), *(_sums(owner, mix(hashes, s), len(ids)).tolist() for s in (21, 22)), strict=True)
            fresh = np.zeros(len(ids), bool)
            for i, (doc, mark) in enumerate(zip(ids.tolist(), marks, strict=True)):
                if doc != _NO_ID and mark[0]:
                    fresh[i] = (known := seen.setdefault(mark, doc)) == doc
                    if known != doc:
                        same.append((doc, known))
            kept = fresh[owner]
            new, number, leading = slice_keys(hashes[kept], np.concatenate([[0], np.cumsum(counts[fresh])]), frequent)
            keys.append(new)
            owners.append(np.stack([ids[fresh][number], leading.view(np.int64)], 1))
        if not sizes:
            return
        keys, low, near = _stars(np.concatenate(keys), np.concatenate(owners))
        low[:, 0] = _gathered(low[:, 0], near)  # one id speaks for all that are connected here
        yield buckets.pack(keys, low, parts)
        for kind, pairs in ((_SIZE, np.concatenate(sizes)), (_SAME, np.array(same, np.int64).reshape(-1, 2)), (_NEAR, near)):
            if len(pairs):  # these only pass through, spread over all buckets
                yield pa.RecordBatch.from_pylist([{"bucket": int(pairs[0, 0]) % parts, "sender": -1 - kind, "owners": None,
                                                   "hashes": pairs.astype(np.int64).tobytes()}], buckets.ARROW)

    def meet(table: pa.Table) -> pa.Table:
        sender = table.column("sender").to_numpy()
        out = []
        for kind in (_SIZE, _SAME, _NEAR):
            pairs, _ = buckets.unpack(table.column("hashes").filter(pa.array(sender == -1 - kind)), np.int64)
            out.append(_pair_table(kind, pairs.reshape(-1, 2)))
        sent = table.filter(pa.array(sender >= 0))
        _, _, near = _stars(buckets.unpack(sent.column("hashes"))[0],
                            buckets.unpack(sent.column("owners"), np.int64)[0].reshape(-1, 2))
        return pa.concat_tables([*out, _pair_table(_NEAR, near.astype(np.int64).reshape(-1, 2))])

    return docs.mapInArrow(send, buckets.SCHEMA).groupBy("bucket").applyInArrow(meet, _PAIRS)


def _only_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Drop most rows of ``docs`` whose doc_id is not in ``members``, before their texts are shuffled.

    Members are marked in SIEVE_BITS bits by a hash of their id.  The marks have a fixed size, so
    they can be broadcast; with very many members fewer other rows are dropped.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(SIEVE_BITS))
    marked = F.expr("shiftleft(1L, cast(_place % 64 as int))")
    marks = (members.select(place.alias("_place")).groupBy((F.col("_place") / 64).cast("int").alias("_word"))
             .agg(F.bit_or(marked).alias("_marks")))
    return (docs.withColumn("_place", place).withColumn("_word", (F.col("_place") / 64).cast("int"))
            .join(F.broadcast(marks), "_word").where(F.col("_marks").bitwiseAND(marked) != 0).select(*docs.columns))


def _linked(common: np.ndarray, size: int | np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (size + sizes - common)


class _Sets:
    """Sets of a region by size, for finding those that are linked with a given one.

    The first set is the region's pivot.  Linked sets are about equally far from it, by the triangle
    inequality, so only a window of distances is searched.  A byte for each of SLICES hash slices sums up a
    set.  Sets whose bytes differ in more slices than linked sets can have differing shingles are passed
    over, as are those of too different a size.
    """

    SLICES = 256

    def __init__(self, hashes: np.ndarray, first: np.ndarray, percent: int):
        values, self.items = np.unique(hashes, return_inverse=True)
        self.flags, self.first, self.sizes, self.percent = np.zeros(len(values), np.int32), first, np.diff(first), percent
        owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        slot = owner * self.SLICES + (mix(hashes, 15) >> np.uint64(56)).astype(np.int64)
        sums = mix(_sums(slot, mix(hashes, 16), len(self.sizes) * self.SLICES))
        self.left = np.argsort(self.sizes, kind="stable")
        self.left_sizes = self.sizes[self.left]
        self.marks = (sums >> np.uint64(56)).astype(np.uint8).reshape(-1, self.SLICES)
        self.left_marks = self.marks[self.left]
        self.flags[self.items[:self.sizes[0]]] = 1
        common = np.add.reduceat(self.flags[self.items], first[:-1])
        self.flags[:] = 0
        self.distance = 1 - common / (self.sizes[0] + self.sizes - common)
        self.left_distance = self.distance[self.left]

    def take_linked(self, i: int) -> np.ndarray:
        """Remove the sets linked with set i from those left, and return them."""
        size = int(self.sizes[i])
        low = np.searchsorted(self.left_sizes, -(-self.percent * size // 100))
        high = np.searchsorted(self.left_sizes, 100 * size // self.percent, side="right")
        off = np.abs(self.left_distance[low:high] - self.distance[i])
        near = low + np.flatnonzero(off <= 1 - self.percent / 100 + 1e-9)
        most = (size + self.left_sizes[near]) * (100 - self.percent) // (100 + self.percent)
        near = near[np.count_nonzero(self.left_marks[near] != self.marks[i], axis=1) <= most]
        if not len(near):
            return near
        sizes = self.left_sizes[near]
        starts = np.cumsum(sizes) - sizes
        at = np.repeat(self.first[self.left[near]] - starts, sizes) + np.arange(sizes.sum())
        own = self.items[self.first[i]:self.first[i + 1]]
        self.flags[own] = 1
        common = np.add.reduceat(self.flags[self.items[at]], starts)
        self.flags[own] = 0
        near = near[_linked(common, size, sizes, self.percent)]
        found = self.left[near]
        if len(near):
            self.left, self.left_sizes = np.delete(self.left, near), np.delete(self.left_sizes, near)
            self.left_distance = np.delete(self.left_distance, near)
            self.left_marks = np.delete(self.left_marks, near, axis=0)
        return found


def join_region(hashes: np.ndarray, first: np.ndarray, percent: int) -> np.ndarray:
    """For each set (none is empty) the number of a set that stands for all that links connect it with."""
    sets = _Sets(hashes, first, percent)
    root = np.full(len(sets.sizes), -1)
    for pivot in range(len(root)):
        if root[pivot] < 0:
            grown = [pivot]
            while grown:
                new = sets.take_linked(grown.pop())
                root[new] = pivot
                grown += new[new != pivot].tolist()
    return root


def _part_by_pivots(regions: DataFrame, pivots: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Part every region of (region, doc_id, shingles) into Voronoi regions; returns them and links found.

    All links of the pivots are found here, so pivots do not come back.  Nor do documents linked to
    their region's pivot, unless one that is not linked to it may be within their reach.

    A document that is far from all pivots would be within reach of every border.  Such documents go
    to one region of their own instead, with those nearer ones that may be linked to them.
    """
    reach = 1 - percent / 100
    far = FAR - 2 * reach  # nearer documents do not reach the borders of pivots at distance FAR or more
    draw = F.xxhash64("doc_id", F.lit(pivots))
    order = Window.partitionBy("region").orderBy(draw, "doc_id")
    picked = (regions.select("region", "doc_id").distinct().withColumn("n", F.row_number().over(order))
              .where(F.col("n") <= pivots).drop("n"))
    # Regions are dealt in parts of even size, each of which gets all pivots of its region once.  A set
    # may be copied to each of them.
    parts = (regions.groupBy("region")
             .agg(F.ceil(F.sum(F.length("shingles")) * pivots / PARTITION_BYTES).cast("long").alias("parts")))
    members = regions.join(parts, "region").withColumn("part", F.pmod(F.xxhash64("doc_id", "region"), F.col("parts")))
    centres = stored(regions.join(picked, ["region", "doc_id"]).join(parts, "region")
                     .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))), "centres")

    def assign(table: pa.Table, centres: pa.Table) -> pa.Table:
        pivots = [(doc, np.frombuffer(shingles, np.uint64)) for doc, shingles in
                  zip(centres.column("doc_id").to_pylist(), centres.column("shingles").to_pylist(), strict=True)]
        ids = {doc for doc, _ in pivots}
        rows = []
        for region, doc, shingles in zip(*(table.column(c).to_pylist() for c in ("region", "doc_id", "shingles")), strict=True):
            own = np.frombuffer(shingles, np.uint64)
            found = []
            for pivot, other in pivots:
                common = len(np.intersect1d(own, other, assume_unique=True))
                found.append((1 - common / (len(own) + len(other) - common), pivot,
                              bool(_linked(common, len(own), len(other), percent))))
            home = min(found)[0]
            rows += [(region, pivot, doc, d, linked, None if doc in ids else shingles)
                     for d, pivot, linked in found
                     if linked or doc not in ids and home < far and d <= home + 2 * reach + 1e-9]
            if doc not in ids and home >= far - reach - 1e-9:
                rows.append((region, _NO_ID, doc, home, False, shingles))
        names = ["region", "pivot", "doc_id", "distance", "linked", "shingles"]
        return pa.Table.from_pylist([dict(zip(names, r, strict=True)) for r in rows], pa.schema([
            ("region", pa.int64()), ("pivot", pa.int64()), ("doc_id", pa.int64()), ("distance", pa.float64()),
            ("linked", pa.bool_()), ("shingles", pa.binary())]))

    dealt = stored(members.groupBy("region", "part").cogroup(centres.groupBy("region", "part")).applyInArrow(
        assign, "region long, pivot long, doc_id long, distance double, linked boolean, shingles binary"), "regions")
    outside = (dealt.where("not linked and shingles is not null").groupBy("region", "pivot")
               .agg(F.min("distance").alias("nearest")))
    parted = (dealt.where("shingles is not null").join(outside, ["region", "pivot"])
              .where(F.col("distance") >= F.col("nearest") - reach - 1e-9)
              .select(F.xxhash64("region", "pivot").alias("region"), "doc_id", "shingles"))
    return parted, dealt.where("linked").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))


def similar_documents(docs: DataFrame, length: int = 5, percent: int = 80,
                      region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Components of documents that links of Jaccard similarity ``percent`` / 100 or more connect.

    ``docs`` has doc_id (integer) and text; other columns are ignored.  Returns a row for every row:
    doc_id, n_shingles and component_id, the smallest doc_id that links reach, itself included.
    Texts without words (null too) are linked with nothing.  Rows with the same id count as one
    document.  Rows with a null id are linked with nothing and have a null component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pairs = stored(candidate_pairs(docs, length, percent), "pairs")
    sizes = pairs.where(F.col("kind") == _SIZE).select(F.col("a").alias("doc_id"), F.col("b").alias("n_shingles"))
    near = connected_components(pairs.where(F.col("kind") == _NEAR).select("a", "b"))
    members = near.select(F.col("node").alias("doc_id"), F.col("component").alias("region"))
    members = stored(members.union(members.select("region", "region").distinct()), "members")
    large = (members.join(sizes, "doc_id").groupBy("region").agg(F.sum("n_shingles").alias("n"))
             .where(F.col("n") > region_shingles).select("region"))
    large = stored(large, "large")

    def join_texts(table: pa.Table) -> pa.Table:
        texts = pa.concat_arrays(table.column("text").chunks)
        return solve(table.column("doc_id").to_numpy(), *shingle_sets(texts, length))

    def join_sets(table: pa.Table) -> pa.Table:
        hashes, row = buckets.unpack(table.column("shingles"))
        return solve(table.column("doc_id").to_numpy(), hashes, np.searchsorted(row, np.arange(table.num_rows + 1)))

    def solve(ids: np.ndarray, hashes: np.ndarray, first: np.ndarray) -> pa.Table:
        filled = np.diff(first) > 0
        ids, first = ids[filled], np.append(first[:-1][filled], first[-1])
        root = join_region(hashes, first, percent) if len(ids) else np.zeros(0, int)
        return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array(ids[root], pa.int64())})

    docs = _only_members(docs, members)
    small = docs.join(members.join(large, "region", "left_anti"), "doc_id")
    links = [pairs.where(F.col("kind") == _SAME).select("a", "b"),
             small.groupBy("region").applyInArrow(join_texts, "a long, b long")]

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            hashes, first = shingle_sets(batch.column("text"), length)
            rows = [hashes[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)]
            yield batch.select(["region", "doc_id"]).append_column("shingles", pa.array(rows, pa.binary()))

    pivots = 16
    if not large.isEmpty():
        regions = docs.join(members.join(large, "region", "left_semi"), "doc_id").select("region", "doc_id", "text")
        regions = stored(regions.mapInArrow(sets, "region long, doc_id long, shingles binary")
                         .where("length(shingles) > 0"), "regions")
        while not regions.isEmpty():
            parted, found = _part_by_pivots(regions, pivots, percent)
            parted = stored(parted, "regions")
            load = parted.groupBy("region").agg((F.sum(F.length("shingles")) / 8).alias("n"))
            over = load.where(F.col("n") > region_shingles).select("region")
            links += [found, parted.join(over, "region", "left_anti").groupBy("region").applyInArrow(join_sets, "a long, b long")]
            regions, pivots = stored(parted.join(over, "region", "left_semi"), "regions"), 2 * pivots

    joined = links[0]
    for more in links[1:]:
        joined = joined.union(more)
    components = connected_components(joined)
    return (sizes.join(components, sizes["doc_id"] == components["node"], "left")
            .select(F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "n_shingles",
                    F.when(F.col("doc_id") != _NO_ID, F.coalesce("component", "doc_id")).alias("component_id")))
