"""Many trees grown at once, level by level, from the filled slots of counted alike rows.

Spark's own trees keep a number for every slot of every row and are fitted one model at a time.  Here
each task counts labels for the values that its rows really have, for the open nodes of all trees; a
second step adds up these counts and picks every node's best split.  So one Spark job grows a level of
every tree of a forest, of all folds, and only splits reach the driver.  The results are Spark's models.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.classification import (DecisionTreeClassificationModel, GBTClassificationModel,
                                       RandomForestClassificationModel)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks get this module's code with their functions, so executors need not have the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODES_AT_ONCE = 32  # nodes of a tree whose counts are added up in one group
_BLOCK = "slots binary, bins binary, label binary, weight binary, fold binary, drawn binary, margins binary"
_COUNTS = "tree int, part int, keys binary, sums binary"
_SPLITS = "tree int, node int, slot int, bin int, gain double, own array<double>, left array<double>"


@dataclass
class Tree:
    """A binary tree; the children of node i are 2i and 2i + 1, the root is 1.

    ``stats`` has the weight of each node's rows and the sums of their targets and squared targets.
    """

    fold: int | None = None  # the fold whose rows are left out
    draw: int | None = None  # the number of its bootstrap sample
    slot: np.ndarray = field(default_factory=lambda: np.full(2, -1, np.int32))  # -1: not split
    bin: np.ndarray = field(default_factory=lambda: np.zeros(2, np.int32))
    gain: np.ndarray = field(default_factory=lambda: np.zeros(2))
    stats: np.ndarray = field(default_factory=lambda: np.zeros((2, 3)))
    open: np.ndarray = field(default_factory=lambda: np.array([1]))

    def place(self, slots: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """The last node that each row reaches."""
        node = np.ones(len(slots), np.int64)
        moving = np.arange(len(slots)) if self.slot[1] >= 0 else np.zeros(0, np.int64)
        while len(moving):
            at = node[moving]
            value = ((slots[moving] == self.slot[at][:, None]) * bins[moving]).sum(1)
            node[moving] = 2 * at + (value > self.bin[at])
            moving = moving[self.slot[node[moving]] >= 0]
        return node

    def means(self) -> np.ndarray:
        return self.stats[:, 1] / np.maximum(self.stats[:, 0], 1e-300)

    def deepen(self) -> None:
        """Make room for another level."""
        n = len(self.slot)
        self.slot, self.bin = np.append(self.slot, np.full(n, -1, np.int32)), np.append(self.bin, np.zeros(n, np.int32))
        self.gain, self.stats = np.append(self.gain, np.zeros(n)), np.concatenate([self.stats, np.zeros((n, 3))])


def impurity(stats: np.ndarray, gini: bool) -> np.ndarray:
    """Gini impurity of labels 0 and 1, or the variance of targets, for sums in the last axis."""
    weight = np.maximum(stats[..., 0], 0.5)  # whole numbers; rounding may leave other sums of no rows
    if gini:
        return 1 - ((stats[..., 0] - stats[..., 1]) / weight) ** 2 - (stats[..., 1] / weight) ** 2
    return (stats[..., 2] - stats[..., 1] * stats[..., 1] / weight) / weight


def _matrix(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Slots and values of the filled slots of a vector column, a row for each vector, padded with slot -2."""
    sparse = pc.equal(pc.struct_field(column, 0), 0).to_numpy(zero_copy_only=False)
    indices, values = pc.struct_field(column, 2), pc.struct_field(column, 3)
    sizes = pc.list_value_length(values).to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    slot = place.copy()  # a dense vector has all slots, in order
    slot[sparse[owner]] = pc.list_flatten(indices.filter(pa.array(sparse))).to_numpy(zero_copy_only=False)
    slots = np.full((len(sizes), max(1, sizes.max(initial=0))), -2, np.int32)
    bins = np.zeros(slots.shape, np.int32)
    slots[owner, place] = slot
    bins[owner, place] = pc.list_flatten(values).to_numpy(zero_copy_only=False)
    return slots, bins


def packed(alike: DataFrame, features: str, label: str, fold: str | None = None) -> DataFrame:
    """One row for each partition of ``alike``, with all its rows as arrays."""
    columns = [features, F.col(label).alias("label"), "weight", F.col(fold).cast("int").alias("fold") if fold else F.lit(-1).alias("fold"),
               F.col("drawn") if "drawn" in alike.columns else F.array().cast("array<double>").alias("drawn")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [b for b in batches if b.num_rows]
        if rows:
            table = pa.Table.from_batches(rows).combine_chunks()
            vectors, label, weight, fold, drawn = (c.chunk(0) for c in table.columns)
            slots, bins = _matrix(vectors)
            parts = [slots, bins, label.to_numpy(), weight.to_numpy(), fold.to_numpy(),
                     pc.list_flatten(drawn).to_numpy().astype(np.float32), np.zeros(0)]
            yield pa.record_batch([pa.array([p.tobytes()], pa.binary()) for p in parts], [c.split()[0] for c in _BLOCK.split(", ")])

    return alike.select(*columns).mapInArrow(pack, _BLOCK)


class _Block:
    """The arrays of one packed row."""

    def __init__(self, row: dict):
        self.row = row
        self.label, self.weight = np.frombuffer(row["label"]), np.frombuffer(row["weight"])
        n = len(self.label)
        self.slots, self.bins = (np.frombuffer(row[c], np.int32).reshape(n, -1) for c in ("slots", "bins"))
        self.fold = np.frombuffer(row["fold"], np.int32)
        self.drawn = np.frombuffer(row["drawn"], np.float32).reshape(n, -1)
        self.margins = np.frombuffer(row["margins"]).reshape(-1, n)

    def weights(self, tree: Tree) -> np.ndarray:
        weight = self.weight if tree.draw is None else self.drawn[:, tree.draw].astype(float)
        return weight if tree.fold is None else weight * (self.fold != tree.fold)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _Block(row)


def top_bins(blocks: DataFrame, width: int) -> np.ndarray:
    """The highest value of every slot."""
    def highest(batches):
        for block in _blocks(batches):
            top = np.zeros(width + 2, np.int32)  # padding has slot -2
            np.maximum.at(top, block.slots.ravel(), block.bins.ravel())
            used = np.flatnonzero(top[:width])
            yield pa.record_batch([pa.array(used, pa.int32()), pa.array(top[used])], ["slot", "top"])

    top = np.zeros(width, np.int32)
    for row in blocks.mapInArrow(highest, "slot int, top int").groupBy("slot").agg(F.max("top").alias("top")).collect():
        top[row["slot"]] = row["top"]
    return top


def _best_splits(counts: np.ndarray, first: np.ndarray, chosen: list[np.ndarray] | None, gini: bool):
    """The best split of each node: its pair (slot and value), gain, and the sums of all and of left rows.

    ``counts`` holds for each node the sums of all rows, then those of each pair of a slot and a value above 0.
    """
    own, above = counts[:, 0], counts[:, 1:]
    for slot in np.flatnonzero(np.diff(first) > 1):  # rows above a value, not only those with the next one
        part = above[:, first[slot]:first[slot + 1]]
        part[:] = np.cumsum(part[:, ::-1], axis=1)[:, ::-1]
    left = own[:, None] - above
    whole = own[:, None, 0]
    gain = (impurity(own, gini)[:, None] - left[..., 0] / whole * impurity(left, gini)
            - above[..., 0] / whole * impurity(above, gini))
    gain[(left[..., 0] < 0.5) | (above[..., 0] < 0.5)] = -1  # each side needs a row
    if chosen is not None:
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        for node, slots in enumerate(chosen):
            gain[node, ~np.isin(owner, slots)] = -1
    best = gain.argmax(axis=1)
    rows = np.arange(len(best))
    return best, gain[rows, best], own, left[rows, best]


def grow(blocks: DataFrame, trees: list[Tree], top: np.ndarray, depth: int, gini: bool = True, tried: int | None = None,
         seed: int = 42) -> None:
    """Grow ``trees`` to ``depth`` levels of splits on packed rows.

    The target is the label, or with margins (a line for each tree) the residual of the logistic loss.
    Each node tries ``tried`` random slots, or all.
    """
    first = np.concatenate([[0], np.cumsum(top)])
    pairs = int(first[-1]) + 1
    if pairs == 1:
        depth = 0
    owner = np.repeat(np.arange(len(top)), top)

    def count(batches):
        for block in _blocks(batches):
            known = (block.slots >= 0) & (block.bins > 0)
            pair = np.where(known, first[block.slots] + block.bins, 0)
            for number, tree in enumerate(trees):
                if not len(tree.open):
                    continue
                weight, target = block.weights(tree), block.label
                if not gini:
                    sign = 2 * block.label - 1
                    target = sign if not len(block.margins) else 4 * sign / (1 + np.exp(2 * sign * block.margins[number]))
                rank = np.full(len(tree.slot), -1)
                rank[tree.open] = np.arange(len(tree.open))
                at = rank[tree.place(block.slots, block.bins)]
                rows = np.flatnonzero((at >= 0) & (weight > 0))
                sums = [weight[rows], weight[rows] * target[rows], weight[rows] * target[rows] ** 2]
                entry, column = np.nonzero(known[rows])
                keys = np.concatenate([at[rows] * pairs, at[rows][entry] * pairs + pair[rows[entry], column]])
                size = len(tree.open) * pairs
                keys, places = (np.arange(size), keys) if size <= 4 * len(keys) else np.unique(keys, return_inverse=True)
                sums = np.stack([np.bincount(places, np.append(s, s[entry]), len(keys)) for s in sums], 1)
                keys, sums = keys[sums[:, 0] > 0], sums[sums[:, 0] > 0]
                part = keys // (pairs * NODES_AT_ONCE)
                for p in np.unique(part):
                    mine = part == p
                    yield pa.record_batch([pa.array([number], pa.int32()), pa.array([p], pa.int32()),
                                           pa.array([keys[mine].tobytes()], pa.binary()), pa.array([sums[mine].tobytes()], pa.binary())],
                                          ["tree", "part", "keys", "sums"])

    def split(table: pa.Table) -> pa.Table:
        number, part = table.column("tree")[0].as_py(), table.column("part")[0].as_py()
        nodes = trees[number].open[part * NODES_AT_ONCE:(part + 1) * NODES_AT_ONCE]
        counts = np.zeros((len(nodes) * pairs, 3))
        for keys, sums in zip(table.column("keys").to_pylist(), table.column("sums").to_pylist(), strict=True):
            counts[np.frombuffer(keys, np.int64) - part * NODES_AT_ONCE * pairs] += np.frombuffer(sums).reshape(-1, 3)
        chosen = None
        if tried is not None:
            draw = trees[number].draw or 0
            chosen = [np.random.default_rng([seed, draw, int(node)]).choice(len(top), tried, replace=False) for node in nodes]
        best, gain, own, left = _best_splits(counts.reshape(len(nodes), pairs, 3), first, chosen, gini)
        slot = owner[best]
        return pa.table({"tree": pa.array([number] * len(nodes), pa.int32()), "node": pa.array(nodes, pa.int32()),
                         "slot": pa.array(slot, pa.int32()), "bin": pa.array(best - first[slot], pa.int32()), "gain": gain,
                         "own": pa.array(own.tolist(), pa.list_(pa.float64())), "left": pa.array(left.tolist(), pa.list_(pa.float64()))})

    for level in range(depth):
        if not any(len(tree.open) for tree in trees):
            break
        found = blocks.mapInArrow(count, _COUNTS).groupBy("tree", "part").applyInArrow(split, _SPLITS).collect()
        for tree in trees:
            tree.deepen()
            tree.open = np.zeros(0, np.int64)
        opened: dict[int, list[int]] = {}
        for row in found:
            tree, node = trees[row["tree"]], row["node"]
            tree.stats[node] = row["own"]
            if row["gain"] > 0:
                tree.slot[node], tree.bin[node], tree.gain[node] = row["slot"], row["bin"], row["gain"]
                tree.stats[2 * node] = row["left"]
                tree.stats[2 * node + 1] = tree.stats[node] - tree.stats[2 * node]
                mixed = [n for n in (2 * node, 2 * node + 1) if impurity(tree.stats[n], gini) > 1e-15]
                opened.setdefault(row["tree"], []).extend(mixed if level + 1 < depth else [])
        for number, nodes in opened.items():
            trees[number].open = np.array(sorted(nodes), np.int64)


def boost(blocks: DataFrame, folds: list[int | None], top: np.ndarray, depth: int, rounds: int, step: float) -> list[list[Tree]]:
    """For each left-out fold (None: none) the trees of ``rounds`` rounds of boosting with logistic loss."""
    grown: list[list[Tree]] = []
    current = blocks
    for number in range(rounds):
        trees = [Tree(fold=fold) for fold in folds]
        grow(current, trees, top, depth, gini=False)
        grown.append(trees)
        if number + 1 < rounds:
            previous, current = current, _with_margins(current, trees, step if number else 1.0).persist(StorageLevel.MEMORY_AND_DISK)
            current.count()
            if previous is not blocks:
                previous.unpersist()
    if current is not blocks:
        current.unpersist()
    return [list(trees) for trees in zip(*grown, strict=True)]


def _with_margins(blocks: DataFrame, trees: list[Tree], factor: float) -> DataFrame:
    """Add the outputs of ``trees``, times ``factor``, to the margins of the packed rows."""
    def add(batches):
        for block in _blocks(batches):
            more = factor * np.stack([tree.means()[tree.place(block.slots, block.bins)] for tree in trees])
            margins = block.margins + more if len(block.margins) else more
            yield pa.RecordBatch.from_pylist([{**block.row, "margins": margins.tobytes()}],
                                             pa.schema([(c.split()[0], pa.binary()) for c in _BLOCK.split(", ")]))

    return blocks.mapInArrow(add, _BLOCK)


class SparkTrees:
    """Turns grown trees into the models that Spark's own estimators return."""

    def __init__(self, spark, width: int):
        self.context, self.width = spark.sparkContext, width
        self.ml = self.context._jvm.org.apache.spark.ml
        self.impurity = self.context._jvm.org.apache.spark.mllib.tree.impurity

    def _array(self, kind, values):
        out = self.context._gateway.new_array(kind, len(values))
        for i, value in enumerate(values):
            out[i] = value
        return out

    def _node(self, tree: Tree, node: int, depth: int, gini: bool):
        """The node in Spark's form, and its prediction if it is a leaf; equal sibling leaves become one."""
        weight, total, squares = tree.stats[node].tolist()
        sums = [weight - total, total] if gini else [weight, total, squares]
        calculator = self.impurity.GiniCalculator if gini else self.impurity.VarianceCalculator
        stats = calculator(self._array(self.context._jvm.double, sums), int(weight))
        prediction = float(2 * total > weight) if gini else total / weight if weight else 0.0
        own = max(0.0, float(impurity(tree.stats[node], gini)))
        if depth and tree.slot[node] >= 0:
            (left, low), (right, high) = (self._node(tree, n, depth - 1, gini) for n in (2 * node, 2 * node + 1))
            if low is None or low != high:
                split = self.ml.tree.ContinuousSplit(int(tree.slot[node]), tree.bin[node] + 0.5)
                return self.ml.tree.InternalNode(prediction, own, float(tree.gain[node]), left, right, split, stats), None
        return self.ml.tree.LeafNode(prediction, own, stats), prediction

    def classifier(self, tree: Tree, depth: int):
        return self.ml.classification.DecisionTreeClassificationModel(self._node(tree, 1, depth, True)[0], self.width, 2)

    def regressor(self, tree: Tree, depth: int):
        return self.ml.regression.DecisionTreeRegressionModel(self._node(tree, 1, depth, False)[0], self.width)

    def model(self, estimator, trees: list):
        """The model of ``estimator`` made of ``trees``, Spark's classifiers or, for boosting, regressors."""
        made = self.ml.classification
        if estimator.hasParam("stepSize"):
            steps = [1.0] + [estimator.getStepSize()] * (len(trees) - 1)
            java = made.GBTClassificationModel(estimator.uid, self._array(self.ml.regression.DecisionTreeRegressionModel, trees),
                                               self._array(self.context._jvm.double, steps), self.width, 2)
            model = GBTClassificationModel(java)
        elif estimator.hasParam("numTrees"):
            model = RandomForestClassificationModel(made.RandomForestClassificationModel(
                self._array(made.DecisionTreeClassificationModel, trees), self.width, 2))
        else:
            model = DecisionTreeClassificationModel(trees[0])
        model = estimator._copyValues(model)
        model._transfer_params_to_java()
        return model
