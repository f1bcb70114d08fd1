"""A Merkle manifest of a table: one root digest, and for every row a witness that leads to it.

Rows are the leaves of one tree per group, and the groups' roots those of a tree above.  Nodes are
appended in order to aligned blocks.  As soon as a run of siblings is complete, every row below it
gets the others as the next step of its witness, so a witness grows with its subtree and no finished
node is read again.  Blocks are built in parallel; their roots are appended to blocks one level up
in the same way, until one root is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_ml.llm.components import stored

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]

FANOUT = 3
_LEVELS = 8  # of a block, which so has FANOUT ** _LEVELS nodes
_WITNESS = "array<struct<before: string, after: string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row's values in hex: each as its length in bytes, a colon and its text, or - for null."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(field, values)), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """SHA-256 of all siblings in a witness, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def append_all(digests: list[str], height: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Append ``digests`` (one or more) to an empty tree of ``height``; return its root and all witnesses.

    A witness has one step a level: the siblings to the left and to the right, joined.
    """
    witnesses: list[list[tuple[str, str]]] = [[] for _ in digests]
    growing: list[list[tuple[str, range]]] = [[] for _ in range(height + 1)]  # by level: digest, its leaves

    def complete(level: int) -> None:
        run, growing[level] = growing[level], []
        for i, (_, leaves) in enumerate(run):
            step = "".join(d for d, _ in run[:i]), "".join(d for d, _ in run[i + 1:])
            for leaf in leaves:
                witnesses[leaf].append(step)
        parent = sha256("".join(d for d, _ in run).encode()).hexdigest()
        growing[level + 1].append((parent, range(run[0][1].start, run[-1][1].stop)))

    for i, digest in enumerate(digests):
        growing[0].append((digest, range(i, i + 1)))
        level = 0
        while level < height and len(growing[level]) == FANOUT:
            complete(level)
            level += 1
    for level in range(height):  # the last run of a level may be short
        if growing[level]:
            complete(level)
    return growing[height][0][0], witnesses


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, from 0 in the given order within each ``tree``, and ``size``, the tree's nodes.

    Rows are sorted in ranges that may part a tree; the ranges' counts then give each its offset.
    """
    def count_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place = None, 0
        for batch in batches:
            places = []
            for tree in batch.column("tree").to_pylist():
                place = place + 1 if tree == last else 0
                last = tree
                places.append(place)
            yield batch.append_column("_at", pa.array(places, pa.int64()))

    # The row's number parts equal rows, so that no range is larger than the others.
    keys = ["tree", *order, "_row"]
    ranges = (nodes.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(*keys)
              .sortWithinPartitions(*keys).drop("_row").withColumn("_range", F.spark_partition_id()))
    schema = ranges.withColumn("_at", F.lit(0).cast("long")).schema
    placed = stored(ranges.mapInArrow(count_on, schema), "placed")
    tree = Window.partitionBy("tree")
    before = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("tree", "_range").count()
               .select("tree", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"),
                       F.sum("count").over(tree).alias("size")))
    return (placed.join(offsets, ["tree", "_range"])
            .select(*nodes.columns, (F.col("_at") + F.col("_before")).alias("place"), "size"))


def _climb(nodes: DataFrame, above: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Add ``witness``, ``subroot`` (of the node's tree) and ``root`` to ``nodes`` (tree, digest, place, size, ...).

    ``above`` takes the subroots (tree, digest) and returns them with witness and root of a tree above all.
    """
    levels = _LEVELS
    capacity = FANOUT ** levels

    def append(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        size, height = table.column("size")[0].as_py(), 0
        while height < levels and FANOUT ** height < size:
            height += 1
        top, witnesses = append_all(table.column("digest").to_pylist(), height)
        steps = pa.array([[{"before": b, "after": a} for b, a in w] for w in witnesses], witness_type)
        return (table.append_column("witness", steps)
                .append_column("_top", pa.array([top] * table.num_rows, pa.string())))

    witness_type = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    blocks = nodes.withColumn("_block", F.floor(F.col("place") / capacity).cast("long"))
    schema = blocks.withColumns({"witness": F.lit(None).cast(_WITNESS), "_top": F.lit("")}).schema
    built = stored(blocks.groupBy("tree", "_block").applyInArrow(append, schema), "blocks")
    tops = built.where(F.col("place") % capacity == 0)
    if (built.agg(F.max("size")).first()[0] or 0) > capacity:
        higher = _climb(tops.select("tree", F.col("_top").alias("digest"), F.col("_block").alias("place"),
                                    F.ceil(F.col("size") / capacity).cast("long").alias("size")), above)
        higher = higher.select("tree", F.col("place").alias("_block"), F.col("witness").alias("_more"), "subroot", "root")
        built = built.join(higher, ["tree", "_block"])
    elif above:
        higher = above(tops.select("tree", F.col("_top").alias("digest")))
        built = (built.join(higher.select("tree", F.col("witness").alias("_more"), "root"), "tree")
                 .withColumn("subroot", F.col("_top")))
    else:
        built = built.withColumns({"_more": F.lit(None).cast(_WITNESS), "subroot": F.col("_top"), "root": F.col("_top")})
    return built.select(*nodes.columns, F.concat("witness", F.coalesce("_more", F.array().cast(_WITNESS))).alias("witness"),
                        "subroot", "root")


def _manifest(leaves: DataFrame, order: str, group: str) -> DataFrame:
    # Keys are not null; the null group has the smallest one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = stored(leaves.withColumn("tree", tree).drop(group), "leaves")

    def above(subroots: DataFrame) -> DataFrame:
        groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest")
        return _climb(_numbered(groups, "group")).select(F.col("group").alias("tree"), "witness", "root")

    return _climb(_numbered(leaves, order, "digest"), above)


def dataset_manifest(docs: DataFrame, order: str = "doc_id", group: str = "source",
                     fields: list[str] = FIELDS) -> DataFrame:
    """The manifest of ``docs``: for each row ``order``, leaf, witness, subroot and root.

    Rows of one ``group`` (null is one too) form a tree in ascending ``order``, nulls first and equals by
    their digest; groups follow in byte order.  Repeated rows are leaves of their own, columns outside
    ``fields`` do not count, and an empty table has no root.
    """
    leaves = docs.select(order, group, row_digest(*map(F.col, fields)).alias("digest"))
    return _manifest(leaves, order, group).select(order, F.col("digest").alias("leaf"), "witness", "subroot", "root")


def check_copies(docs: DataFrame, copy: str, field: str = "text", order: str = "doc_id", group: str = "source",
                 fields: list[str] = FIELDS) -> DataFrame:
    """Check rows as someone received them against the manifest of the originals.

    The column ``copy`` holds what was received as ``field``.  Returns per row: ``order``, leaf, subroot,
    root, proof_sha256 (a digest of its witness), folded_root (where the copy leads) and verified.
    See ``dataset_manifest`` for odd rows.
    """
    received = row_digest(*[F.col(copy if c == field else c) for c in fields])
    leaves = docs.select(order, group, row_digest(*map(F.col, fields)).alias("digest"), received.alias("received"))
    return (_manifest(leaves, order, group)
            .select(order, F.col("digest").alias("leaf"), "subroot", "root",
                    witness_digest(F.col("witness")).alias("proof_sha256"),
                    folded(F.col("received"), F.col("witness")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
