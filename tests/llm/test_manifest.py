"""Merkle manifests against trees built level by level.  All rows are made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tabular_ml.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def siblings(tree: list[list[str]], at: int) -> list[str]:
    found = []
    for level in tree[:-1]:
        first = at - at % 3
        found += [d for i, d in enumerate(level[first:first + 3], first) if i != at]
        at //= 3
    return found


def expected(rows) -> list[tuple]:
    groups = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees, ids = [], []
    for g in groups:
        own = sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees.append(levels([leaf(r) for r in own]))
        ids.append([r[0] for r in own])
    top = levels([t[-1][0] for t in trees])
    return sorted(((doc, tree[0][i], tree[-1][0], top[-1][0], digest(*siblings(tree, i), *siblings(top, k)))
                   for k, tree in enumerate(trees) for i, doc in enumerate(ids[k])), key=str)


def made_up_rows(count: int) -> list[tuple]:
    rows = [(i * 7 % 1009, ["a", "é", None, "", "B"][min(i % 11, 4)], None if i % 5 else "en", i, f"text é {i}", "x")
            for i in range(count)]
    return [*rows, rows[0], rows[0], (None, "a", None, None, None, "x"), (None, "a", None, None, "", None)]


# With blocks of nine leaves, trees of more than 81 have three levels of blocks.
@pytest.mark.parametrize("count, block_levels", [(300, 2), (300, 8), (1, 8), (28, 1)])
def test_proofs_equal_those_of_whole_trees(spark, monkeypatch, count, block_levels):
    monkeypatch.setattr(manifest, "_LEVELS", block_levels)
    rows = made_up_rows(count)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = manifest.check_copies(docs.withColumn("copy", F.col("text")), "copy").collect()
    assert sorted((tuple(r[:5]) for r in found), key=str) == expected(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in found)


def test_only_changed_copies_fail(spark):
    docs = spark.createDataFrame(made_up_rows(200), SCHEMA).where("doc_id is not null")
    changed = F.col("doc_id") % 3 == 0
    copies = docs.withColumn("copy", F.when(changed, F.concat("text", F.lit(" "))).otherwise(F.col("text")))
    for row in manifest.check_copies(copies, "copy").collect():
        assert row["verified"] == (row["doc_id"] % 3 != 0)


def test_a_witness_leads_to_the_root(spark):
    docs = spark.createDataFrame(made_up_rows(50), SCHEMA)
    found = manifest.dataset_manifest(docs).withColumn("again", manifest.folded(F.col("leaf"), F.col("witness")))
    assert found.where("again != root").isEmpty() and found.count() == 54


def test_an_empty_table_has_no_proofs(spark):
    assert manifest.dataset_manifest(spark.createDataFrame([], SCHEMA)).isEmpty()
