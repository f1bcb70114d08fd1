"""Operator edge cases on small rows built here (including null, NaN and repeated rows)."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tabular_ml.functions.keyed import keyed_uniform
from tabular_ml.operators.encoding import category_counts, fit_encoding, as_array
from tabular_ml.operators.extract import conflicting_keys, current_rows, unique_rows
from tabular_ml.operators.metrics import binned_auc, exact_auc
from tabular_ml.operators.sampling import fold_of, pick_smallest, split_part


def test_keyed_draw_matches_known_value(spark):
    row = spark.range(1, 2).select(keyed_uniform("gender", F.col("id")).alias("u")).collect()[0]
    assert row["u"] == 1515660822 / 4294967296


def test_split_and_folds_do_not_depend_on_partitioning(spark):
    keys = spark.range(0, 2000).select(F.format_string("CUST%05d", "id").alias("customerID"))
    def assign(df):
        return sorted(df.select("customerID", split_part(F.col("customerID")).alias("p"),
                                fold_of(F.col("customerID")).alias("f")).collect())
    one = assign(keys.repartition(1))
    seven = assign(keys.repartition(7))
    assert one == seven
    parts = {r["p"] for r in one}
    assert parts == {"train", "test"}
    assert {r["f"] for r in one} == {0, 1, 2, 3, 4}


def test_current_rows_counts_repeats_once_and_drops_conflicts(spark):
    nan = float("nan")
    rows = [
        ("A", "x", 1.0, "2025-01-01 00:00:00"), ("A", "y", 2.0, "2025-02-01 00:00:00"),
        ("A", "y", 2.0, "2025-02-01 00:00:00"),                          # exact repeat
        ("B", None, nan, "2025-01-01 00:00:00"), ("B", None, nan, "2025-01-01 00:00:00"),  # null and NaN repeat
        ("C", "p", 1.0, "2025-03-01 00:00:00"), ("C", "q", 1.0, "2025-03-01 00:00:00"),    # conflict
        ("C", "z", 9.0, "2025-01-01 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "customerID string, v string, w double, t string").select(
        "customerID", "v", "w", F.to_timestamp_ntz("t").alias("extracted_at"))
    cur = {r["customerID"]: r for r in current_rows(df).collect()}
    assert set(cur) == {"A", "B"}
    assert cur["A"]["v"] == "y" and cur["A"]["w"] == 2.0
    assert cur["B"]["v"] is None and math.isnan(cur["B"]["w"])
    conf = conflicting_keys(df).collect()
    assert [(r["customerID"], r["versions"]) for r in conf] == [("C", 2)]
    uniq = unique_rows(df.drop("extracted_at").where(F.col("customerID") != "C"))
    assert sorted(r["customerID"] for r in uniq.collect()) == ["B"]


def test_vocabulary_orders_by_count_then_code_point_and_zeroes_null(spark):
    df = spark.createDataFrame([("b",), ("a",), ("z",), ("z",), (None,)], "gender string")
    vocab = category_counts(df, ["gender"]).orderBy("index").collect()
    assert [r["value"] for r in vocab] == ["z", "a", "b"]
    full = spark.createDataFrame(
        [("b", "Yes", "DSL", 0, 1, 20.0, None), (None, "No", "Satellite", 1, 2, 30.0, float("nan")),
         ("z", "No", "DSL", 0, 3, 40.0, 5.0), ("z", None, "DSL", 0, 3, 40.0, 5.0), ("a", "No", "No", 0, 3, 40.0, 5.0)],
        "gender string, PhoneService string, InternetService string, SeniorCitizen int, tenure int, "
        "MonthlyCharges double, TotalCharges double")
    enc = fit_encoding(full)
    assert enc.labels["gender"] == ["z", "a", "b"]
    out = as_array(enc.transform(full)).select("gender", "PhoneService", "features").collect()
    for r in out:
        assert len(r["features"]) == enc.width
        if r["gender"] is None:
            assert r["features"][:3] == [0.0, 0.0, 0.0]
        if r["PhoneService"] is None:
            assert r["features"][3:5] == [0.0, 0.0]
    assert [r["features"][-1] for r in out][:2] == [0.0, 0.0]
    unseen = spark.createDataFrame([("q", "Maybe", "Cable", 0, 1, 50.0, 1.0)], full.schema)
    vec = as_array(enc.transform(unseen)).collect()[0]["features"]
    assert vec[: enc.width - 4] == [0.0] * (enc.width - 4)


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_exact_auc_equals_pair_count(spark, seed):
    rnd = random.Random(seed)
    rows = [(float(rnd.randint(0, 40)), float(rnd.random() < 0.35)) for _ in range(600)]
    df = spark.createDataFrame([("g",) + r for r in rows], "g string, s double, y double")
    got = exact_auc(df, "s", "y", ["g"], buckets=8).collect()[0]["auc"]
    assert got == pytest.approx(_brute_auc(rows), abs=1e-12)
    approx = binned_auc(df, "s", "y", ["g"], bins=1000).collect()[0]["auc"]
    assert approx == pytest.approx(got, abs=0.002)


def test_auc_edge_cases(spark):
    same = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (1.0, 0.0)], "s double, y double")
    assert exact_auc(same, "s", "y").collect()[0]["auc"] == 0.5
    one_class = spark.createDataFrame([(1.0, 1.0), (2.0, 1.0)], "s double, y double")
    assert exact_auc(one_class, "s", "y").collect()[0]["auc"] is None


@pytest.mark.parametrize("n,expected", [(19, 0), (20, 1), (41, 2)])
def test_pick_smallest_picks_exactly_k(spark, n, expected):
    df = spark.range(0, n).select(F.col("id"), keyed_uniform("missing", F.col("id")).alias("u"))
    picked = df.where(pick_smallest(df, "u", "id", n // 20, buckets=4)).collect()
    assert len(picked) == expected
    ordered = sorted(df.collect(), key=lambda r: (r["u"], r["id"]))[:expected]
    assert sorted(r["id"] for r in picked) == sorted(r["id"] for r in ordered)
