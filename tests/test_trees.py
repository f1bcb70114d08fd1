"""Tree models fitted on counted alike rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from tabular_ml.operators import growing, trees, tuning
from tabular_ml.operators.metrics import exact_auc
from tabular_ml.operators.models import make_estimator, positive_probability
from tabular_ml.plans import common
from tabular_ml.plans.common import labelled_rows, prepare


@pytest.fixture(scope="module")
def prepared(spark):
    """6,000 customers, some with a service name of their own; the short-tenure rule decides most labels."""
    key = F.col("id")
    rows = spark.range(6000).select(
        F.format_string("C%05d", key).alias("customerID"), F.when(key % 2 == 0, "Male").otherwise("Female").alias("gender"),
        (key % 5 == 0).cast("int").alias("SeniorCitizen"), (key * 7 % 73).cast("int").alias("tenure"),
        F.lit("Yes").alias("PhoneService"),
        F.when(key % 500 == 0, F.concat(F.lit("DSL "), key)).otherwise("DSL").alias("InternetService"),
        (F.lit(20.0) + key * 13 % 997 / 10).alias("MonthlyCharges"), (key * 31 % 4999).cast("double").alias("TotalCharges"),
        F.when((key * 7 % 73 < 20) != (key % 11 == 0), "Yes").otherwise("No").alias("Churn"))
    prep = prepare(labelled_rows(rows), trees=True)
    yield prep
    prep.release()


def test_fits_see_one_row_for_all_alike(prepared, monkeypatch):
    seen = []
    spread = trees.spread_vectors
    monkeypatch.setattr(trees, "spread_vectors", lambda df, *rest: seen.append(df) or spread(df, *rest))
    plain = prepared.train().select("label", F.lit(1.0).alias("x"), "binned").unionByName(
        prepared.train().select("label", F.lit(2.0).alias("x"), "binned"))
    trees.fit_family("decision_tree", plain)
    assert seen[0].count() == plain.select("binned", "label").distinct().count() < plain.count()
    assert seen[0].agg(F.sum("weight")).first()[0] == plain.count()


# Splits of equal gain may fall either way in boosting, whose sums are rounded in another order.
@pytest.mark.parametrize(("family", "ties"), [("decision_tree", 0), ("boosted_trees", 6)])
def test_counted_rows_give_the_same_model_as_all_rows(prepared, family, ties):
    train = prepared.train()
    models = [trees.fit_family(family, train), make_estimator(family, features_col="binned").fit(train)]
    scores = [m.transform(prepared.encoded).select("customerID", positive_probability().alias(f"p{i}")) for i, m in enumerate(models)]
    assert scores[0].join(scores[1], "customerID").where("abs(p0 - p1) > 1e-9").count() <= ties


def test_forest_of_counted_rows_keeps_its_settings_and_reloads(spark, prepared, scratch):
    train = prepared.train()
    forest = trees.fit_trees(make_estimator("random_forest", features_col="binned", numTrees=6), train, forest_bytes=0)
    assert len(forest.trees) == forest.getNumTrees == 6
    assert len({t.toDebugString.split("\n", 1)[1] for t in forest.trees}) > 1
    prepared.unit(forest).save(f"{scratch}/unit")
    again = type(prepared.encoding.pipeline).load(f"{scratch}/unit").transform(prepared.rows)
    before = forest.transform(prepared.encoded).select("customerID", positive_probability().alias("p"), "label")
    after = again.select("customerID", positive_probability().alias("q"))
    assert before.join(after, "customerID").where("abs(p - q) < 1e-12").count() == before.count() == 6000
    assert exact_auc(before, "p", "label").first()["auc"] > 0.7


def test_bootstrap_draws_every_row_once_on_average(spark):
    drawn = spark.range(4000).select((F.col("id") % 3 + 1).cast("double").alias("w"), F.xxhash64("id").alias("k")).select(
        "w", trees.bootstrap_counts(F.col("w"), F.col("k"), 5, 42).alias("n"))
    for r in drawn.groupBy("w").agg(F.avg(F.col("n")[0]).alias("mean"), F.var_samp(F.col("n")[4]).alias("var")).collect():
        assert r["mean"] == pytest.approx(r["w"], rel=0.1) and r["var"] == pytest.approx(r["w"], rel=0.2)


def test_numbers_have_at_most_32_bins_and_few_values_one_each(prepared):
    numbers = prepared.encoded.select(F.slice(vector_to_array("binned"), -4, 4).alias("x"))
    n = numbers.agg(*[F.countDistinct(F.col("x")[i]) for i in range(4)]).first()
    assert n[0] == 2 and all(20 <= k <= 32 for k in n[1:])


def test_partitions_of_the_encoded_table_follow_rows_not_slots(spark, prepared, monkeypatch):
    asked = []
    monkeypatch.setattr(common, "spread_vectors", lambda df, width: asked.append(width) or df)
    for rows in (prepared.rows, prepared.rows.withColumn("InternetService", F.col("customerID"))):
        common.prepare(rows).release()
    assert asked[0] == asked[1]


def test_encoded_vectors_do_not_carry_category_names(prepared):
    for vector in ("features", "binned"):
        known = prepared.encoded.schema[vector].metadata["ml_attr"]
        assert known["num_attrs"] == prepared.encoding.width == sum(map(len, known["attrs"].values()))
        assert "DSL" not in str(known)


def test_bins_are_one_short_expression_for_each_number(prepared):
    statement = prepared.bins.stages[0].getStatement()
    assert statement.count("` > ") == len(prepared.encoding.numeric_columns)


def test_tree_models_of_all_folds_share_one_count_of_alike_rows(prepared, monkeypatch):
    calls = []
    count = tuning.alike_rows
    monkeypatch.setattr(tuning, "alike_rows", lambda *args, **kw: calls.append(kw) or count(*args, **kw))
    train, tree = prepared.train(), tuning.Candidate("decision_tree", "maxDepth", 3.0)
    shared = tuning.cross_validated_scores(train, [tree], folds=2).collect()
    assert len(calls) == 1
    for row in shared:
        model = tree.fit(train.where(F.col("fold") != row["fold"]))
        held_out = model.transform(train.where(F.col("fold") == row["fold"])).withColumn("p", positive_probability())
        assert row["auc"] == pytest.approx(exact_auc(held_out, "p", "label").first()["auc"], abs=1e-12)
        assert row["n_eval"] == held_out.count()


def test_forests_of_all_folds_and_sizes_are_grown_together(prepared, monkeypatch):
    levels = []
    grow = growing.grow
    monkeypatch.setattr(growing, "grow", lambda blocks, grown, *rest, **kw: levels.append(len(grown)) or grow(blocks, grown, *rest, **kw))
    sizes = [make_estimator("random_forest", features_col="binned", numTrees=n) for n in (2, 8)]
    counted = trees.alike_rows(prepared.train(), by=["fold"])
    models = trees.fit_alike(sizes, counted, prepared.encoding.width, "fold", range(2))
    assert levels == [2 * 8] and len(models) == 4
    text = lambda model: [t.toDebugString.split("\n", 1)[1] for t in model.trees]
    assert text(models[0, 1]) == text(models[1, 1])[:2] and text(models[1, 0]) != text(models[1, 1])
    held_out = models[1, 0].transform(prepared.train().where("fold = 0")).withColumn("p", positive_probability())
    assert exact_auc(held_out, "p", "label").first()["auc"] > 0.7


def test_packed_rows_hold_only_filled_slots(spark):
    rows = spark.createDataFrame([(Vectors.sparse(100000, {7: 1.0, 99999: 3.0}), 1.0, 2.0), (Vectors.dense([0.0, 5.0]), 0.0, 1.0)],
                                 ["binned", "label", "weight"]).coalesce(1)
    row = growing.packed(rows, "binned", "label").first()
    assert np.frombuffer(row["slots"], np.int32).tolist() == [7, 99999, 0, 1]
    assert np.frombuffer(row["bins"], np.int32).tolist() == [1, 3, 0, 5]
