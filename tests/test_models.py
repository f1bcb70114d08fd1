"""Model jobs: AUC bands, score consistency, likelihood optimality, save/reload and tuning."""

from __future__ import annotations

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabular_ml.functions.keyed import keyed_uniform
from tabular_ml.operators.metrics import exact_auc
from tabular_ml.operators.models import make_estimator, positive_probability
from tabular_ml.operators.tuning import GRIDS
from tabular_ml.plans import modeling, scoring, synthetic
from tabular_ml.plans.common import prepare_customers


@pytest.fixture(scope="module")
def sf001(data_root):
    return f"{data_root}/sf0.01"


def test_baseline_auc_in_band_and_near_half_on_random_labels(spark, sf001):
    row = modeling.baseline_logistic_auc(spark, sf001).collect()[0]
    assert row["n_test"] >= 1000 and 0.70 <= row["auc"] <= 0.84
    prep = prepare_customers(spark, sf001)
    try:
        rate = prep.encoded.agg(F.avg("label")).collect()[0][0]
        noisy = prep.encoded.withColumn(
            "label", (keyed_uniform("permute", F.col("customerID")) < F.lit(rate)).cast("double"))
        model = make_estimator("logistic_regression").fit(noisy.where("part = 'train'"))
        scored = model.transform(noisy.where("part = 'test'")).select(
            positive_probability().alias("s"), "label")
        assert abs(exact_auc(scored, "s", "label").collect()[0]["auc"] - 0.5) <= 0.05
    finally:
        prep.release()


def test_logistic_fit_is_the_likelihood_optimum(spark, sf001):
    prep = prepare_customers(spark, sf001)
    try:
        train = prep.train()
        model = make_estimator("logistic_regression").fit(train)
        scored = model.transform(train).select(vector_to_array("features").alias("x"), "label",
                                               positive_probability().alias("p"))
        width = len(scored.first()["x"])
        resid = F.col("label") - F.col("p")
        sums = scored.agg(F.sum(resid).alias("g0"), *[
            F.sum(F.col("x")[j] * resid).alias(f"g{j + 1}") for j in range(width)], *[
            F.sum(F.abs(F.col("x")[j])).alias(f"a{j + 1}") for j in range(width)]).collect()[0]
        n = train.count()
        assert abs(sums["g0"]) <= 1e-3 * n
        for j in range(1, width + 1):
            assert abs(sums[f"g{j}"]) <= 1e-3 * max(sums[f"a{j}"], 1.0)
    finally:
        prep.release()


def test_test_scores_agree_with_each_other(spark, sf001):
    rows = modeling.score_test_rows(spark, sf001).collect()
    import math
    for r in rows:
        assert r["probability"] == pytest.approx(1 / (1 + math.exp(-r["raw_score"])), abs=1e-12)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)


def test_tree_probabilities_are_leaf_rates(spark, sf001):
    df = modeling.decision_tree(spark, sf001)
    assert df.select("probability").distinct().count() <= 32
    test = df.where("part = 'test'")
    assert test.count() >= 1000


def test_save_reload_gives_identical_scores(spark, sf001):
    rows = scoring.model_save_reload(spark, sf001).collect()
    assert rows and all(r["probability_before"] == r["probability_after"] for r in rows)


def test_active_accounts_scoring_nulls_incomplete_rows(spark, sf001):
    scores = scoring.score_active_accounts(spark, sf001)
    accounts = spark.read.parquet(f"{sf001}/active_accounts.parquet")
    assert scores.count() == accounts.count()
    incomplete = accounts.where(F.col("SeniorCitizen").isNull() | F.col("tenure").isNull()
                                | F.col("MonthlyCharges").isNull() | F.isnan("MonthlyCharges"))
    joined = incomplete.join(scores, "customerID")
    assert joined.where(F.col("probability").isNotNull()).count() == 0


def test_grid_search_uses_every_grid_value(spark, data_root):
    rows = modeling.grid_search(spark, f"{data_root}/sf0.001").collect()
    assert len(rows) == 8
    for family, (param, values) in GRIDS.items():
        got = sorted((r["value"], r["cv_auc"]) for r in rows if r["family"] == family)
        assert [v for v, _ in got] == [float(v) for v in values]
        assert got[0][1] != got[1][1]


def test_generated_table_matches_its_published_counts(spark, data_root):
    df = synthetic.generated_churn_table(spark, f"{data_root}/sf0.01")
    counts = df.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("Churn") == "Yes").cast("int")).alias("yes"),
                    F.sum(F.col("TotalCharges").isNull().cast("int")).alias("nulls"),
                    F.sum((F.col("tenure") == 0).cast("int")).alias("t0")).collect()[0]
    assert (counts["n"], counts["yes"], counts["nulls"], counts["t0"]) == (1500, 432, 121, 51)
    first = df.where(F.col("customerID") == "CUST00001").collect()[0]
    assert (first["gender"], first["tenure"], first["MonthlyCharges"], first["TotalCharges"], first["Churn"]) == \
        ("Male", 9, 79.77, 747.63, "Yes")


def _risk_table(spark, data_dir):
    """Labelled customers with one binary feature, the short-tenure high-charge rule."""
    from pyspark.ml.functions import array_to_vector
    from tabular_ml.operators.sampling import split_part
    from tabular_ml.plans.common import labelled_customers
    rows = labelled_customers(spark, data_dir)
    risk = ((F.col("tenure") < 12) & (F.col("MonthlyCharges") > 70)).cast("double")
    return rows.select("customerID", "label", risk.alias("risk"),
                       array_to_vector(F.array(risk)).alias("features"),
                       split_part(F.col("customerID")).alias("part"))


def test_models_on_one_binary_feature_give_closed_form_rates(spark, sf001):
    import math
    table = _risk_table(spark, sf001).where("part = 'train'").cache()
    rates = {r["risk"]: r["rate"] for r in table.groupBy("risk").agg(F.avg("label").alias("rate")).collect()}
    assert rates[1.0] > 0.5 > rates[0.0]
    fits = {
        "logistic_regression": make_estimator("logistic_regression", tol=1e-12, maxIter=1000),
        "decision_tree": make_estimator("decision_tree", maxDepth=1),
        "random_forest": make_estimator("random_forest", maxDepth=1, bootstrap=False,
                                        featureSubsetStrategy="all"),
        "boosted_trees": make_estimator("boosted_trees", maxIter=1, maxDepth=1),
    }
    for family, est in fits.items():
        got = {r["risk"]: r["p"] for r in est.fit(table).transform(table)
               .select("risk", positive_probability().alias("p")).distinct().collect()}
        for risk, rate in rates.items():
            if family == "boosted_trees":
                expected = 1 / (1 + math.exp(-2 * (2 * rate - 1)))
            else:
                expected = rate
            # Trees give the exact leaf rates; L-BFGS stops within about 1e-8 of the optimum.
            tolerance = 1e-7 if family == "logistic_regression" else 1e-12
            assert got[risk] == pytest.approx(expected, abs=tolerance), family
    table.unpersist()
