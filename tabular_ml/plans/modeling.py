"""Model jobs: fit, score, evaluate, cross-validate and tune the four classifier families."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_ml.operators.metrics import exact_auc, threshold_counts
from tabular_ml.operators.models import (FAMILIES, effective_settings, make_estimator,
                                         positive_probability)
from tabular_ml.operators.tuning import (Candidate, cross_validated_scores,
                                         grid_search as run_grid_search, pick_winners)
from tabular_ml.operators.trees import fit_family
from tabular_ml.plans.common import Prepared, prepare_customers
from tabular_ml.session import new_work_dir
from tabular_ml.sources.reports import read_report, write_report


def _held_out_auc(model, test: DataFrame) -> float | None:
    scored = model.transform(test).select(positive_probability("probability").alias("score"), "label")
    rows = exact_auc(scored, "score", "label").collect()
    return rows[0]["auc"] if rows else None


def baseline_auc_frame(spark: SparkSession, prep: Prepared) -> DataFrame:
    """(model, n_train, n_test, auc) of the default logistic model on the hash split."""
    train, test = prep.train(), prep.test()
    model = make_estimator("logistic_regression").fit(train)
    scored = model.transform(test).select(positive_probability("probability").alias("score"), "label")
    auc = exact_auc(scored, "score", "label").collect()
    sizes = {r["part"]: r["n"] for r in prep.encoded.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}
    n_train, n_test = sizes.get("train", 0), sizes.get("test", 0)
    value = auc[0]["auc"] if auc else None
    return spark.createDataFrame([("logistic_regression", n_train, n_test, value)],
                                 "model string, n_train bigint, n_test bigint, auc double")


def baseline_logistic_auc(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Held-out ROC AUC of a default logistic model on the 80/20 keyed split; stored as a report."""
    prep = prepare_customers(spark, data_dir)
    try:
        out = baseline_auc_frame(spark, prep)
        write_report(out, report_dir or new_work_dir(spark, "baseline"), "baseline_auc")
        return out
    finally:
        prep.release()


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's churn probability from an unregularized logistic model fitted on training rows."""
    return _score_all(spark, data_dir, "logistic_regression")


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's churn probability from one gini tree of depth 5 fitted on training rows."""
    return _score_all(spark, data_dir, "decision_tree")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's churn probability from a seeded forest of 20 bootstrapped trees."""
    return _score_all(spark, data_dir, "random_forest")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's churn probability from 20 rounds of logistic-loss boosting."""
    return _score_all(spark, data_dir, "boosted_trees")


def _score_all(spark: SparkSession, data_dir: str, family: str, out_dir: str | None = None) -> DataFrame:
    """Fit on the training part and write every customer's score to a table, then read it back.

    Writing the scores cuts the lineage back to the fit, so the cached encoded table can be
    released and an executor loss later does not refit the model.
    """
    prep = prepare_customers(spark, data_dir, trees=family != "logistic_regression")
    try:
        model = fit_family(family, prep.train())
        path = out_dir or new_work_dir(spark, f"{family}_scores")
        (model.transform(prep.encoded)
         .select("customerID", "part", positive_probability("probability").alias("probability"))
         .write.mode("overwrite").parquet(path))
    finally:
        prep.release()
    return spark.read.parquet(path)


def score_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out customers scored by the baseline model: margin, probability and class at 0.5."""
    prep = prepare_customers(spark, data_dir)
    try:
        model = make_estimator("logistic_regression").fit(prep.train())
        path = new_work_dir(spark, "test_scores")
        raw = vector_to_array(F.col("rawPrediction")).getItem(1)
        prob = positive_probability("probability")
        (model.transform(prep.test())
         .select("customerID", raw.alias("raw_score"), prob.alias("probability"))
         .withColumn("prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0))
         .write.mode("overwrite").parquet(path))
    finally:
        prep.release()
    return spark.read.parquet(path)


def threshold_tradeoff(spark: SparkSession, data_dir: str, report_dir: str | None = None) -> DataFrame:
    """Precision and recall of the four families on held-out customers at thresholds 0.1 to 0.9.

    Shows how many customers to contact for a wanted share of churners.  Stored as a report.
    """
    root, scored = report_dir or new_work_dir(spark, "thresholds"), None
    prep = prepare_customers(spark, data_dir, trees=True)
    try:
        for family in FAMILIES:
            part = fit_family(family, prep.train()).transform(prep.test()).select(
                F.lit(family).alias("family"), positive_probability("probability").alias("score"), "label")
            scored = part if scored is None else scored.unionByName(part)
        write_report(threshold_counts(scored, "score", "label", ["family"], [k / 10 for k in range(1, 10)]), root, "thresholds")
    finally:
        prep.release()
    return read_report(spark, root, "thresholds")


def cross_validated_auc(spark: SparkSession, data_dir: str, parallelism: int | None = None) -> DataFrame:
    """Per fold: rows fitted on, rows evaluated and the AUC of the default logistic model."""
    prep = prepare_customers(spark, data_dir)
    try:
        per_fold = cross_validated_scores(prep.train(), [Candidate("logistic_regression", "regParam", 0.0)],
                                          parallelism=parallelism)
        rows = per_fold.select("fold", "n_fit", "n_eval", "auc").collect()
    finally:
        prep.release()
    return spark.createDataFrame(rows, "fold int, n_fit bigint, n_eval bigint, auc double")


# ---------------------------------------------------------------------------------------------
# Tuning


def _grid(spark: SparkSession, prep: Prepared, families: list[str], parallelism: int) -> list:
    return run_grid_search(prep.train(), families, parallelism=parallelism).collect()


def grid_search(spark: SparkSession, data_dir: str, parallelism: int | None = None) -> DataFrame:
    """Mean five-fold validation AUC of every candidate of the four families."""
    prep = prepare_customers(spark, data_dir, trees=True)
    try:
        rows = _grid(spark, prep, FAMILIES, parallelism)
    finally:
        prep.release()
    return spark.createDataFrame(rows, "family string, param string, value double, cv_auc double")


def _refit(prep: Prepared, family: str, param: str, value: float):
    return Candidate(family, param, value).fit(prep.train())


def best_model(spark: SparkSession, data_dir: str, parallelism: int | None = None) -> DataFrame:
    """Each family's winning candidate refitted on all training rows, with its effective settings."""
    prep = prepare_customers(spark, data_dir, trees=True)
    try:
        winners = pick_winners(_grid(spark, prep, FAMILIES, parallelism))
        rows = []
        for family in FAMILIES:
            param, value, _ = winners[family]
            model = _refit(prep, family, param, value)
            rows.extend((family, name, text) for name, text in effective_settings(model, family))
    finally:
        prep.release()
    return spark.createDataFrame(rows, "family string, param string, value string")


def compare_families(spark: SparkSession, prep: Prepared, families: list[str],
                     parallelism: int | None = None) -> list[tuple]:
    """(family, param, best_value, cv_auc, test_auc, settings) for each family.

    The winners are refitted concurrently and their test scores evaluated in one grouped
    exact-AUC job.
    """
    winners = pick_winners(_grid(spark, prep, families, parallelism))
    with ThreadPoolExecutor(max_workers=max(1, len(families))) as pool:
        models = list(pool.map(lambda f: _refit(prep, f, winners[f][0], winners[f][1]), families))
    test = prep.test()
    scored = None
    for family, model in zip(families, models):
        part = model.transform(test).select(F.lit(family).alias("family"),
                                            positive_probability("probability").alias("score"), "label")
        scored = part if scored is None else scored.unionByName(part)
    aucs = {r["family"]: r["auc"] for r in exact_auc(scored, "score", "label", ["family"]).collect()}
    out = []
    for family, model in zip(families, models):
        param, value, cv = winners[family]
        settings = "; ".join(f"{k}={v}" for k, v in effective_settings(model, family))
        out.append((family, param, float(value), cv, aucs.get(family), settings))
    return out


COMPARISON_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()), T.StructField("param", T.StringType()),
    T.StructField("best_value", T.DoubleType()), T.StructField("cv_auc", T.DoubleType()),
    T.StructField("test_auc", T.DoubleType())])

# The stored comparison report adds each winner's effective settings as text.
REPORT_SCHEMA = T.StructType(COMPARISON_SCHEMA.fields + [T.StructField("settings", T.StringType())])


def tune_and_compare_models(spark: SparkSession, data_dir: str, report_dir: str | None = None,
                            parallelism: int | None = None) -> DataFrame:
    """Tune the four families by five-fold CV, refit each winner and report its test AUC.

    The report, with each winner's effective settings, is stored under ``report_dir``.
    """
    prep = prepare_customers(spark, data_dir, trees=True)
    try:
        rows = compare_families(spark, prep, FAMILIES, parallelism)
    finally:
        prep.release()
    report = spark.createDataFrame(rows, REPORT_SCHEMA)
    write_report(report, report_dir or new_work_dir(spark, "comparison"), "model_comparison")
    return report.drop("settings")


def _tune_one(spark: SparkSession, data_dir: str, family: str, parallelism: int | None = None) -> DataFrame:
    prep = prepare_customers(spark, data_dir, trees=family != "logistic_regression")
    try:
        grid = [r for r in _grid(spark, prep, [family], parallelism)]
        param, value, _ = pick_winners(grid)[family]
        test_auc = _held_out_auc(_refit(prep, family, param, value), prep.test())
    finally:
        prep.release()
    rows = [(r["value"], r["cv_auc"], r["value"] == value, test_auc if r["value"] == value else None)
            for r in sorted(grid, key=lambda r: r["value"])]
    return spark.createDataFrame(rows, "value double, cv_auc double, chosen boolean, test_auc double")


def tune_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates regParam 0.01 and 0.1 by five-fold CV, and the winner's test AUC."""
    return _tune_one(spark, data_dir, "logistic_regression")


def tune_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates maxDepth 5 and 10 by five-fold CV, and the winner's test AUC."""
    return _tune_one(spark, data_dir, "decision_tree")


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates numTrees 10 and 50 by five-fold CV, and the winner's test AUC."""
    return _tune_one(spark, data_dir, "random_forest")


def tune_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates maxIter 10 and 20 by five-fold CV, and the winner's test AUC."""
    return _tune_one(spark, data_dir, "boosted_trees")
