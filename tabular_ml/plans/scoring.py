"""Scoring jobs: active accounts, merged customers, and a save/reload check of the fitted unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_ml.operators.drift import score_drift as compare_scores
from tabular_ml.operators.encoding import TEXT_FEATURES, fit_encoding
from tabular_ml.operators.explain import explain_rows
from tabular_ml.operators.sampling import split_part
from tabular_ml.operators.scoring import fit_unit, load_unit, save_unit, score_rows
from tabular_ml.plans.common import labelled_customers
from tabular_ml.plans.merge import merged_customers
from tabular_ml.session import new_work_dir
from tabular_ml.sources.reports import read_report, write_report
from tabular_ml.sources.tables import read_table


def fit_churn_unit(spark: SparkSession, data_dir: str, unit_path: str) -> str:
    """Fit encoding and logistic model on all labelled customers and save them as one unit."""
    save_unit(fit_unit(labelled_customers(spark, data_dir)), unit_path)
    return unit_path


def score_active_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Churn probability and predicted class of every active account, from the saved unit.

    The unit (encoder and logistic model fitted on the labelled customers) is saved under
    ``out_dir``/model and the scores are written to ``out_dir``/scores.
    """
    root = out_dir or new_work_dir(spark, "active_scores")
    unit = load_unit(fit_churn_unit(spark, data_dir, f"{root}/model"))
    accounts = read_table(spark, data_dir, "active_accounts")
    score_rows(unit, accounts).write.mode("overwrite").parquet(f"{root}/scores")
    return spark.read.parquet(f"{root}/scores")


def explain_active_accounts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How much each input column raises or lowers every active account's churn score.

    Averages are those of the labelled customers.  The unit and the explanations are written under ``out_dir``.
    """
    root = out_dir or new_work_dir(spark, "explanations")
    unit = load_unit(fit_churn_unit(spark, data_dir, f"{root}/model"))
    explained = explain_rows(unit, labelled_customers(spark, data_dir), read_table(spark, data_dir, "active_accounts"))
    explained.write.mode("overwrite").parquet(f"{root}/explanations")
    return spark.read.parquet(f"{root}/explanations")


def score_drift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Churn scores of active accounts against those of the labelled customers, per category.

    Flags categories that the model never saw or whose scores have moved, so that an outdated
    encoding is noticed.  The unit, the scores and the report ``score_drift`` are written under ``out_dir``.
    """
    root = out_dir or new_work_dir(spark, "score_drift")
    unit = load_unit(fit_churn_unit(spark, data_dir, f"{root}/model"))
    groups = [score_rows(unit, rows, keep=TEXT_FEATURES).withColumn("active", F.lit(active))
              for rows, active in ((labelled_customers(spark, data_dir), False),
                                   (read_table(spark, data_dir, "active_accounts"), True))]
    groups[0].unionByName(groups[1]).write.mode("overwrite").parquet(f"{root}/scores")
    stacked = spark.read.parquet(f"{root}/scores").select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in TEXT_FEATURES])).alias("_v"),
        "active", F.col("probability").alias("score")).select("_v.*", "active", "score")
    write_report(compare_scores(stacked), root, "score_drift")
    return read_report(spark, root, "score_drift")


def score_merged_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Churn probability of every customer still on the books after the feed is merged.

    Customers whose merged Churn is exactly 'Yes' have left and are not scored.
    """
    root = out_dir or new_work_dir(spark, "merged_scores")
    unit = load_unit(fit_churn_unit(spark, data_dir, f"{root}/model"))
    kept = merged_customers(spark, data_dir).where(~F.coalesce(F.col("Churn") == "Yes", F.lit(False)))
    (score_rows(unit, kept, keep=["customerID", "updated_at"]).drop("prediction")
     .write.mode("overwrite").parquet(f"{root}/scores"))
    return spark.read.parquet(f"{root}/scores")


def model_save_reload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Test customers scored by the fitted encoder and model, and by the same unit reloaded.

    The encoding and model are fitted on training rows only, saved as one unit, reloaded in a
    new session and applied to the test rows' raw columns without refitting.
    """
    root = out_dir or new_work_dir(spark, "save_reload")
    rows = labelled_customers(spark, data_dir).withColumn("part", split_part(F.col("customerID")))
    train = rows.where(F.col("part") == "train")
    test = rows.where(F.col("part") == "test")
    unit = fit_unit(train, encoding=fit_encoding(train))
    save_unit(unit, f"{root}/model")
    score_rows(unit, test).select("customerID", F.col("probability").alias("probability_before")) \
        .write.mode("overwrite").parquet(f"{root}/before")
    fresh = spark.newSession()
    reloaded = load_unit(f"{root}/model")
    after = score_rows(reloaded, fresh.read.parquet(_raw_test_path(spark, test, root)))
    after.select("customerID", F.col("probability").alias("probability_after")) \
        .write.mode("overwrite").parquet(f"{root}/after")
    before = spark.read.parquet(f"{root}/before")
    return before.join(spark.read.parquet(f"{root}/after"), "customerID").select(
        "customerID", "probability_before", "probability_after")


def _raw_test_path(spark: SparkSession, test: DataFrame, root: str) -> str:
    """Write the raw test rows once so the fresh session reads the same input."""
    path = f"{root}/test_rows"
    test.drop("part", "label").write.mode("overwrite").parquet(path)
    return path
