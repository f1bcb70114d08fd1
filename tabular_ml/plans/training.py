"""One cleaned training table from the labelled extract, its change feed and delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_ml.operators.cleaning import clean_rows, unusable
from tabular_ml.plans.ingest import INGEST_CHURN_CSV_SQL
from tabular_ml.plans.merge import MERGE_CHURN_UPDATES_SQL, merged_customers
from tabular_ml.session import materialized, new_work_dir
from tabular_ml.sources.csv_lines import good_rows, parse_lines
from tabular_ml.sources.tables import CHURN_COLUMNS, read_table

CONFLICT = "several different rows"


def combine_sources(merged: DataFrame, csv: DataFrame, known: DataFrame) -> DataFrame:
    """Clean rows of all sources with ``origin``, ``delivered`` (the values as they came) and ``reason``.

    ``merged`` holds the customer table with ``source``; ``csv`` adds customers that ``known`` lacks.  CSV
    rows that are equal once clean count once.  A customer whose CSV rows still differ has a reason
    in each of them.  ``reason`` is null for rows to train on.
    """
    table = clean_rows(merged.select(*CHURN_COLUMNS, F.struct(*CHURN_COLUMNS[1:]).alias("delivered"),
                                     F.col("source").alias("origin"))).withColumn("reason", unusable())
    files = clean_rows(csv.select(*CHURN_COLUMNS, F.struct(*CHURN_COLUMNS[1:]).alias("delivered"),
                                  F.lit("csv").alias("origin")))
    files = materialized(files.join(known.select("customerID").distinct(), "customerID", "left_anti"), "csv_customers")
    # Largest and smallest row per customer: equal when all are, and combined before the shuffle.
    row = F.struct(F.struct(*CHURN_COLUMNS[1:]).alias("clean"), "delivered")
    ends = files.groupBy("customerID").agg(F.max(row).alias("_high"), F.min(row).alias("_low"))
    one = F.col("_high.clean").eqNullSafe(F.col("_low.clean"))
    single = (ends.where(one).select("customerID", "_high.clean.*", "_high.delivered", F.lit("csv").alias("origin"))
              .withColumn("reason", unusable()))
    several = (files.join(ends.where(~one).select("customerID"), "customerID", "left_semi")
               .withColumn("reason", F.lit(CONFLICT)))
    return table.unionByName(single).unionByName(several)


def build_training_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One clean row per customer that a model can be trained on, with its origin: extract, feed or csv.

    The merged customer table comes first; delivered CSV files add customers that neither the
    extract nor the feed names.  Written to ``out_dir``/training; every row set aside goes to
    ``out_dir``/quarantine as it was delivered, with its reason.  A rerun replaces both.
    """
    root = out_dir or new_work_dir(spark, "training_table")
    tables = [read_table(spark, data_dir, name).select("customerID") for name in ("churn_records", "churn_updates")]
    csv = good_rows(parse_lines(read_table(spark, data_dir, "churn_csv_lines")))
    rows = materialized(combine_sources(merged_customers(spark, data_dir), csv, tables[0].union(tables[1])), "combined")
    rows.where("reason is null").select(*CHURN_COLUMNS, "origin").write.mode("overwrite").parquet(f"{root}/training")
    (rows.where("reason is not null").select("customerID", "delivered.*", "origin", "reason")
     .write.mode("overwrite").parquet(f"{root}/quarantine"))
    return spark.read.parquet(f"{root}/training")


# Reference SQL (DuckDB).
def _clean_sql(column: str, spellings: dict[str, str]) -> str:
    plain = rf"lower(trim(regexp_replace({column}, '[\t-\r\x{{85}}\p{{Z}}]+', ' ', 'g')))"
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in spellings.items())
    return f"CASE {plain} {cases} END AS {column}"


_YES_NO = {"yes": "Yes", "no": "No", "y": "Yes", "n": "No", "no internet service": "No"}
_CLEAN_SQL = ", ".join([
    "customerID", _clean_sql("gender", {"male": "Male", "female": "Female", "m": "Male", "f": "Female"}),
    "SeniorCitizen", "tenure", _clean_sql("PhoneService", _YES_NO),
    _clean_sql("InternetService", {"dsl": "DSL", "fiber optic": "Fiber optic", "fibre optic": "Fiber optic", "no": "No",
                                   "n": "No", "no internet service": "No"}),
    "MonthlyCharges", "CASE WHEN TotalCharges IS NULL OR isnan(TotalCharges) THEN 0.0 ELSE TotalCharges END AS TotalCharges",
    _clean_sql("Churn", _YES_NO)])

BUILD_TRAINING_TABLE_SQL = f"""
WITH merged AS ({MERGE_CHURN_UPDATES_SQL}), good AS ({INGEST_CHURN_CSV_SQL}),
files AS (SELECT DISTINCT {_CLEAN_SQL} FROM good
          WHERE customerID NOT IN (SELECT customerID FROM churn_records UNION SELECT customerID FROM churn_updates)),
together AS (SELECT {_CLEAN_SQL}, source AS origin FROM merged
        UNION ALL SELECT *, 'csv' FROM files
        WHERE customerID IN (SELECT customerID FROM files GROUP BY customerID HAVING count(*) = 1))
SELECT * FROM together
WHERE Churn IS NOT NULL AND SeniorCitizen IN (0, 1) AND tenure BETWEEN 0 AND 72
  AND MonthlyCharges BETWEEN 20 AND 110 AND NOT isnan(TotalCharges) AND TotalCharges >= 0"""
