"""Synthetic churn data: generated customers, rule labels, exact null injection and the CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_ml.functions.keyed import keyed_uniform, keyed_uniform_sql
from tabular_ml.operators.extract import current_rows
from tabular_ml.operators.sampling import pick_smallest
from tabular_ml.operators.synth import rule_label as add_rule_label
from tabular_ml.operators.synth import synth_customers as generate
from tabular_ml.plans.extract import CURRENT_CHURN_EXTRACT_SQL
from tabular_ml.session import materialized, new_work_dir
from tabular_ml.sources.csv_io import read_churn_csv, write_churn_csv_files
from tabular_ml.sources.tables import CHURN_COLUMNS, read_table


def customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """One key per row of the shared ``customer`` table: id = c_custkey + 1."""
    return read_table(spark, data_dir, "customer").select((F.col("c_custkey") + 1).cast("long").alias("id"))


def synth_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """One synthetic telecom customer per customer key, from keyed draws."""
    return generate(customer_keys(spark, data_dir)).select(*CHURN_COLUMNS[:-1])


def rule_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic customers labelled by the risk rules, with each row's churn probability."""
    return add_rule_label(generate(customer_keys(spark, data_dir))).select(
        "customerID", "risk", "churn_probability", "Churn")


def blank_smallest(df: DataFrame, u: str, key: str, column: str, one_in: int = 20) -> DataFrame:
    """Blank ``column`` in exactly floor(n / one_in) rows: those with the smallest (u, key).

    Adds the boolean ``picked``; picked rows become null even if they already were.
    """
    k = df.count() // one_in
    picked = pick_smallest(df, u, key, k)
    return (df.withColumn("picked", picked)
            .withColumn(column, F.when(F.col("picked"), F.lit(None).cast(df.schema[column].dataType))
                        .otherwise(F.col(column))))


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank TotalCharges in exactly one current customer in twenty, chosen by a keyed hash."""
    cur = current_rows(read_table(spark, data_dir, "churn_records")).select("customerID", "TotalCharges")
    # Counting and picking read these rows several times; the extract is aggregated once.
    cur = materialized(cur.withColumn("_u", keyed_uniform("missing", F.col("customerID"))), "totals")
    return blank_smallest(cur, "_u", "customerID", "TotalCharges").select("customerID", "TotalCharges", "picked")


def generated_churn_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled synthetic churn table with one row in twenty of totals blanked."""
    labelled = add_rule_label(generate(customer_keys(spark, data_dir)))
    labelled = labelled.withColumn("_u", keyed_uniform("missing", F.col("id")))
    return blank_smallest(labelled, "_u", "id", "TotalCharges").select(*CHURN_COLUMNS)


def generate_churn_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Generate, label and blank the churn table, write it as CSV, and return it read back."""
    path = out_path or new_work_dir(spark, "churn_csv")
    write_churn_csv_files(generated_churn_table(spark, data_dir), path)
    return read_churn_csv(spark, path)


def _u_sql(name: str) -> str:
    return keyed_uniform_sql(name, "id")


SYNTH_CUSTOMERS_SQL = f"""
WITH k AS (SELECT c_custkey + 1 AS id FROM customer),
b AS (SELECT id, 'CUST' || lpad(CAST(id AS VARCHAR), 5, '0') AS cid0,
        CASE WHEN {_u_sql('gender')} < 0.5 THEN 'Male' ELSE 'Female' END AS gender,
        CAST({_u_sql('senior')} < 0.2 AS INTEGER) AS SeniorCitizen,
        CAST(CASE WHEN {_u_sql('cohort')} < 0.4 THEN floor({_u_sql('tenure')} * 13)
                  ELSE 12 + floor({_u_sql('tenure')} * 61) END AS INTEGER) AS tenure,
        CASE WHEN {_u_sql('phone')} < 0.5 THEN 'Yes' ELSE 'No' END AS PhoneService,
        CASE WHEN {_u_sql('internet')} < 0.4 THEN 'DSL' WHEN {_u_sql('internet')} < 0.8 THEN 'Fiber optic'
             ELSE 'No' END AS InternetService,
        {_u_sql('monthly')} AS um, {_u_sql('total')} AS ut, {_u_sql('risk_senior')} AS urs,
        {_u_sql('risk_fiber')} AS urf, {_u_sql('gate')} AS ug, {_u_sql('missing')} AS umiss FROM k),
c AS (SELECT *, CASE WHEN length(CAST(id AS VARCHAR)) > 5 THEN 'CUST' || CAST(id AS VARCHAR) ELSE cid0 END AS customerID,
        CAST(CASE WHEN tenure < 12 THEN 6000 + floor(um * 5000 + 0.5) ELSE 2000 + floor(um * 8000 + 0.5) END AS BIGINT) AS cents
      FROM b),
s AS (SELECT *, CAST(cents AS DOUBLE) / 100 AS MonthlyCharges,
        CASE WHEN tenure > 0 THEN CAST(cents * tenure + floor((ut * 2000 - 1000) * tenure + 0.5) AS DOUBLE) / 100 END AS TotalCharges,
        tenure < 12 AND cents > 7000 AS risk
      FROM c)"""

SYNTH_CUSTOMERS_ONLY_SQL = SYNTH_CUSTOMERS_SQL + """
SELECT customerID, gender, SeniorCitizen, tenure, PhoneService, InternetService, MonthlyCharges, TotalCharges FROM s"""

RULE_LABEL_SQL = SYNTH_CUSTOMERS_SQL + """
SELECT customerID, risk,
  CASE WHEN risk THEN 0.6::DOUBLE
       ELSE 0.6::DOUBLE * (1 - (1 - 0.4::DOUBLE * SeniorCitizen) * (1 - 0.5::DOUBLE * CAST(InternetService = 'Fiber optic' AS INTEGER))) END AS churn_probability,
  CASE WHEN (risk OR (SeniorCitizen = 1 AND urs < 0.4) OR (InternetService = 'Fiber optic' AND urf < 0.5)) AND ug < 0.6
       THEN 'Yes' ELSE 'No' END AS Churn
FROM s"""

GENERATE_CHURN_CSV_SQL = SYNTH_CUSTOMERS_SQL + """,
l AS (SELECT *, CASE WHEN (risk OR (SeniorCitizen = 1 AND urs < 0.4) OR (InternetService = 'Fiber optic' AND urf < 0.5)) AND ug < 0.6
       THEN 'Yes' ELSE 'No' END AS Churn,
       row_number() OVER (ORDER BY umiss, id) <= floor(count(*) OVER () / 20) AS blanked FROM s)
SELECT customerID, gender, SeniorCitizen, tenure, PhoneService, InternetService, MonthlyCharges,
       CASE WHEN blanked THEN NULL ELSE TotalCharges END AS TotalCharges, Churn FROM l"""

INJECT_NULLS_SQL = "WITH cur AS (" + CURRENT_CHURN_EXTRACT_SQL + f"""),
r AS (SELECT customerID, TotalCharges, {keyed_uniform_sql('missing', 'customerID')} AS u FROM cur),
p AS (SELECT *, row_number() OVER (ORDER BY u, customerID) <= floor(count(*) OVER () / 20) AS picked FROM r)
SELECT customerID, CASE WHEN picked THEN NULL ELSE TotalCharges END AS TotalCharges, picked FROM p"""
