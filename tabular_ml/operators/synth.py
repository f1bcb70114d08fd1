"""Synthetic telecom customers from keyed random draws, labelled by known risk rules.

Each draw u(name) hashes (seed, draw name, customer id), so a column is a pure function of the
key: generation is a narrow projection over a key table with no shuffle, and it comes out the
same for any partitioning or retry.  Money is drawn in whole cents and divided once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_ml.functions.keyed import keyed_uniform


def _u(name: str, seed: int) -> Column:
    return keyed_uniform(name, F.col("id"), seed)


def synth_customers(keys: DataFrame, seed: int = 42) -> DataFrame:
    """One customer per ``id`` (a bigint column of ``keys``), with the helper draw ``cents``.

    tenure: 40% uniform on 0..12, else uniform on 12..72.  Monthly charges: 60 to 110 for
    tenure under 12, else 20 to 100, in cents.  TotalCharges: tenure x (monthly + uniform(-10, 10)),
    missing at tenure 0.
    """
    tenure = F.when(_u("cohort", seed) < 0.4, F.floor(_u("tenure", seed) * 13)).otherwise(
        F.lit(12) + F.floor(_u("tenure", seed) * 61)).cast("int")
    base = keys.select(
        F.col("id"),
        F.format_string("CUST%05d", F.col("id")).alias("customerID"),
        F.when(_u("gender", seed) < 0.5, "Male").otherwise("Female").alias("gender"),
        (_u("senior", seed) < 0.2).cast("int").alias("SeniorCitizen"),
        tenure.alias("tenure"),
        F.when(_u("phone", seed) < 0.5, "Yes").otherwise("No").alias("PhoneService"),
        F.when(_u("internet", seed) < 0.4, "DSL").when(_u("internet", seed) < 0.8, "Fiber optic")
        .otherwise("No").alias("InternetService"),
    )
    cents = F.when(F.col("tenure") < 12, F.lit(6000) + F.floor(_u("monthly", seed) * 5000 + 0.5)).otherwise(
        F.lit(2000) + F.floor(_u("monthly", seed) * 8000 + 0.5)).cast("long")
    with_cents = base.withColumn("cents", cents)
    total = F.when(F.col("tenure") > 0, (F.col("cents") * F.col("tenure")
                                         + F.floor((_u("total", seed) * 2000 - 1000) * F.col("tenure") + 0.5))
                   .cast("double") / 100.0)
    return with_cents.select(
        "id", "customerID", "gender", "SeniorCitizen", "tenure", "PhoneService", "InternetService",
        (F.col("cents").cast("double") / 100.0).alias("MonthlyCharges"), total.alias("TotalCharges"), "cents")


def rule_label(customers: DataFrame, seed: int = 42) -> DataFrame:
    """Add ``risk``, ``churn_probability`` and ``Churn`` by the known risk rules.

    A customer churns when a rule fires (short tenure with charges above 70; senior with
    probability 0.4; fiber with probability 0.5) and a final gate of 0.6 passes.
    """
    risk = (F.col("tenure") < 12) & (F.col("cents") > 7000)
    senior = F.col("SeniorCitizen") == 1
    fiber = F.col("InternetService") == "Fiber optic"
    fires = risk | (senior & (_u("risk_senior", seed) < 0.4)) | (fiber & (_u("risk_fiber", seed) < 0.5))
    churn = F.when(fires & (_u("gate", seed) < 0.6), "Yes").otherwise("No")
    prob = F.when(risk, F.lit(0.6)).otherwise(
        F.lit(0.6) * (F.lit(1.0) - (F.lit(1.0) - F.lit(0.4) * senior.cast("double"))
                      * (F.lit(1.0) - F.lit(0.5) * fiber.cast("double"))))
    return customers.withColumn("risk", risk).withColumn("churn_probability", prob).withColumn("Churn", churn)
