"""The combined training table against SQL and on hand-made rows."""

from __future__ import annotations

import pytest

from tabular_ml.operators.cleaning import clean_rows
from tabular_ml.plans.training import BUILD_TRAINING_TABLE_SQL, CONFLICT, build_training_table, combine_sources
from tabular_ml.sources.tables import CHURN_SCHEMA
from tests.conftest import assert_same_rows, normalized


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_table_matches_reference_sql_and_rerun(spark, data_root, scratch, scale):
    data_dir = f"{data_root}/{scale}"
    for _ in range(2):  # the second run replaces the first one's tables
        found = build_training_table(spark, data_dir, scratch)
        assert_same_rows(found, data_dir, BUILD_TRAINING_TABLE_SQL)
    assert normalized(clean_rows(found).collect()) == normalized(found.collect())
    aside = spark.read.parquet(f"{scratch}/quarantine")
    assert aside.where("reason is null").isEmpty()
    assert aside.join(found, "customerID", "left_semi").isEmpty()


def row(key, gender="Male", senior=0, tenure=5, phone="Yes", internet="DSL", monthly=50.0, total=250.0, churn="No"):
    return key, gender, senior, tenure, phone, internet, monthly, total, churn


def test_spellings_conflicts_and_reasons(spark):
    merged = spark.createDataFrame([
        (*row("a", "  m　", internet="FIBRE \t optic", phone="N", total=None, churn=" yes "), "feed"),
        (*row("b", "y", internet="Satellite", phone="no internet service", total=float("nan")), "extract"),
        (*row("c", churn="perhaps"), "extract"), (*row("d", tenure=73), "extract"), (*row("e", monthly=float("nan")), "feed"),
        (*row("f", senior=None), "feed"), (*row("g", total=-0.5), "feed")],
        CHURN_SCHEMA.simpleString()[7:-1].replace(":", " ") + ", source string")
    csv = spark.createDataFrame([
        row("a"), row("gone"),  # both known: not taken from files
        row("h", "Male"), row("h", " MALE"), row("i", tenure=1), row("i", tenure=2), row("i", tenure=2),
        row("j", churn=None)], CHURN_SCHEMA)
    known = spark.createDataFrame([(k,) for k in ("a", "gone", "gone")], "customerID string")
    found = {}
    for r in combine_sources(merged, csv, known).collect():
        found.setdefault(r["customerID"], []).append(r)
    usable = {k: tuple(r[0])[1:9] for k, r in found.items() if r[0]["reason"] is None}
    assert usable == {"a": ("Male", 0, 5, "No", "Fiber optic", 50.0, 0.0, "Yes"),
                      "b": (None, 0, 5, "No", None, 50.0, 0.0, "No"),
                      "h": ("Male", 0, 5, "Yes", "DSL", 50.0, 250.0, "No")}
    reasons = {k: [r["reason"] for r in rs] for k, rs in found.items() if k not in usable}
    assert reasons == {
        "c": ["no usable Churn"], "j": ["no usable Churn"], "d": ["tenure missing or out of range"],
        "e": ["MonthlyCharges missing or out of range"], "f": ["SeniorCitizen missing or out of range"],
        "g": ["TotalCharges missing or out of range"], "i": [CONFLICT] * 3}
    assert found["c"][0]["delivered"]["Churn"] == "perhaps"
