"""Customer histories and decision thresholds on small rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import types as T

from tabular_ml.operators.metrics import threshold_counts
from tabular_ml.plans import history, modeling
from tabular_ml.sources.tables import CHURN_SCHEMA, UPDATES_SCHEMA
from tests.conftest import assert_same_rows


def day(n: int) -> datetime:
    return datetime(2025, 1, n)


def record(tenure: int) -> tuple:
    return ("Male", 0, tenure, "Yes", "DSL", 50.0, None, "No")


def test_periods_end_at_the_next_version_or_delete(spark):
    extract = spark.createDataFrame(
        [("A", *record(1), day(1)), ("A", *record(1), day(1)),   # an exact repeat
         ("A", *record(2), day(5)), ("A", *record(3), day(5)),   # two different rows: neither counts
         ("B", *record(4), day(2)), (None, *record(9), day(3))],
        T.StructType([*CHURN_SCHEMA.fields, T.StructField("extracted_at", T.TimestampNTZType())]))
    gone = (None,) * 8
    updates = spark.createDataFrame(
        [(1, "B", "upsert", day(2), day(2), *record(5)),         # beats the row extracted at the same time
         (2, "B", "delete", day(4), day(4), *gone), (2, "B", "delete", day(4), day(4), *gone),
         (4, "B", "upsert", day(8), day(9), *record(7)), (3, "B", "upsert", day(8), day(8), *record(6))],
        UPDATES_SCHEMA)
    found = {(r["customerID"], r["tenure"], r["valid_from"], r["valid_to"], r["source"])
             for r in history.record_history(extract, updates).collect()}
    assert found == {("A", 1, day(1), None, "extract"), ("B", 5, day(2), day(4), "feed"),
                     ("B", 7, day(8), None, "feed"), (None, 9, day(3), None, "extract")}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_history_matches_reference_sql(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(history.customer_history(spark, data_dir), data_dir, history.CUSTOMER_HISTORY_SQL)


def test_threshold_counts_on_known_scores(spark):
    scored = spark.createDataFrame([("m", 0.9, 1.0), ("m", 0.5, 1.0), ("m", 0.5, 0.0), ("m", 0.1, 0.0), ("m", 0.2, 1.0)],
                                   "family string, score double, label double")
    rows = {r["threshold"]: r for r in threshold_counts(scored, "score", "label", ["family"], [0.1, 0.5, 0.95]).collect()}
    assert [(r["true_positives"], r["false_positives"]) for _, r in sorted(rows.items())] == [(3, 1), (1, 0), (0, 0)]
    assert all((r["positives"], r["negatives"]) == (3, 2) for r in rows.values())
    assert rows[0.1]["precision"] == 0.75 and rows[0.1]["recall"] == 1.0 and rows[0.1]["f1"] == 6 / 7
    assert rows[0.95]["precision"] is None and rows[0.95]["recall"] == 0.0 and rows[0.95]["f1"] == 0.0


def test_every_family_is_judged_at_every_threshold(spark, data_root):
    rows = modeling.threshold_tradeoff(spark, f"{data_root}/sf0.001").collect()
    assert len({(r["family"], r["threshold"]) for r in rows}) == len(rows) == 36
    assert len({(r["positives"], r["negatives"]) for r in rows}) == 1
    for family in {r["family"] for r in rows}:
        flagged = [(r["true_positives"], r["false_positives"]) for r in sorted(rows, key=lambda r: r["threshold"])
                   if r["family"] == family]
        assert all(a[0] >= b[0] and a[1] >= b[1] for a, b in zip(flagged, flagged[1:]))
