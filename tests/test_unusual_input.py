"""Unusual but valid input: empty strings, columns without values, empty tables, replayed batches."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabular_ml.operators.encoding import as_array, fit_encoding
from tabular_ml.operators.metrics import binned_auc, exact_auc
from tabular_ml.operators.sampling import pick_smallest
from tabular_ml.session import scale_settings, spread_vectors, work_root
from tabular_ml.sources.csv_io import read_churn_csv, write_churn_csv_files
from tabular_ml.sources.tables import CHURN_SCHEMA, UPDATES_SCHEMA
from tabular_ml.streaming.updates import CustomerTable


def test_encoding_accepts_empty_strings_and_columns_without_values(spark):
    rows = spark.createDataFrame([("", None, 1.0), ("a", None, 2.0), ("a", None, 3.0), (None, None, 4.0)],
                                 "kind string, blank string, size double")
    encoding = fit_encoding(rows, ["kind", "blank"], ["size"], {})
    assert [s[3] for s in encoding.slots()] == ["kind=a", "kind=", "size"]
    found = {tuple(r["features"]) for r in as_array(encoding.transform(rows)).collect()}
    assert found == {(0.0, 1.0, 1.0), (1.0, 0.0, 2.0), (1.0, 0.0, 3.0), (0.0, 0.0, 4.0)}


def test_auc_of_an_empty_table_is_null(spark):
    rows = exact_auc(spark.createDataFrame([], "score double, label double"), "score", "label").collect()
    assert len(rows) == 1 and rows[0]["auc"] is None


def test_work_folder_must_be_shared_on_a_cluster():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context()

        class conf:
            get = staticmethod(lambda key, default=None: default)

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(Session())


def test_replayed_compaction_gives_the_same_table(spark, scratch):
    attributes = "Female 0 5 Yes DSL 50.0 250.0 No".split()
    start = spark.createDataFrame([("CUST1", *attributes, "2025-01-01 00:00:00")],
                                  "customerID string, gender string, SeniorCitizen string, tenure string, PhoneService string, "
                                  "InternetService string, MonthlyCharges string, TotalCharges string, Churn string, extracted_at string")
    start = start.selectExpr("customerID", "gender", "int(SeniorCitizen) SeniorCitizen", "int(tenure) tenure", "PhoneService",
                             "InternetService", "double(MonthlyCharges) MonthlyCharges", "double(TotalCharges) TotalCharges",
                             "Churn", "cast(extracted_at AS timestamp_ntz) extracted_at")
    change = start.selectExpr("1L update_id", "'CUST2' customerID", "'upsert' op", "timestamp_ntz'2025-02-01' event_time",
                              "timestamp_ntz'2025-02-01' ingest_time", *start.columns[1:-1]).select(*UPDATES_SCHEMA.names)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        table = CustomerTable(spark, f"{scratch}/customers", compact_every=1)
        table.initialize(start)
        for _ in range(2):
            table.apply(change, 0)
            assert {r["customerID"] for r in table.current().collect()} == {"CUST1", "CUST2"}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_binned_auc_bounds_its_error_on_skewed_scores(spark):
    # Nine rows in ten share one score; the others are all different.
    rows = spark.range(50_000).select(
        F.when(F.col("id") % 10 > 0, 0.5).otherwise(F.col("id") / 50_000).alias("s"),
        (F.xxhash64("id") % 3 == 0).cast("double").alias("y"))
    exact, near = exact_auc(rows, "s", "y").first()["auc"], binned_auc(rows, "s", "y").first()["auc"]
    assert near == pytest.approx(exact, abs=0.002)
    assert binned_auc(rows.limit(0), "s", "y").first()["auc"] is None


def test_smallest_rows_are_found_through_several_histograms(spark):
    rows = spark.range(3000).select("id", (F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)).alias("u"))
    wanted = sorted((r["u"], r["id"]) for r in rows.collect())[:777]
    picked = rows.where(pick_smallest(rows, "u", "id", 777, buckets=4, sorted_rows=5)).collect()
    assert sorted((r["u"], r["id"]) for r in picked) == wanted


def test_csv_keeps_line_breaks_quotes_and_outer_spaces(spark, scratch):
    values = ["a\nb", "a\r\nb", ' "x", ', "", None, " ", "é\r"]
    rows = spark.createDataFrame([(f"C{i}", v, 0, 1, None, "No", 0.1, None, "No") for i, v in enumerate(values)], CHURN_SCHEMA)
    write_churn_csv_files(rows, f"{scratch}/csv")
    back = read_churn_csv(spark, f"{scratch}/csv").collect()
    assert {r["customerID"]: r["gender"] for r in back} == {f"C{i}": v for i, v in enumerate(values)}


def test_partition_count_stays_workable_for_large_inputs():
    counts = [int(scale_settings(size)["spark.sql.shuffle.partitions"]) for size in (10 ** 9, 10 ** 12, 10 ** 14)]
    assert counts[0] == 200 and 7000 < counts[1] < 8000 and 70_000 < counts[2] < 90_000


def test_wide_vectors_are_dealt_to_more_tasks(spark):
    rows = spark.range(1000).coalesce(1)
    assert spread_vectors(rows, 10, "id", task_bytes=100_000).rdd.getNumPartitions() == 1
    wide = spread_vectors(rows, 100, "id", task_bytes=100_000)
    assert wide.rdd.getNumPartitions() == 8 and wide.distinct().count() == 1000
