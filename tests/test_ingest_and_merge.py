"""CSV parsing, the CSV round trip, the change-feed merge and the streaming jobs on small input."""

from __future__ import annotations

import math
import os
from tabular_ml.sources.csv_io import read_churn_csv, write_churn_csv_files
from tabular_ml.sources.tables import CHURN_SCHEMA, UPDATES_SCHEMA
from tabular_ml.streaming.updates import CustomerTable, run_dedupe_updates, run_merge_updates


def test_csv_round_trip_keeps_every_value(spark, scratch):
    nan = float("nan")
    # Made-up rows with awkward text: spaces, commas, quotes, empty text and no-break spaces.
    rows = [("C1", " Male", 0, 1, "Yes,No", "Fiber optic", nan, None, 'say "hi"'),
            ("C2", "", None, None, None, "  ", 1e-7, 123456789.125, "No ")]
    df = spark.createDataFrame(rows, CHURN_SCHEMA)
    write_churn_csv_files(df, f"{scratch}/csv")
    back = sorted(read_churn_csv(spark, f"{scratch}/csv").collect())
    for a, b in zip(sorted(df.collect()), back):
        for x, y in zip(a, b):
            assert (isinstance(x, float) and math.isnan(x) and math.isnan(y)) or x == y


def _updates(spark, rows):
    return spark.createDataFrame(rows, UPDATES_SCHEMA.simpleString().replace("struct<", "").rstrip(">").replace(":", " "))


def _u(uid, cid, op, event, ingest, tenure=None):
    return (uid, cid, op, event, ingest, "Male", 0, tenure, "Yes", "DSL", 50.0, 100.0, "No")


def test_streams_restart_without_loss_or_repeats(spark, scratch):
    import datetime as dt
    t = lambda d: dt.datetime(2025, 2, d)
    first = _updates(spark, [_u(1, "A", "upsert", t(1), t(2), 1), _u(2, "B", "upsert", t(1), t(2), 2),
                             _u(2, "B", "upsert", t(1), t(2), 2)])
    second = _updates(spark, [_u(2, "B", "upsert", t(1), t(2), 2), _u(3, "A", "delete", t(5), t(6)),
                              _u(4, "C", "upsert", t(1), t(9), 4)])
    first.coalesce(1).write.parquet(f"{scratch}/landing/chunk_1")
    out = run_dedupe_updates(spark, f"{scratch}/landing/*", f"{scratch}/dedupe", f"{scratch}/ck_dedupe")
    assert sorted(r["update_id"] for r in out.collect()) == [1, 2]
    table = CustomerTable(spark, f"{scratch}/table", compact_every=1)
    table.initialize(spark.createDataFrame([], "customerID string, gender string, SeniorCitizen int, tenure int, "
                                               "PhoneService string, InternetService string, MonthlyCharges double, "
                                               "TotalCharges double, Churn string, extracted_at timestamp_ntz"))
    run_merge_updates(spark, table, f"{scratch}/landing/*", f"{scratch}/ck_merge")
    second.coalesce(1).write.parquet(f"{scratch}/landing/chunk_2")
    out = run_dedupe_updates(spark, f"{scratch}/landing/*", f"{scratch}/dedupe", f"{scratch}/ck_dedupe")
    assert sorted(r["update_id"] for r in out.collect()) == [1, 2, 3, 4]
    merged = {r["customerID"]: r["tenure"] for r in run_merge_updates(
        spark, table, f"{scratch}/landing/*", f"{scratch}/ck_merge").collect()}
    assert merged == {"B": 2, "C": 4}
