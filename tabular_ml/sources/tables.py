"""Declared schemas of the churn tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The nine columns of a delivered churn file, in file order.
CHURN_COLUMNS = [
    "customerID", "gender", "SeniorCitizen", "tenure", "PhoneService",
    "InternetService", "MonthlyCharges", "TotalCharges", "Churn",
]

CHURN_SCHEMA = T.StructType([
    T.StructField("customerID", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("SeniorCitizen", T.IntegerType()),
    T.StructField("tenure", T.IntegerType()),
    T.StructField("PhoneService", T.StringType()),
    T.StructField("InternetService", T.StringType()),
    T.StructField("MonthlyCharges", T.DoubleType()),
    T.StructField("TotalCharges", T.DoubleType()),
    T.StructField("Churn", T.StringType()),
])

# Attribute columns: everything but the key.
ATTRIBUTE_COLUMNS = CHURN_COLUMNS[1:]

RECORD_COLUMNS = CHURN_COLUMNS + ["extracted_at"]
ACCOUNT_COLUMNS = CHURN_COLUMNS[:-1] + ["as_of"]
UPDATE_COLUMNS = ["update_id", "customerID", "op", "event_time", "ingest_time"] + ATTRIBUTE_COLUMNS
CSV_LINE_COLUMNS = ["file_name", "line_no", "line"]

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("customerID", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("ingest_time", T.TimestampNTZType()),
    ]
    + [f for f in CHURN_SCHEMA.fields if f.name != "customerID"]
)

_COLUMNS = {
    "churn_records": RECORD_COLUMNS,
    "active_accounts": ACCOUNT_COLUMNS,
    "churn_updates": UPDATE_COLUMNS,
    "churn_csv_lines": CSV_LINE_COLUMNS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``.

    Known churn tables come back with their columns in source order, so later projections
    prune the scan to what each job needs.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    cols = _COLUMNS.get(name)
    return df.select(*cols) if cols else df
