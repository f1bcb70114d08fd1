"""Churn CSV files: write with a header and empty fields for nulls, read with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabular_ml.sources.tables import CHURN_COLUMNS, CHURN_SCHEMA

# Writer and reader options that make a round trip exact: no whitespace trimming, fields with
# commas or quotes quoted, an unquoted empty field for null, a quoted empty field ("") for an
# empty string, and NaN spelled 'NaN'.  The reader's null marker is a character that cannot
# occur in the files, so only unquoted empty fields become null.  Values may hold line breaks, so
# a file is read by one task; the writer keeps files small instead.
_NULL_MARK = "\u0000"
_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1000000",
    "header": "true",
    "nullValue": "",
    "emptyValue": "\"\"",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": "\"",
    "encoding": "UTF-8",
}
_READ_OPTIONS = {
    "header": "true",
    "nullValue": _NULL_MARK,
    "emptyValue": "",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": "\"",
    "mode": "FAILFAST",
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_churn_csv_files(df: DataFrame, path: str) -> None:
    """Write the nine churn columns in file order as CSV under ``path``, replacing earlier output.

    Each part file starts with one header line; there is no index column.
    """
    df.select(*CHURN_COLUMNS).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_churn_csv(spark: SparkSession, path: str, schema=CHURN_SCHEMA) -> DataFrame:
    """Read churn CSV files with the declared schema: no inference pass over the data."""
    return spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)


def csv_scan(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read any CSV with a header; with no ``schema``, types are inferred by an extra pass."""
    reader = spark.read.options(**_READ_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)
