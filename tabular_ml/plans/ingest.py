"""Ingestion jobs for delivered churn CSV files: parse, quarantine, infer and write CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabular_ml.operators.extract import current_rows
from tabular_ml.plans.extract import CURRENT_CHURN_EXTRACT_SQL
from tabular_ml.session import new_work_dir
from tabular_ml.sources.csv_io import read_churn_csv, write_churn_csv_files
from tabular_ml.sources.csv_lines import bad_lines, good_rows, inferred_types, parse_lines
from tabular_ml.sources.tables import CHURN_COLUMNS, read_table


def ingest_lines(lines: DataFrame, good_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Parse lines once, write good rows and quarantined lines as two tables, return both.

    The parse is persisted for the two writes so each line is classified exactly once.
    """
    parsed = parse_lines(lines).persist()
    try:
        good_rows(parsed).write.mode("overwrite").parquet(good_path)
        bad_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    finally:
        parsed.unpersist()
    spark = lines.sparkSession
    return spark.read.parquet(good_path), spark.read.parquet(quarantine_path)


def ingest_churn_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of every good delivered line; bad lines go to a quarantine table beside them."""
    root = out_dir or new_work_dir(spark, "ingest")
    good, _ = ingest_lines(read_table(spark, data_dir, "churn_csv_lines"), f"{root}/rows", f"{root}/quarantine")
    return good


def quarantine_churn_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delivered lines that cannot be parsed, as stored, each with the first failing check.

    Stored as a table from which the lines can be replayed.
    """
    root = out_dir or new_work_dir(spark, "ingest")
    _, bad = ingest_lines(read_table(spark, data_dir, "churn_csv_lines"), f"{root}/rows", f"{root}/quarantine")
    return bad


def infer_churn_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The type inference would give each header column, and its count of empty fields."""
    return inferred_types(read_table(spark, data_dir, "churn_csv_lines"))


def write_churn_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the current churn extract as CSV and return it read back with the declared types."""
    path = out_path or new_work_dir(spark, "current_extract_csv")
    write_churn_csv_files(current_rows(read_table(spark, data_dir, "churn_records")).select(*CHURN_COLUMNS), path)
    return read_churn_csv(spark, path)


# Reference SQL (DuckDB).
_PARSE_SQL = r"""
WITH c0 AS (SELECT file_name, line_no, line,
              CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS t0 FROM churn_csv_lines),
c AS (SELECT *, CASE WHEN prefix(t0, chr(65279)) THEN substr(t0, 2) ELSE t0 END AS t FROM c0),
s AS (SELECT *, list_transform(string_split(t, ','), lambda x: CASE WHEN length(x) >= 2 AND prefix(x, '"') AND suffix(x, '"')
                THEN substr(x, 2, length(x) - 2) ELSE x END) AS f
      FROM c WHERE t <> '' AND t <> 'customerID,gender,SeniorCitizen,tenure,PhoneService,InternetService,MonthlyCharges,TotalCharges,Churn'),
k AS (SELECT *,
  CASE WHEN len(f) <> 9 THEN 'field_count'
       WHEN f[1] = '' THEN 'missing_key'
       WHEN NOT ((f[3] = '' OR (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL))
             AND (f[4] = '' OR (regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL))
             AND (f[7] IN ('', ' ', 'NaN') OR regexp_full_match(f[7], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))
             AND (f[8] IN ('', ' ', 'NaN') OR regexp_full_match(f[8], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'))) THEN 'bad_number'
  END AS reason FROM s)"""

INGEST_CHURN_CSV_SQL = _PARSE_SQL + """
SELECT file_name, line_no, f[1] AS customerID, NULLIF(f[2], '') AS gender,
  CAST(NULLIF(f[3], '') AS INTEGER) AS SeniorCitizen, CAST(NULLIF(f[4], '') AS INTEGER) AS tenure,
  NULLIF(f[5], '') AS PhoneService, NULLIF(f[6], '') AS InternetService,
  CASE WHEN f[7] IN ('', ' ') THEN NULL WHEN f[7] = 'NaN' THEN 'NaN'::DOUBLE ELSE CAST(f[7] AS DOUBLE) END AS MonthlyCharges,
  CASE WHEN f[8] IN ('', ' ') THEN NULL WHEN f[8] = 'NaN' THEN 'NaN'::DOUBLE ELSE CAST(f[8] AS DOUBLE) END AS TotalCharges,
  NULLIF(f[9], '') AS Churn
FROM k WHERE reason IS NULL"""

QUARANTINE_CHURN_CSV_SQL = _PARSE_SQL + """
SELECT file_name, line_no, line, reason FROM k WHERE reason IS NOT NULL"""

WRITE_CHURN_CSV_SQL = "WITH cur AS (" + CURRENT_CHURN_EXTRACT_SQL + """)
SELECT customerID, gender, SeniorCitizen, tenure, PhoneService, InternetService, MonthlyCharges, TotalCharges, Churn
FROM cur"""

INFER_CHURN_CSV_SCHEMA_SQL = _PARSE_SQL + r""",
nine AS (SELECT f FROM s WHERE len(f) = 9),
cells AS (SELECT unnest(range(0, 9)) AS position, unnest(f) AS v FROM nine),
agg AS (SELECT position,
  count(*) FILTER (WHERE v = '') AS empty_fields,
  count(*) FILTER (WHERE v <> '') AS filled,
  count(*) FILTER (WHERE v <> '' AND NOT (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL)) AS not_int,
  count(*) FILTER (WHERE v <> '' AND NOT (regexp_full_match(v, '[+-]?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)) AS not_bigint,
  count(*) FILTER (WHERE v <> '' AND NOT (regexp_full_match(v, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR v = 'NaN')) AS not_double
  FROM cells GROUP BY position)
SELECT CAST(position AS INTEGER) AS position,
  ['customerID', 'gender', 'SeniorCitizen', 'tenure', 'PhoneService', 'InternetService', 'MonthlyCharges',
   'TotalCharges', 'Churn'][position + 1] AS name,
  CASE WHEN filled = 0 THEN 'string' WHEN not_int = 0 THEN 'int' WHEN not_bigint = 0 THEN 'bigint'
       WHEN not_double = 0 THEN 'double' ELSE 'string' END AS inferred_type,
  empty_fields
FROM agg"""
