"""Current churn extract and the customers it cannot resolve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabular_ml.operators.extract import conflicting_keys, current_rows
from tabular_ml.sources.tables import read_table


def current_churn_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per customer: its latest extraction, exact repeats counted once.

    Customers whose latest extraction holds several different rows are left out (they are
    listed by ``churn_extract_conflicts``).  No value is cleaned.
    """
    return current_rows(read_table(spark, data_dir, "churn_records"))


def churn_extract_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose latest extraction holds several distinct rows, with the count of versions."""
    return conflicting_keys(read_table(spark, data_dir, "churn_records"))


# Reference SQL (DuckDB, tables as views): the latest distinct rows per customer.
LATEST_DISTINCT_SQL = """
WITH r AS (SELECT DISTINCT * FROM churn_records),
m AS (SELECT customerID, max(extracted_at) AS t FROM r GROUP BY customerID),
l AS (SELECT r.* FROM r JOIN m ON r.customerID = m.customerID AND r.extracted_at = m.t)
"""

CURRENT_CHURN_EXTRACT_SQL = LATEST_DISTINCT_SQL + """
SELECT l.* FROM l
JOIN (SELECT customerID, count(*) AS versions FROM l GROUP BY customerID) c USING (customerID)
WHERE c.versions = 1
"""

CHURN_EXTRACT_CONFLICTS_SQL = LATEST_DISTINCT_SQL + """
SELECT customerID, max(extracted_at) AS extracted_at, count(*) AS versions
FROM l GROUP BY customerID HAVING count(*) > 1
"""
