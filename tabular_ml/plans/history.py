"""Each customer's record over time, from all extractions and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_ml.operators.extract import single_versions
from tabular_ml.operators.merge import feed_versions, live_records, table_versions
from tabular_ml.session import new_work_dir
from tabular_ml.sources.tables import read_table


def record_history(extract: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every customer's record with the period in which it held.

    A version is an extracted row or a change message.  Where one extraction holds several
    different rows of a customer, none of them counts.  At equal time a message beats an extracted
    row and a later message an earlier one.  A period ends where the next version or a delete
    starts, and is open (null) for the last one.

    Versions are ordered within each day of a customer, and the days among themselves, so that no
    task sorts all versions of an account that changes all the time.
    """
    versions = table_versions(single_versions(extract)).unionByName(feed_versions(updates))
    kept = versions.groupBy("customerID", F.col("v.t").alias("valid_from")).agg(F.max("v").alias("v"))
    kept = kept.withColumn("_day", F.to_date("valid_from"))
    same_day = F.lead("valid_from").over(Window.partitionBy("customerID", "_day").orderBy("valid_from"))
    next_day = F.lead("_first").over(Window.partitionBy("_id").orderBy("_date"))
    days = (kept.groupBy(F.col("customerID").alias("_id"), F.col("_day").alias("_date"))
            .agg(F.min("valid_from").alias("_first")).withColumn("_later", next_day))
    periods = (kept.withColumn("_next", same_day)
               .join(days, F.col("customerID").eqNullSafe(F.col("_id")) & (F.col("_day") == F.col("_date")))
               .withColumn("valid_to", F.coalesce("_next", "_later")))
    return live_records(periods, keep=["valid_from", "valid_to"]).drop("updated_at")


def customer_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write and return the history table: one row per customer and period, with its source."""
    path = out_path or new_work_dir(spark, "customer_history")
    history = record_history(read_table(spark, data_dir, "churn_records"), read_table(spark, data_dir, "churn_updates"))
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB).
CUSTOMER_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM churn_records),
v AS (
  SELECT customerID, extracted_at AS t, 0 AS prio, NULL::BIGINT AS uid, false AS deleted,
         gender, SeniorCitizen, tenure, PhoneService, InternetService, MonthlyCharges, TotalCharges, Churn
  FROM d QUALIFY count(*) OVER (PARTITION BY customerID, extracted_at) = 1
  UNION ALL
  SELECT DISTINCT customerID, event_time, 1, update_id, op = 'delete',
         gender, SeniorCitizen, tenure, PhoneService, InternetService, MonthlyCharges, TotalCharges, Churn
  FROM churn_updates),
k AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY customerID, t ORDER BY prio DESC, uid DESC NULLS LAST) = 1),
n AS (SELECT *, lead(t) OVER (PARTITION BY customerID ORDER BY t) AS valid_to FROM k)
SELECT customerID, gender, SeniorCitizen, tenure, PhoneService, InternetService, MonthlyCharges, TotalCharges, Churn,
       t AS valid_from, valid_to, CASE WHEN prio = 1 THEN 'feed' ELSE 'extract' END AS source
FROM n WHERE NOT deleted"""
