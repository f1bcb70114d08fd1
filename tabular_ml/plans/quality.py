"""Data-quality and label jobs: missing values, label balance, domain checks, message lateness,
rule-based churn rates and score AUCs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_ml.functions.timecols import lateness_band, micros_between
from tabular_ml.operators.cleaning import RANGES, TEXT_DOMAINS
from tabular_ml.operators.encoding import NUMERIC_FEATURES, TEXT_FEATURES, category_counts, filled_number
from tabular_ml.operators.extract import current_rows
from tabular_ml.operators.metrics import binned_auc, exact_auc
from tabular_ml.plans.common import labelled_customers
from tabular_ml.plans.encoding import LABELLED_ROWS_SQL, PREPROCESS_CHURN_SQL
from tabular_ml.plans.extract import CURRENT_CHURN_EXTRACT_SQL
from tabular_ml.session import new_work_dir
from tabular_ml.sources.tables import read_table


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column, in source order: rows, nulls and NaNs (NaN only exists in doubles).

    One pass: all counts are conditional sums of a single global aggregation.
    """
    df = read_table(spark, data_dir, "churn_records")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.sum(F.col(f.name).isNull().cast("long")).alias(f"n_{f.name}"))
        nan = (F.isnan(F.col(f.name)) if isinstance(f.dataType, (T.DoubleType, T.FloatType))
               else F.lit(False))
        aggs.append(F.sum(F.coalesce(nan, F.lit(False)).cast("long")).alias(f"x_{f.name}"))
    counts = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f.name).alias("name"),
                                 F.col(f"n_{f.name}").alias("nulls"), F.col(f"x_{f.name}").alias("nans"))
                        for i, f in enumerate(df.schema.fields)])
    return (counts.select(F.col("_rows").alias("rows"), F.explode(entries).alias("e"))
            .select(F.col("e.position").cast("int").alias("position"), F.col("e.name").alias("name"),
                    F.col("rows").cast("long").alias("rows"),
                    F.coalesce(F.col("e.nulls"), F.lit(0)).cast("long").alias("nulls"),
                    F.coalesce(F.col("e.nans"), F.lit(0)).cast("long").alias("nans")))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current customers per stored Churn value (null is a group), share, and usability."""
    cur = current_rows(read_table(spark, data_dir, "churn_records"))
    groups = cur.groupBy("Churn").agg(F.count(F.lit(1)).alias("customers"))
    # The window runs over the handful of distinct label values, not over customers.
    total = F.sum("customers").over(Window.partitionBy(F.lit(1)))
    return groups.select("Churn", "customers", (F.col("customers") / total).alias("share"),
                         F.coalesce(F.col("Churn").isin("Yes", "No"), F.lit(False)).alias("usable"))


def _plain_number(col: Column) -> Column:
    """A number as text without an exponent: Spark's shortest form inside [1e-3, 1e7), else plain."""
    d = col.cast("double")
    small_or_large = (F.abs(d) >= 1e7) | ((F.abs(d) < 1e-3) & (d != 0))
    plain = F.regexp_replace(d.try_cast("decimal(38,12)").cast("string"), r"(\.[0-9]*?)0+$", "$1")
    plain = F.regexp_replace(plain, r"\.$", ".0")
    return (F.when(d.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(d), F.lit("NaN"))
            .when(small_or_large, F.coalesce(plain, d.cast("string")))
            .otherwise(col.cast("string")))


def domain_violations(df: DataFrame, key: str = "customerID", time: str = "extracted_at") -> DataFrame:
    """(key, time, column, value) for every failing (row, column); exact repeats checked once."""
    distinct_rows = df.dropDuplicates()
    checks = []
    for c in ["gender", "SeniorCitizen", "tenure", "PhoneService", "InternetService",
              "MonthlyCharges", "TotalCharges", "Churn"]:
        v = F.col(c)
        if c in TEXT_DOMAINS:
            ok = F.coalesce(v.isin(*TEXT_DOMAINS[c]), F.lit(False))
            text = v
        elif c == "TotalCharges":
            ok = v.isNull() | (~F.isnan(v) & (v >= 0))
            text = _plain_number(v)
        else:
            lo, hi = RANGES[c]
            nan = F.isnan(v) if c == "MonthlyCharges" else F.lit(False)
            ok = F.coalesce(~nan & (v >= lo) & (v <= hi), F.lit(False))
            text = _plain_number(v)
        checks.append(F.when(~ok, F.struct(F.lit(c).alias("column"), text.alias("value"))))
    return (distinct_rows.select(key, time, F.explode(F.array(*checks)).alias("v"))
            .where(F.col("v").isNotNull())
            .select(key, time, "v.column", "v.value"))


def validate_churn_records(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every violation of the assumed value domains, one row per failing (row, column).

    The violations are written to a quarantine table; the source rows are not touched.
    """
    path = quarantine_dir or new_work_dir(spark, "record_violations")
    domain_violations(read_table(spark, data_dir, "churn_records")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def update_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late distinct change messages arrive after their event, in bands."""
    msgs = (read_table(spark, data_dir, "churn_updates")
            .groupBy("update_id").agg(F.min("event_time").alias("event_time"),
                                      F.min("ingest_time").alias("ingest_time")))
    late = micros_between(F.col("event_time"), F.col("ingest_time"))
    per_band = (msgs.select(lateness_band(late).alias("band"), late.alias("late"))
                .groupBy("band").agg(F.count(F.lit(1)).alias("messages"), F.max("late").alias("_max")))
    total = F.sum("messages").over(Window.partitionBy(F.lit(1)))
    return per_band.select("band", "messages", (F.col("messages") / total).alias("share"),
                           F.floor(F.col("_max") / F.lit(1_000_000)).cast("long").alias("max_lateness_seconds"))


def _rule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = current_rows(read_table(spark, data_dir, "churn_records"))
    rows = cur.where(F.col("Churn").isin("Yes", "No") & F.col("tenure").isNotNull()
                     & F.col("MonthlyCharges").isNotNull() & F.col("SeniorCitizen").isNotNull())
    r = (F.col("tenure") < 12) & (F.col("MonthlyCharges") > 70)
    s = F.col("SeniorCitizen") == 1
    f = F.coalesce(F.col("InternetService") == "Fiber optic", F.lit(False))
    return rows.select(r.alias("r"), s.alias("s"), f.alias("f"),
                       (F.col("Churn") == "Yes").cast("double").alias("label"))


def rule_score(r: Column, s: Column, f: Column) -> Column:
    """Churn probability under the known rules: 0.6 if r, else 0.6 * (1 - (1 - 0.4 s)(1 - 0.5 f))."""
    return F.when(r, F.lit(0.6)).otherwise(
        F.lit(0.6) * (F.lit(1.0) - (F.lit(1.0) - F.lit(0.4) * s.cast("double"))
                      * (F.lit(1.0) - F.lit(0.5) * f.cast("double"))))


def rule_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of the known risk rules' churn probability on the labelled customers: a ceiling."""
    scored = _rule_rows(spark, data_dir).withColumn("score", rule_score(F.col("r"), F.col("s"), F.col("f")))
    auc = exact_auc(scored, "score", "label").collect()
    # Every kept row has a 0/1 label and a score, so the AUC's class counts add up to the rows.
    pos = auc[0]["positives"] if auc else 0
    rows = pos + (auc[0]["negatives"] if auc else 0)
    return spark.createDataFrame([(rows, pos, auc[0]["auc"] if auc else None)],
                                 "rows bigint, positives bigint, auc double")


def rule_group_churn_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed churn rate of each combination of the three risk conditions."""
    return (_rule_rows(spark, data_dir).groupBy("r", "s", "f")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("label").cast("long").alias("churners"))
            .select(F.col("r").alias("short_tenure_high_charge"), F.col("s").alias("senior"),
                    F.col("f").alias("fiber"), "customers", "churners",
                    (F.col("churners") / F.col("customers")).alias("churn_rate")))


def segment_churn_rates(spark: SparkSession, data_dir: str, band_months: int = 12) -> DataFrame:
    """Churn rate of current customers per internet service (as stored) and tenure band.

    Rows with a usable label ('Yes' or 'No') count; the band is the tenure's whole number of
    ``band_months`` periods (null tenure is its own band).  One aggregation over the extract.
    """
    cur = current_rows(read_table(spark, data_dir, "churn_records")).where(F.col("Churn").isin("Yes", "No"))
    band = F.floor(F.col("tenure") / F.lit(band_months)).cast("int")
    return (cur.groupBy("InternetService", band.alias("tenure_band"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum((F.col("Churn") == "Yes").cast("long")).alias("churners"))
            .withColumn("churn_rate", F.col("churners") / F.col("customers")))


def _numeric_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """(feature, score, label): the numeric inputs as the encoding fills them, stacked."""
    return labelled_customers(spark, data_dir).select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), filled_number(name).alias("score"))
        for name in NUMERIC_FEATURES])).alias("e"), "label").select("e.feature", "e.score", "label")


def _every_feature(aucs: DataFrame) -> DataFrame:
    """One row per numeric input: without any customer, counts of 0 and no AUC."""
    names = aucs.sparkSession.createDataFrame([(name,) for name in NUMERIC_FEATURES], "feature string")
    return names.join(aucs, "feature", "left").fillna(0, ["positives", "negatives"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of each numeric input used as a churn score, ties counting one half."""
    return _every_feature(exact_auc(_numeric_scores(spark, data_dir), "score", "label", ["feature"]))


def approx_binned_auc(spark: SparkSession, data_dir: str, bins: int = 1000) -> DataFrame:
    """ROC AUC of each numeric input from at most ``bins`` quantile bins of its scores."""
    aucs = binned_auc(_numeric_scores(spark, data_dir), "score", "label", ["feature"], bins)
    return _every_feature(aucs).select("feature", "auc")


def unseen_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values of active accounts absent from the training vocabulary, with account counts."""
    vocab = category_counts(labelled_customers(spark, data_dir), TEXT_FEATURES).select("feature", "value")
    accounts = read_table(spark, data_dir, "active_accounts")
    seen = category_counts(accounts, TEXT_FEATURES).select("feature", "value", F.col("rows").alias("accounts"))
    return seen.join(vocab, ["feature", "value"], "left_anti").select("feature", "value", "accounts")


# Reference SQL (DuckDB).

MISSING_VALUE_PROFILE_SQL = """
SELECT position, name, (SELECT count(*) FROM churn_records) AS rows, nulls, nans FROM (
  SELECT 0 AS position, 'customerID' AS name, count(*) FILTER (WHERE customerID IS NULL) AS nulls, 0 AS nans FROM churn_records
  UNION ALL SELECT 1, 'gender', count(*) FILTER (WHERE gender IS NULL), 0 FROM churn_records
  UNION ALL SELECT 2, 'SeniorCitizen', count(*) FILTER (WHERE SeniorCitizen IS NULL), 0 FROM churn_records
  UNION ALL SELECT 3, 'tenure', count(*) FILTER (WHERE tenure IS NULL), 0 FROM churn_records
  UNION ALL SELECT 4, 'PhoneService', count(*) FILTER (WHERE PhoneService IS NULL), 0 FROM churn_records
  UNION ALL SELECT 5, 'InternetService', count(*) FILTER (WHERE InternetService IS NULL), 0 FROM churn_records
  UNION ALL SELECT 6, 'MonthlyCharges', count(*) FILTER (WHERE MonthlyCharges IS NULL), count(*) FILTER (WHERE isnan(MonthlyCharges)) FROM churn_records
  UNION ALL SELECT 7, 'TotalCharges', count(*) FILTER (WHERE TotalCharges IS NULL), count(*) FILTER (WHERE isnan(TotalCharges)) FROM churn_records
  UNION ALL SELECT 8, 'Churn', count(*) FILTER (WHERE Churn IS NULL), 0 FROM churn_records
  UNION ALL SELECT 9, 'extracted_at', count(*) FILTER (WHERE extracted_at IS NULL), 0 FROM churn_records)"""

LABEL_BALANCE_SQL = "WITH cur AS (" + CURRENT_CHURN_EXTRACT_SQL + """)
SELECT Churn, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share,
       coalesce(Churn IN ('Yes', 'No'), false) AS usable
FROM cur GROUP BY Churn"""

UPDATE_LATENESS_PROFILE_SQL = """
WITH m AS (SELECT update_id, min(event_time) AS e, min(ingest_time) AS i FROM churn_updates GROUP BY update_id),
l AS (SELECT epoch_us(i) - epoch_us(e) AS late FROM m),
b AS (SELECT CASE WHEN late < 0 THEN 'early' WHEN late < 60000000 THEN 'under_1_minute'
                  WHEN late < 3600000000 THEN 'under_1_hour' WHEN late < 86400000000 THEN 'under_1_day'
                  WHEN late < 604800000000 THEN 'under_7_days' ELSE 'over_7_days' END AS band, late FROM l)
SELECT band, count(*) AS messages, count(*) / sum(count(*)) OVER () AS share,
       CAST(floor(max(late) / 1000000.0) AS BIGINT) AS max_lateness_seconds
FROM b GROUP BY band"""

_RULE_ROWS_SQL = "WITH cur AS (" + CURRENT_CHURN_EXTRACT_SQL + """),
rr AS (SELECT tenure < 12 AND MonthlyCharges > 70 AS r, SeniorCitizen = 1 AS s,
              coalesce(InternetService = 'Fiber optic', false) AS f,
              CASE WHEN Churn = 'Yes' THEN 1.0 ELSE 0.0 END AS label
       FROM cur WHERE Churn IN ('Yes', 'No') AND tenure IS NOT NULL AND MonthlyCharges IS NOT NULL
         AND SeniorCitizen IS NOT NULL)"""

RULE_GROUP_CHURN_RATES_SQL = _RULE_ROWS_SQL + """
SELECT r AS short_tenure_high_charge, s AS senior, f AS fiber, count(*) AS customers,
       CAST(sum(label) AS BIGINT) AS churners, sum(label) / count(*) AS churn_rate
FROM rr GROUP BY r, s, f"""

# Mann-Whitney with mid-ranks: rank all rows by score, average tied ranks.
_MW = """
ranked AS (SELECT grp, score, label, avg(rn) OVER (PARTITION BY grp, score) AS mid
           FROM (SELECT grp, score, label, row_number() OVER (PARTITION BY grp ORDER BY score) AS rn FROM sc)),
agg AS (SELECT grp, sum(label) AS p, sum(1 - label) AS n, sum(CASE WHEN label = 1 THEN mid ELSE 0 END) AS rs
        FROM ranked GROUP BY grp)"""

RULE_SCORE_AUC_SQL = _RULE_ROWS_SQL + """,
sc AS (SELECT 1 AS grp, CASE WHEN r THEN 0.6 ELSE 0.6 * (1 - (1 - 0.4 * s::INT) * (1 - 0.5 * f::INT)) END AS score,
              label FROM rr),""" + _MW + """
SELECT (SELECT count(*) FROM rr) AS rows, CAST(p AS BIGINT) AS positives,
       CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2) / (p * n) END AS auc FROM agg"""

ROC_AUC_SQL = "WITH enc AS (" + PREPROCESS_CHURN_SQL + """),
sc AS (SELECT 'SeniorCitizen' AS grp, features[len(features) - 3] AS score, label FROM enc
       UNION ALL SELECT 'tenure', features[len(features) - 2], label FROM enc
       UNION ALL SELECT 'MonthlyCharges', features[len(features) - 1], label FROM enc
       UNION ALL SELECT 'TotalCharges', features[len(features)], label FROM enc),""" + _MW + """
SELECT grp AS feature, CAST(p AS BIGINT) AS positives, CAST(n AS BIGINT) AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN (rs - p * (p + 1) / 2) / (p * n) END AS auc FROM agg"""

UNSEEN_CATEGORY_REPORT_SQL = LABELLED_ROWS_SQL + """,
act AS (SELECT 'gender' AS feature, gender AS value FROM active_accounts
        UNION ALL SELECT 'PhoneService', PhoneService FROM active_accounts
        UNION ALL SELECT 'InternetService', InternetService FROM active_accounts)
SELECT a.feature, a.value, count(*) AS accounts FROM act a
WHERE a.value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM voc v WHERE v.feature = a.feature AND v.value = a.value)
GROUP BY a.feature, a.value"""

VALIDATE_CHURN_RECORDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM churn_records),
v AS (
  SELECT customerID, extracted_at, 'gender' AS "column", gender AS value FROM d WHERE gender IS NULL OR gender NOT IN ('Male', 'Female')
  UNION ALL SELECT customerID, extracted_at, 'SeniorCitizen', CAST(SeniorCitizen AS VARCHAR) FROM d WHERE SeniorCitizen IS NULL OR SeniorCitizen NOT IN (0, 1)
  UNION ALL SELECT customerID, extracted_at, 'tenure', CAST(tenure AS VARCHAR) FROM d WHERE tenure IS NULL OR tenure < 0 OR tenure > 72
  UNION ALL SELECT customerID, extracted_at, 'PhoneService', PhoneService FROM d WHERE PhoneService IS NULL OR PhoneService NOT IN ('Yes', 'No')
  UNION ALL SELECT customerID, extracted_at, 'InternetService', InternetService FROM d WHERE InternetService IS NULL OR InternetService NOT IN ('DSL', 'Fiber optic', 'No')
  UNION ALL SELECT customerID, extracted_at, 'MonthlyCharges', CASE WHEN isnan(MonthlyCharges) THEN 'NaN' ELSE CAST(MonthlyCharges AS VARCHAR) END FROM d WHERE MonthlyCharges IS NULL OR isnan(MonthlyCharges) OR MonthlyCharges < 20 OR MonthlyCharges > 110
  UNION ALL SELECT customerID, extracted_at, 'TotalCharges', CASE WHEN isnan(TotalCharges) THEN 'NaN' ELSE CAST(TotalCharges AS VARCHAR) END FROM d WHERE TotalCharges IS NOT NULL AND (isnan(TotalCharges) OR TotalCharges < 0)
  UNION ALL SELECT customerID, extracted_at, 'Churn', Churn FROM d WHERE Churn IS NULL OR Churn NOT IN ('Yes', 'No'))
SELECT * FROM v"""

SEGMENT_CHURN_RATES_SQL = "WITH cur AS (" + CURRENT_CHURN_EXTRACT_SQL + """)
SELECT InternetService, CAST(floor(tenure / 12) AS INTEGER) AS tenure_band, count(*) AS customers,
       CAST(sum(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS churners,
       sum(CASE WHEN Churn = 'Yes' THEN 1 ELSE 0 END) / count(*) AS churn_rate
FROM cur WHERE Churn IN ('Yes', 'No')
GROUP BY InternetService, CAST(floor(tenure / 12) AS INTEGER)"""
