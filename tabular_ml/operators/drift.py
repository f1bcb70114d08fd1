"""Compare two groups of scores per category value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabular_ml.operators.metrics import bucket_of

RANGES = 1000
# 5% critical value of the two-sample Kolmogorov-Smirnov test is 1.36, 1% is 1.63.
CRITICAL = 1.63


def score_drift(scores: DataFrame) -> DataFrame:
    """Row counts, mean scores and the Kolmogorov-Smirnov distance of two groups per category.

    ``scores`` holds (feature, value, active, score): ``active`` tells the new group from the
    labelled one, and a null value is a category of its own.  Rows without a score are ignored.
    ``flagged`` marks categories without labelled rows, and those whose distance is significant
    at 1%.  The distances are exact.  Scores are counted first and cut into ranges at quantiles
    of all rows, so that one task sorts one range of one category, however frequent it is.
    """
    known = scores.where(F.col("score").isNotNull())
    cuts = known.agg(F.percentile_approx("score", [i / RANGES for i in range(1, RANGES)], 10 * RANGES)).first()[0]
    # A mark before stored values lets null be an ordinary key.
    key = ["feature", "_value"]
    counts = (known.withColumn("_value", F.coalesce(F.concat(F.lit("="), "value"), F.lit("")))
              .groupBy(*key, "score").agg(F.count_if(~F.col("active")).alias("_l"), F.count_if("active").alias("_a"))
              .withColumn("_cuts", F.lit([float(c) for c in cuts or [0.0]]).cast("array<double>"))
              .withColumn("_range", bucket_of("_cuts", "score", RANGES)).drop("_cuts"))
    ranges = counts.groupBy(*key, "_range").agg(
        F.sum("_l").alias("_l"), F.sum("_a").alias("_a"),
        F.sum(F.col("_l") * F.col("score")).alias("_ls"), F.sum(F.col("_a") * F.col("score")).alias("_as"))
    whole = Window.partitionBy(*key)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        *key, "_range", F.coalesce(F.sum("_l").over(before), F.lit(0)).alias("_l0"),
        F.coalesce(F.sum("_a").over(before), F.lit(0)).alias("_a0"),
        F.sum("_l").over(whole).alias("labelled"), F.sum("_a").over(whole).alias("active"),
        F.sum("_ls").over(whole).alias("_ls"), F.sum("_as").over(whole).alias("_as"))
    upto = Window.partitionBy(*key, "_range").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.abs(F.try_divide(F.col("_l0") + F.sum("_l").over(upto), "labelled")
                - F.try_divide(F.col("_a0") + F.sum("_a").over(upto), "active"))
    found = (counts.join(ranges, [*key, "_range"]).withColumn("_gap", gap)
             .groupBy(*key).agg(F.max("_gap").alias("ks"),
                                *[F.first(c).alias(c) for c in ("labelled", "active", "_ls", "_as")]))
    limit = CRITICAL * F.sqrt((F.col("labelled") + F.col("active")) / (F.col("labelled") * F.col("active")).cast("double"))
    return found.select(
        "feature", F.when(F.col("_value") != "", F.substring("_value", 2, 1 << 30)).alias("value"), "labelled", "active",
        F.try_divide("_ls", "labelled").alias("mean_labelled"), F.try_divide("_as", "active").alias("mean_active"), "ks",
        F.when(F.col("labelled") == 0, True).when(F.col("active") == 0, False).otherwise(F.col("ks") > limit).alias("flagged"))
