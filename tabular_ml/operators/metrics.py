"""ROC AUC as DataFrame jobs: exact (Mann-Whitney with mid-ranks) and binned.

Exact AUC needs, for every distinct score, the number of negatives scoring below it: a
prefix sum over the sorted distinct scores of each group.  A window over a whole group would
sort every distinct score of that group in one task, so the prefix sum is split in two:

1. the distinct scores of each group are cut into at most ``buckets`` ranges at approximate
   quantiles (a bounded, collected summary, so every later step sees the same cuts);
2. negatives per range are summed and turned into offsets with a window over at most
   ``buckets`` rows per group, broadcast back (size bounded by groups x buckets);
3. inside each range a window adds the negatives below each score.

Each task thus sorts one range of one group.  Ties count one half; the result is null when a
group lacks a class, and 0.5 when all scores are equal.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def bucket_of(bounds_col: str, score_col: str, size: int) -> Column:
    """Index of the first bound >= score (binary search over a sorted array)."""
    steps = max(1, math.ceil(math.log2(size + 1)) + 1)
    return F.expr(
        f"aggregate(sequence(1, {steps}), named_struct('lo', 0, 'hi', size({bounds_col})), "
        f"(st, i) -> IF(st.lo < st.hi, "
        f"IF({bounds_col}[CAST((st.lo + st.hi) div 2 AS INT)] < {score_col}, "
        f"named_struct('lo', CAST((st.lo + st.hi) div 2 AS INT) + 1, 'hi', st.hi), "
        f"named_struct('lo', st.lo, 'hi', CAST((st.lo + st.hi) div 2 AS INT))), st), st -> st.lo)")


def _usable_scores(df: DataFrame, score: str, label: str, by: list[str]) -> DataFrame:
    """(by..., _s, _y) of the rows with a score and a label of 0 or 1."""
    return (df.select(*by, F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_y"))
            .where(F.col("_s").isNotNull() & F.col("_y").isin(0.0, 1.0)))


def _class_counts() -> list[Column]:
    return [F.count_if(F.col("_y") == 1.0).alias("_p"), F.count_if(F.col("_y") == 0.0).alias("_n")]


def _score_counts(df: DataFrame, score: str, label: str, by: list[str], weight: str | None = None) -> DataFrame:
    if weight is None:
        return _usable_scores(df, score, label, by).groupBy(*by, "_s").agg(*_class_counts())
    rows_of = lambda y: F.sum(F.when(F.col("_y") == y, F.col(weight)).otherwise(0)).cast("long")
    return (_usable_scores(df, score, label, [*by, weight]).groupBy(*by, "_s")
            .agg(rows_of(1.0).alias("_p"), rows_of(0.0).alias("_n")))


def _quantile_cuts(spark: SparkSession, scores: DataFrame, by: list[str], buckets: int):
    """Sorted cut points per group, computed once and held as a small literal table.

    With no groups, the one array of cut points is returned as a literal column instead.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = scores.groupBy(*by).agg(
        F.percentile_approx("_s", probs, 10 * buckets).alias("_bounds"))
    rows = cuts.collect()  # one array of at most buckets - 1 doubles per group
    if not by:
        return F.lit([float(b) for b in (rows[0]["_bounds"] if rows else None) or [0.0]]).cast("array<double>")
    schema = T.StructType([f for f in cuts.schema.fields])
    return spark.createDataFrame(rows, schema)


def _with_cuts(counts: DataFrame, cuts, by: list[str]) -> DataFrame:
    """Attach each group's cut points: an equi-join on the group columns, or a literal."""
    if by:
        return counts.join(F.broadcast(cuts), by)
    return counts.withColumn("_bounds", cuts)


# Distinct scores per range of the exact AUC: each range is sorted by one task.
DISTINCT_PER_RANGE = 1_000_000


def exact_auc(df: DataFrame, score: str, label: str, by: list[str] | tuple = (),
              buckets: int | None = None, weight: str | None = None) -> DataFrame:
    """Exact ROC AUC of ``score`` against a 0/1 ``label`` per group of ``by``.

    Each row stands for ``weight`` (a whole number) equal ones, if that column is given.

    Returns (by..., positives, negatives, auc).  Rows with a null score or a label other than
    0 or 1 are ignored.  The number of score ranges grows with the distinct scores (about
    ``DISTINCT_PER_RANGE`` per range, at least 256).  The result holds one row per group and
    is computed eagerly, so the distinct-score table it caches is released before returning.
    """
    by = list(by)
    spark = df.sparkSession
    counts = _score_counts(df, score, label, by, weight).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if buckets is None:
            distinct = counts.count()
            buckets = max(256, -(-distinct // DISTINCT_PER_RANGE))
        cuts = _quantile_cuts(spark, counts, by, buckets)
        ranged = _with_cuts(counts, cuts, by)
        ranged = ranged.withColumn("_b", bucket_of("_bounds", "_s", buckets)).drop("_bounds")
        per_range = ranged.groupBy(*by, "_b").agg(F.sum("_n").alias("_nb"))
        before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_range.select(*by, "_b", F.coalesce(F.sum("_nb").over(before), F.lit(0)).alias("_off"))
        inside = Window.partitionBy(*by, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
        below = F.col("_off") + F.coalesce(F.sum("_n").over(inside), F.lit(0))
        scored = (ranged.join(F.broadcast(offsets), by + ["_b"])
                  .select(*by, "_p", "_n", (F.col("_p") * (below + 0.5 * F.col("_n"))).alias("_u")))
        result = scored.groupBy(*by).agg(F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"),
                                         F.sum("_u").alias("_u"))
        rows = result.collect()
    finally:
        counts.unpersist()
    return _auc_frame(spark, df, by, rows)


def binned_auc(df: DataFrame, score: str, label: str, by: list[str] | tuple = (),
               bins: int = 1000) -> DataFrame:
    """ROC AUC per group from at most ``bins`` score ranges cut at approximate quantiles.

    The cuts come from the rows, so a range with several scores holds about one row in ``bins``.
    Scores in one range count as tied, so the error is at most half the share of
    positive-negative pairs that share a range.  Only sketches and at most ``bins`` counts per
    group leave each task.
    """
    by = list(by)
    spark = df.sparkSession
    usable = _usable_scores(df, score, label, by)
    cuts = _quantile_cuts(spark, usable, by, bins)
    per_bin = (_with_cuts(usable, cuts, by).withColumn("_b", bucket_of("_bounds", "_s", bins))
               .groupBy(*by, "_b").agg(*_class_counts()))
    before = Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("_n").over(before), F.lit(0))
    result = (per_bin.select(*by, "_p", "_n", (F.col("_p") * (below + 0.5 * F.col("_n"))).alias("_u"))
              .groupBy(*by).agg(F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"),
                                F.sum("_u").alias("_u")))
    return _auc_frame(spark, df, by, result.collect())


def threshold_counts(df: DataFrame, score: str, label: str, by: list[str], thresholds: list[float]) -> DataFrame:
    """Hits and false alarms per group when rows scoring above each threshold are flagged.

    Returns (by..., threshold, positives, negatives, true_positives, false_positives, precision,
    recall, f1), a ratio without a base being null.  All thresholds are counted in one pass.
    """
    flagged = [F.struct(F.lit(t).alias("threshold"),
                        F.count_if((F.col("_s") > t) & (F.col("_y") == 1.0)).alias("true_positives"),
                        F.count_if((F.col("_s") > t) & (F.col("_y") == 0.0)).alias("false_positives")) for t in thresholds]
    counts = (_usable_scores(df, score, label, by).groupBy(*by).agg(*_class_counts(), F.array(*flagged).alias("_t"))
              .select(*by, F.col("_p").alias("positives"), F.col("_n").alias("negatives"), F.explode("_t").alias("_t")))
    hits, alarms = F.col("true_positives"), F.col("true_positives") + F.col("false_positives")
    return (counts.select(*by, "_t.threshold", "positives", "negatives", "_t.true_positives", "_t.false_positives")
            .withColumns({"precision": F.try_divide(hits, alarms), "recall": F.try_divide(hits, F.col("positives")),
                          "f1": F.try_divide(2 * hits, alarms + F.col("positives"))}))


def _auc_frame(spark: SparkSession, df: DataFrame, by: list[str], rows) -> DataFrame:
    fields = [df.schema[c] for c in by] + [
        T.StructField("positives", T.LongType()), T.StructField("negatives", T.LongType()),
        T.StructField("auc", T.DoubleType())]
    out = []
    for r in rows:
        p, n = int(r["positives"] or 0), int(r["negatives"] or 0)
        auc = float(r["_u"]) / (p * n) if p > 0 and n > 0 else None
        out.append(tuple(r[c] for c in by) + (p, n, auc))
    return spark.createDataFrame(out, T.StructType(fields))

