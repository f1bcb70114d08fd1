"""Reduce a raw extract with repeated and re-extracted rows to one current row per key.

Both operators are single aggregations keyed by the customer.  ``max``/``min`` over a struct
are combined map-side (Spark plans them as sort-based partial and final aggregates), so a key
holding a third of all rows still sends at most one partial row per map task through the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_ml.functions.timecols import epoch_micros


def _latest_bounds(df: DataFrame, key: str, time: str) -> tuple[DataFrame, list[str]]:
    """Per key: the greatest time, and the largest and smallest full row at that time.

    ``hi`` orders by (time, values...) and ``lo`` by (-time, values...), so both land on the
    greatest time and differ exactly when that time holds more than one distinct row.
    """
    values = [c for c in df.columns if c not in (key, time)]
    neg_time = (-epoch_micros(F.col(time))).alias("_neg_t")
    return df.groupBy(key).agg(
        F.max(F.struct(F.col(time).alias("_t"), *values)).alias("_hi"),
        F.min(F.struct(neg_time, *values)).alias("_lo"),
    ), values


def _single_version(values: list[str]) -> F.Column:
    """True when the largest and smallest latest rows are equal in every value column."""
    return F.struct(*[F.col(f"_hi.{c}") for c in values]).eqNullSafe(
        F.struct(*[F.col(f"_lo.{c}") for c in values]))


def current_rows(df: DataFrame, key: str = "customerID", time: str = "extracted_at") -> DataFrame:
    """One row per key: the row with the greatest ``time``, if that time holds one distinct row.

    Rows equal in every column count once (null equals null, NaN equals NaN).  Keys whose
    latest time still holds several different rows are left out; see ``conflicting_keys``.
    Columns keep their order and values.
    """
    bounds, values = _latest_bounds(df, key, time)
    out = {key: F.col(key), time: F.col("_hi._t")}
    out.update({c: F.col(f"_hi.{c}") for c in values})
    return bounds.where(_single_version(values)).select(*[out[c].alias(c) for c in df.columns])


def single_versions(df: DataFrame, key: str = "customerID", time: str = "extracted_at") -> DataFrame:
    """One row per key and time, where exactly one distinct row has them; others are left out."""
    values = [c for c in df.columns if c not in (key, time)]
    bounds = df.groupBy(key, time).agg(F.max(F.struct(*values)).alias("_hi"), F.min(F.struct(*values)).alias("_lo"))
    return bounds.where(_single_version(values)).select(
        *[F.col(c) if c in (key, time) else F.col(f"_hi.{c}").alias(c) for c in df.columns])


def conflicting_keys(df: DataFrame, key: str = "customerID", time: str = "extracted_at") -> DataFrame:
    """Keys whose latest time holds several distinct rows: (key, time, versions >= 2)."""
    bounds, values = _latest_bounds(df, key, time)
    flagged = bounds.where(~_single_version(values)).select(key, F.col("_hi._t").alias(time))
    # Only the flagged keys' latest rows are counted; AQE broadcasts the flagged side when small.
    latest = df.join(flagged, [key, time], "left_semi")
    return (latest.groupBy(key, time, *values).agg(F.lit(1).alias("_one"))
            .groupBy(key, time).agg(F.count(F.lit(1)).alias("versions")))


def unique_rows(df: DataFrame, key: str = "customerID") -> DataFrame:
    """One row per key whose rows are all equal (exact repeats count once); other keys are left out."""
    values = [c for c in df.columns if c != key]
    agg = df.groupBy(key).agg(F.max(F.struct(*values)).alias("_hi"), F.min(F.struct(*values)).alias("_lo"))
    return agg.where(F.col("_hi").eqNullSafe(F.col("_lo"))).select(
        *[F.col(key) if c == key else F.col(f"_hi.{c}").alias(c) for c in df.columns])
