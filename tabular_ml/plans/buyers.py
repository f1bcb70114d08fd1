"""Predict which buyers stop ordering, with the encoding and models that predict churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_ml.functions.timecols import micros_between, ntz_literal
from tabular_ml.operators.specification import TableSpec
from tabular_ml.session import materialized, new_work_dir
from tabular_ml.sources.tables import read_table

BUYERS = TableSpec(key="c_custkey", text_columns=["c_mktsegment"],
                   numeric_columns=["c_acctbal", "order_count", "spend", "idle_days"],
                   target="lapsed", positive=True, fill_values={"c_acctbal": 0.0})

_DAY = 86_400_000_000  # microseconds


def buyers_at(customers: DataFrame, orders: DataFrame, instant: str) -> DataFrame:
    """Customers with an order before ``instant``: what they had ordered by then, and whether they lapsed.

    ``lapsed`` is true for those without an order from then on.  Orders without customer or date do not
    count; a missing price counts as 0.
    """
    until = ntz_literal(instant)
    date = F.col("o_orderdate").cast("timestamp_ntz")
    price = F.coalesce(F.nanvl(F.col("o_totalprice").cast("double"), F.lit(0.0)), F.lit(0.0))
    before = date < until
    history = (orders.where(F.col("o_custkey").isNotNull() & date.isNotNull())
               .groupBy(F.col("o_custkey").alias("c_custkey"))
               .agg(F.count_if(before).alias("order_count"), F.sum(F.when(before, price)).alias("spend"),
                    F.floor(micros_between(F.max(F.when(before, date)), until) / _DAY).alias("idle_days"),
                    F.every(before).alias("lapsed"))
               .where("order_count > 0"))
    return customers.select("c_custkey", "c_mktsegment", "c_acctbal").join(history, "c_custkey")


def lapsed_buyer_scores(spark: SparkSession, data_dir: str, instant: str = "2000-08-01 00:00:00",
                        spec: TableSpec = BUYERS, out_dir: str | None = None) -> DataFrame:
    """Each buyer's probability of never ordering again after ``instant``, from a logistic model.

    The scores are written to ``out_dir``.
    """
    buyers = buyers_at(read_table(spark, data_dir, "customer"), read_table(spark, data_dir, "orders"), instant)
    rows = materialized(spec.standard(buyers), "buyers")
    path = out_dir or new_work_dir(spark, "buyer_scores")
    spec.score(spec.fit(rows), rows).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
