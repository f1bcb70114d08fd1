"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_ml.session import new_work_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back, which cuts its lineage."""
    folder = new_work_dir(table.sparkSession, name)
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b: long), the smallest node that it is connected with.

    Returns node and component, without the smallest nodes themselves.  Links of a node with
    itself or with null are ignored.  Each round links every node's larger neighbours, then its
    smaller ones, to its smallest neighbour; the links end as one star for each component.
    """
    links = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    before = None
    while True:
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        upper = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = upper.groupBy("a").agg(F.min("b").alias("low"))
        lower = upper.join(least, "a").where("b != low").select("b", "low")
        links = stored(least.select("a", F.col("low").alias("b")).union(lower.toDF("a", "b")).distinct(), "links")
