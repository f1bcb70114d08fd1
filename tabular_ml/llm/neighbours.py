"""Bring every document together with the next one in order, without one global sort."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGE_BYTES = 12 << 20

_NO_ID = -(1 << 63)


def with_next(docs: DataFrame, apply: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Call ``apply`` on runs of ``docs`` (doc_id, text) by descending doc_id; the last row is a guest.

    The guest is the document after the run's last one (after the very last: the first), so ``apply``
    returns rows for all but the guest.  Null ids come last; rows with equal ids are ordered
    by a hash of their text.  A null text arrives as an empty one.
    """
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, -(-size // RANGE_BYTES))
    cuts = rows.approxQuantile("doc_id", [i / count for i in range(1, count)], 0.1 / count) if count > 1 else []
    cuts = np.array(sorted({int(c) for c in cuts}), np.int64)

    @F.pandas_udf("int")
    def run_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy(), side="right").astype(np.int32))

    keyed = rows.withColumn("run", run_of("doc_id")).withColumn("tie", F.xxhash64("text"))
    tops = sorted((r["run"], r["top"]["doc_id"], r["top"]["tie"]) for r in
                  keyed.groupBy("run").agg(F.max(F.struct("doc_id", "tie")).alias("top")).collect())
    above = [run for run, _, _ in tops[1:] + tops[:1]]  # the run that ends just before this one begins
    hosts = docs.sparkSession.createDataFrame(
        [(run, doc, tie, host) for (run, doc, tie), host in zip(tops, above, strict=True)],
        "run int, doc_id long, tie long, host int")
    guests = keyed.join(F.broadcast(hosts), ["run", "doc_id", "tie"]).select(F.col("host").alias("run"), "doc_id", "text", "tie")
    dealt = keyed.select("run", "doc_id", "text", "tie", F.lit(False).alias("guest")).union(
        guests.select("run", "doc_id", "text", "tie", F.lit(True).alias("guest")))

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("guest", "ascending"), ("doc_id", "descending"), ("tie", "descending")])
        own = table.num_rows - sum(table.column("guest").to_pylist())
        return apply(table.slice(0, own + 1).select(["doc_id", "text"]))

    result = dealt.groupBy("run").applyInArrow(run, schema)
    return result.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))
