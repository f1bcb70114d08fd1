"""The lateness stream gives the batch result for any batch size and restart."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabular_ml.functions.timecols import epoch_micros
from tabular_ml.sources.tables import read_table
from tabular_ml.streaming.lateness import UPDATE_LATENESS_SQL, LatenessTable
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("files_per_batch, restarts", [(1, 0), (2, 2), (None, 1)])
def test_stream_equals_batch(spark, data_root, scratch, files_per_batch, restarts):
    data_dir = f"{data_root}/sf0.001"
    feed = read_table(spark, data_dir, "churn_updates").withColumn("_t", epoch_micros(F.col("ingest_time")))
    low, high = feed.agg(F.min("_t"), F.max("_t")).first()
    table = LatenessTable(spark, f"{scratch}/out")
    for k in range(5):  # files land in order of arrival time
        part = feed.where(F.least(F.floor((F.col("_t") - low) * 5 / (high - low)), F.lit(4)) == k).drop("_t")
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        if k < restarts:
            table.run(f"{scratch}/landing", f"{scratch}/progress", files_per_batch=files_per_batch)
    table.run(f"{scratch}/landing", f"{scratch}/progress", files_per_batch=files_per_batch)
    assert_same_rows(table.current(), data_dir, UPDATE_LATENESS_SQL)
