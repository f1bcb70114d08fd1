"""Lateness of change messages per arrival day, kept up to date while the feed streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_ml.functions.timecols import epoch_micros, lateness_band, micros_between
from tabular_ml.streaming.common import for_each_batch
from tabular_ml.streaming.updates import read_updates_stream


class LatenessTable:
    """Counts of new messages per day and band, one folder per micro-batch.

    Copies of a message have the same arrival time, so an id is only remembered until ``delay`` of
    arrival time has passed; what is late after its event still counts, as events do not move that
    watermark.  Counts are written as soon as messages arrive, so the last day is never waited for, and a
    replayed batch replaces its own folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        late = micros_between(F.col("event_time"), F.col("ingest_time"))
        (batch.groupBy(F.to_date("ingest_time").alias("day"), lateness_band(late).alias("band"))
         .agg(F.count("*").alias("messages"), F.max(late).alias("latest"))
         .write.mode("overwrite").parquet(f"{self.root}/batch={batch_id}"))

    def run(self, source: str, checkpoint: str, delay: str = "1 day", files_per_batch: int | None = None) -> None:
        """Count all messages that have arrived under ``source``, in order of arrival time, since the last run.

        Messages that come more than ``delay`` out of that order may be missed.
        """
        stream = (read_updates_stream(self.spark, source, files_per_batch=files_per_batch)
                  .withColumn("arrived", F.timestamp_micros(epoch_micros(F.col("ingest_time"))))
                  .withWatermark("arrived", delay).dropDuplicates(["update_id", "arrived"]))
        for_each_batch(stream, self.apply, checkpoint)

    def current(self) -> DataFrame:
        """day, band, messages, share (of the day's messages), max_lateness_seconds (rounded down)."""
        total = F.sum("messages").over(Window.partitionBy("day"))
        return (self.spark.read.parquet(self.root).groupBy("day", "band")
                .agg(F.sum("messages").alias("messages"), F.max("latest").alias("latest"))
                .select("day", "band", "messages", (F.col("messages") / total).alias("share"),
                        F.floor(F.col("latest") / 1_000_000).cast("long").alias("max_lateness_seconds")))


# Reference SQL (DuckDB).
UPDATE_LATENESS_SQL = """
WITH m AS (SELECT DISTINCT update_id, event_time, ingest_time, epoch_us(ingest_time) - epoch_us(event_time) AS late FROM churn_updates),
b AS (SELECT CAST(ingest_time AS DATE) AS day, late, CASE WHEN late < 0 THEN 'early' WHEN late < 60000000 THEN 'under_1_minute'
        WHEN late < 3600000000 THEN 'under_1_hour' WHEN late < 86400000000 THEN 'under_1_day'
        WHEN late < 604800000000 THEN 'under_7_days' ELSE 'over_7_days' END AS band FROM m)
SELECT day, band, count(*) AS messages, count(*) / sum(count(*)) OVER (PARTITION BY day) AS share,
       CAST(floor(max(late) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM b GROUP BY day, band"""
