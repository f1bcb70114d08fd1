"""Streaming jobs over the change feed: de-duplicate, merge into the customer table, score."""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_ml.operators.merge import feed_versions, live_records, table_versions, winners
from tabular_ml.operators.scoring import score_rows
from tabular_ml.sources.tables import UPDATES_SCHEMA, UPDATE_COLUMNS
from tabular_ml.streaming.common import append_to_file_sink, for_each_batch, limit_files


def read_updates_stream(spark: SparkSession, source: str, schema=UPDATES_SCHEMA,
                        files_per_batch: int | None = None) -> DataFrame:
    """The change feed as a stream of Parquet files under ``source`` (a folder or a glob).

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    return (limit_files(spark.readStream.schema(schema), files_per_batch)
            .parquet(source).select(*UPDATE_COLUMNS))


def dedupe_updates(stream: DataFrame) -> DataFrame:
    """Each update_id once, however far apart its copies arrive.

    The state keeps every update_id seen; with many messages use the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``) so it lives on local disk, not heap.
    """
    return stream.dropDuplicates(["update_id"])


def run_dedupe_updates(spark: SparkSession, source: str, out_path: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Stream the feed through de-duplication into a Parquet table; return the table so far."""
    append_to_file_sink(dedupe_updates(read_updates_stream(spark, source, files_per_batch=files_per_batch)),
                        out_path, checkpoint)
    return spark.read.parquet(out_path)


class CustomerTable:
    """A customer table stored as base snapshots plus one folder of changes per micro-batch.

    Each entry is a version struct (time, source priority, message id, deleted, attributes);
    the current table is the greatest version per customer.  Because that merge is
    idempotent and order-free, replaying a batch, late messages and repeated messages never
    change the result.  Every ``compact_every`` batches the winners so far are written as a
    new snapshot ``base/upto=<batch>``; reads take the newest snapshot and only the changes
    after it, so read cost stays bounded however long the stream runs.  A snapshot becomes
    visible only when its write commits, so a stop during compaction leaves the older one in use.
    It is built from older snapshots alone, so a replayed batch never reads what it overwrites.
    """

    def __init__(self, spark: SparkSession, root: str, compact_every: int | None = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every

    @property
    def base_path(self) -> str:
        return f"{self.root}/base"

    @property
    def changes_path(self) -> str:
        return f"{self.root}/changes"

    def initialize(self, current: DataFrame) -> None:
        """Store the starting table (one row per customer, timed by ``extracted_at``)."""
        table_versions(current).write.mode("overwrite").parquet(f"{self.base_path}/upto=-1")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert or delete the customers changed in one batch of messages."""
        changed = winners(feed_versions(batch))
        changed.write.mode("overwrite").parquet(f"{self.changes_path}/batch={batch_id}")
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            snapshot = winners(self.versions(before=batch_id))
            snapshot.write.mode("overwrite").parquet(f"{self.base_path}/upto={batch_id}")

    def _read_optional(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except Exception as err:  # nothing written there yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def versions(self, before: int | None = None) -> DataFrame:
        """(customerID, v): the newest snapshot and every change after it.

        With ``before``, only snapshots of batches before that one count.
        """
        bases = self.spark.read.parquet(self.base_path)
        # The newest committed snapshot, from the folder's file list (a snapshot may hold no rows).
        found = {int(m.group(1)) for m in (re.search(r"upto=(-?[0-9]+)", f) for f in bases.inputFiles()) if m}
        upto = max(n for n in found if before is None or n < before)
        base = self.spark.read.parquet(f"{self.base_path}/upto={upto}").select("customerID", "v")
        changes = self._read_optional(self.changes_path)
        if changes is None:
            return base
        return base.unionByName(changes.where(F.col("batch") > upto).select("customerID", "v"))

    def current(self) -> DataFrame:
        """The live customers: the winning version per customer, deletes removed."""
        return live_records(winners(self.versions()))


def run_merge_updates(spark: SparkSession, table: CustomerTable, source: str, checkpoint: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Apply the feed to the stored customer table batch by batch; return the current table."""
    for_each_batch(read_updates_stream(spark, source, files_per_batch=files_per_batch),
                   table.apply, checkpoint)
    return table.current()


def run_score_updates(spark: SparkSession, unit: PipelineModel, source: str, out_path: str,
                      checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Score every distinct upsert message with a loaded unit and append the scores to a table."""
    stream = dedupe_updates(read_updates_stream(spark, source, files_per_batch=files_per_batch))
    upserts = stream.where(F.col("op") == "upsert")
    scored = score_rows(unit, upserts, keep=["update_id", "customerID", "event_time"]).drop("prediction")
    append_to_file_sink(scored, out_path, checkpoint)
    return spark.read.parquet(out_path)


# Reference SQL (DuckDB): every distinct message of the feed.
DEDUPE_UPDATES_SQL = "SELECT DISTINCT * FROM churn_updates"
