"""Starting streams and running them to the end of the available input."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader


def run_available(writer, timeout_s: float | None = None) -> None:
    """Start a configured ``DataStreamWriter`` with an available-now trigger and wait for it.

    The query processes everything in the source at start (in as many batches as the source
    limits allow) and stops; a later start with the same checkpoint continues from there.
    """
    query = writer.trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_s)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def append_to_file_sink(df: DataFrame, path: str, checkpoint: str) -> None:
    """Append a stream to a Parquet file sink (exactly-once through the sink's commit log)."""
    run_available(df.writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", checkpoint))


def for_each_batch(df: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Run ``handler(batch, batch_id)`` for each micro-batch; handlers write per-batch folders."""
    run_available(df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint))


def limit_files(reader: DataStreamReader, files_per_batch: int | None) -> DataStreamReader:
    """Let a batch take at most so many new files; all that have arrived by default."""
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader
