"""Streaming ingestion of delivered churn CSV files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_ml.sources.csv_lines import bad_lines, good_rows, parse_lines
from tabular_ml.sources.delivered_files import lines_of_files
from tabular_ml.streaming.common import for_each_batch, limit_files


class CsvIngest:
    """Parsed rows and quarantined lines of landed files, one output folder per micro-batch.

    A batch holds whole files; replaying a batch rewrites its own folders, so no file is
    counted twice, and the file source's checkpoint ensures no file is skipped.
    """

    def __init__(self, spark: SparkSession, landing: str, out_root: str):
        self.spark = spark
        self.landing = landing.rstrip("/")
        self.out_root = out_root.rstrip("/")

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        files = (limit_files(self.spark.readStream.schema("value string"), files_per_batch)
                 .option("recursiveFileLookup", "true")
                 .text(self.landing, wholetext=True)
                 .select("value", F.struct(F.col("_metadata.file_path").alias("file_path")).alias("_metadata")))
        return files

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(lines_of_files(batch, self.landing)).persist()
        try:
            good_rows(parsed).write.mode("overwrite").parquet(f"{self.out_root}/rows/batch={batch_id}")
            bad_lines(parsed).write.mode("overwrite").parquet(f"{self.out_root}/quarantine/batch={batch_id}")
        finally:
            parsed.unpersist()

    def run(self, checkpoint: str, files_per_batch: int | None = None) -> None:
        for_each_batch(self.stream(files_per_batch), self.apply, checkpoint)

    def rows(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_root}/rows").drop("batch")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_root}/quarantine").drop("batch")
