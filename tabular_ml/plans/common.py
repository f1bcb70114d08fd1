"""The labelled, encoded customer table that the modelling jobs share."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_ml.operators.encoding import Encoding, fit_encoding, without_slot_names
from tabular_ml.operators.extract import current_rows
from tabular_ml.operators.sampling import fold_of, split_part
from tabular_ml.operators.trees import BINNED_COL, fit_bins
from tabular_ml.session import materialized, new_work_dir, spread_vectors
from tabular_ml.sources.tables import read_table


def labelled_rows(current: DataFrame, positive: str = "Yes", negative: str = "No") -> DataFrame:
    """Rows usable for training: label exactly ``positive``/``negative`` and complete numerics.

    Text is compared as stored.  Adds ``label`` (1.0 for ``positive``).  TotalCharges may stay
    missing; the encoding fills it.
    """
    complete = (F.col("SeniorCitizen").isNotNull() & F.col("tenure").isNotNull()
                & F.col("MonthlyCharges").isNotNull() & ~F.isnan(F.col("MonthlyCharges")))
    return (current.where(F.col("Churn").isin(positive, negative) & complete)
            .withColumn("label", (F.col("Churn") == F.lit(positive)).cast("double")))


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_rows(current_rows(read_table(spark, data_dir, "churn_records")))


@dataclass
class Prepared:
    """Labelled rows, their fitted encoding and the encoded table with part and fold."""

    rows: DataFrame
    encoding: Encoding
    encoded: DataFrame  # customerID, features (vector), label, part, fold, and binned (vector) for trees
    bins: PipelineModel | None = None

    def train(self) -> DataFrame:
        return self.encoded.where(F.col("part") == "train")

    def test(self) -> DataFrame:
        return self.encoded.where(F.col("part") == "test")

    def unit(self, model) -> PipelineModel:
        """The encoding and a ``model`` fitted on the encoded table as one model of raw rows."""
        binned = self.bins.stages if self.bins and model.getFeaturesCol() == BINNED_COL else []
        return PipelineModel(stages=[*self.encoding.pipeline.stages, *binned, model])

    def release(self) -> None:
        self.encoded.unpersist()


def prepare(rows: DataFrame, encoding: Encoding | None = None, persist: bool = True, trees: bool = False) -> Prepared:
    """Encode ``rows`` (fitting the encoding on them unless one is given) and add part and fold.

    Fitting and tuning read the encoded table many times, so it is written once as a table
    in the shared work folder (cutting its lineage: a lost executor re-reads those files
    instead of re-running the extract aggregation), its partitions are sized by the filled slots of its vectors,
    and it is cached.  The rows are written first, as fitting the encoding reads them too.  Call
    ``release`` when done.  With ``trees`` the table also has the binned vectors that tree models are fitted on.
    """
    if persist:
        rows = materialized(rows, "labelled")
    enc = encoding or fit_encoding(rows)
    bins = fit_bins(enc, rows.where(split_part(F.col("customerID")) == "train")) if trees else None
    encoded = enc.transform(rows)
    encoded = ((bins.transform(encoded) if trees else encoded)
               .select("customerID", enc.features_col, *([BINNED_COL] if trees else []), "label",
                       split_part(F.col("customerID")).alias("part"),
                       fold_of(F.col("customerID")).alias("fold")))
    if persist:
        spark = rows.sparkSession
        path = new_work_dir(spark, "encoded")
        for vector in [enc.features_col, *([BINNED_COL] if trees else [])]:
            encoded = without_slot_names(encoded, vector)
        encoded.write.parquet(path)
        # Vectors are stored sparse: a filled slot for each column, however many slots there are.
        filled = 4 * (len(enc.text_columns) + len(enc.numeric_columns))
        encoded = spread_vectors(spark.read.parquet(path), filled).persist(StorageLevel.MEMORY_AND_DISK)
        encoded.count()
    return Prepared(rows, enc, encoded, bins)


def prepare_customers(spark: SparkSession, data_dir: str, persist: bool = True, trees: bool = False) -> Prepared:
    return prepare(labelled_customers(spark, data_dir), persist=persist, trees=trees)
