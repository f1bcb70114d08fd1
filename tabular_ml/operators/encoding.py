"""Category numbering, one-hot blocks and the assembled feature vector.

The vocabulary of each text column is counted with one DataFrame aggregation (combined
map-side, one shuffle for all columns) and numbered by falling count, ties by code-point
order, which is Spark's binary string order.  The fitted numbering becomes ordinary
``pyspark.ml`` stages, so the encoder saves, loads and scores with the model as one
``PipelineModel``.  Null and unseen values get the extra number k and an all-zero block.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (OneHotEncoder, SQLTransformer, StringIndexerModel,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TEXT_FEATURES = ["gender", "PhoneService", "InternetService"]
NUMERIC_FEATURES = ["SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"]
FILL_VALUES = {"TotalCharges": 0.0}

FILLED_SUFFIX = "__filled"
MARKED_SUFFIX = "__marked"
INDEX_SUFFIX = "_index"
VECTOR_SUFFIX = "_vec"


def filled_number(column: str, fill_values: dict[str, float] = FILL_VALUES) -> Column:
    """A numeric column as the encoding sees it: missing values filled, or NaN without a fill value."""
    fill = F.lit(float(fill_values.get(column, "nan")))
    return F.coalesce(F.nanvl(F.col(column).cast("double"), fill), fill)


def category_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(feature, value, rows, index): each non-null value's row count and its number.

    Numbers run from 0 by falling count, ties by ascending code-point order.  All columns are
    counted in one aggregation over a stacked (feature, value) projection.
    """
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("_kv")).select("_kv.feature", "_kv.value")
    counts = (stacked.where(F.col("value").isNotNull())
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows")))
    # The window sees only the distinct values of one column: the vocabulary itself.
    order = Window.partitionBy("feature").orderBy(F.desc("rows"), F.asc("value"))
    return counts.withColumn("index", (F.row_number().over(order) - 1).cast("int"))


@dataclass
class Encoding:
    """A fitted encoding: per-column vocabularies and the ``PipelineModel`` that applies them."""

    text_columns: list[str]
    numeric_columns: list[str]
    labels: dict[str, list[str]]
    pipeline: PipelineModel
    fill_values: dict[str, float] = field(default_factory=dict)
    features_col: str = "features"

    @property
    def width(self) -> int:
        return sum(len(self.labels[c]) for c in self.text_columns) + len(self.numeric_columns)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature vector.  Rows with a missing unfilled numeric get NaN slots."""
        return self.pipeline.transform(df)

    def slots(self) -> list[tuple[int, str, str | None, str]]:
        """(slot, source_column, category, name) for every slot of the vector."""
        out = []
        for c in self.text_columns:
            for value in self.labels[c]:
                out.append((len(out), c, value, f"{c}={value}"))
        for c in self.numeric_columns:
            out.append((len(out), c, None, c))
        return out


def _fill_statement(columns: list[str], fill_values: dict[str, float], text_columns: list[str]) -> str:
    # Category names may not be empty, so values get a leading mark inside the pipeline.
    parts = ["*", *(f"concat('=', `{c}`) AS `{c}{MARKED_SUFFIX}`" for c in text_columns)]
    for c in columns:
        if c in fill_values:
            v = float(fill_values[c])
            parts.append(
                f"coalesce(nanvl(CAST(`{c}` AS DOUBLE), CAST({v!r} AS DOUBLE)), CAST({v!r} AS DOUBLE))"
                f" AS `{c}{FILLED_SUFFIX}`")
    return f"SELECT {', '.join(parts)} FROM __THIS__"


def build_encoding(labels: dict[str, list[str]], text_columns: list[str] = TEXT_FEATURES,
                   numeric_columns: list[str] = NUMERIC_FEATURES,
                   fill_values: dict[str, float] = FILL_VALUES,
                   sample: DataFrame | None = None, features_col: str = "features") -> Encoding:
    """Turn vocabularies into pipeline stages: fill, index (null/unseen -> k), one-hot, assemble."""
    fill = SQLTransformer(statement=_fill_statement(numeric_columns, fill_values, text_columns))
    # One indexer per column: vocabularies differ in length.  With "keep", null and unseen
    # values get number k and the column metadata lists k + 1 values.
    indexers = [StringIndexerModel.from_labels([f"={v}" for v in labels[c]], inputCol=c + MARKED_SUFFIX, outputCol=c + INDEX_SUFFIX,
                                               handleInvalid="keep")
                for c in text_columns]
    # Dropping the last of the k + 1 categories turns number k into an all-zero block.
    # A column without any value has no slots.
    valued = [c for c in text_columns if labels[c]]
    encoder = OneHotEncoder(inputCols=[c + INDEX_SUFFIX for c in valued],
                            outputCols=[c + VECTOR_SUFFIX for c in valued],
                            dropLast=True, handleInvalid="error")
    assembled = [c + VECTOR_SUFFIX for c in valued] + [
        c + FILLED_SUFFIX if c in fill_values else c for c in numeric_columns]
    assembler = VectorAssembler(inputCols=assembled, outputCol=features_col, handleInvalid="keep")
    if sample is None:
        raise ValueError("build_encoding needs a sample DataFrame with the input schema")
    # The one-hot sizes come from the indexer's column metadata; no data is read here.
    indexed = PipelineModel(stages=[fill, *indexers]).transform(sample.limit(0))
    encoders = [encoder.fit(indexed)] if valued else []
    pipeline = PipelineModel(stages=[fill, *indexers, *encoders, assembler])
    return Encoding(list(text_columns), list(numeric_columns), labels, pipeline,
                    dict(fill_values), features_col)


def fit_encoding(df: DataFrame, text_columns: list[str] = TEXT_FEATURES,
                 numeric_columns: list[str] = NUMERIC_FEATURES,
                 fill_values: dict[str, float] = FILL_VALUES,
                 features_col: str = "features") -> Encoding:
    """Count the vocabularies of ``df`` and build the encoding.

    Only the vocabularies reach the driver; they are the model state of the encoder.
    """
    counts = category_counts(df, text_columns).collect()
    labels: dict[str, list[str]] = {c: [] for c in text_columns}
    for row in sorted(counts, key=lambda r: (r["feature"], r["index"])):
        labels[row["feature"]].append(row["value"])
    return build_encoding(labels, text_columns, numeric_columns, fill_values, df, features_col)


def without_slot_names(df: DataFrame, vector_col: str) -> DataFrame:
    """Drop the names of a vector column's slots and keep their kinds.

    The names hold every category.  Spark sends them along with each task and job on the column.
    """
    known = df.schema[vector_col].metadata.get("ml_attr", {})
    kinds = {kind: [{"idx": slot["idx"]} for slot in slots] for kind, slots in known.get("attrs", {}).items()}
    return df.withColumn(vector_col, F.col(vector_col).alias(vector_col, metadata={
        "ml_attr": {"attrs": kinds, "num_attrs": known["num_attrs"]}} if kinds else {}))


def as_array(df: DataFrame, vector_col: str = "features", out_col: str | None = None) -> DataFrame:
    """Replace (or add) a vector column by an array<double> column."""
    return df.withColumn(out_col or vector_col, vector_to_array(F.col(vector_col)))
