"""Fit and apply a classifier to any table, described by which columns play which part."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_ml.operators.encoding import fit_encoding
from tabular_ml.operators.models import make_estimator, positive_probability
from tabular_ml.operators.sampling import split_part


@dataclass(frozen=True)
class TableSpec:
    """The columns of a table that a model reads.

    Missing numbers (null or NaN) take their ``fill_values``; rows with a missing number that has none,
    or with a null target, are left out.  The label is 1 where ``target`` equals ``positive``.
    """

    key: str
    text_columns: list[str]
    numeric_columns: list[str]
    target: str
    positive: object
    fill_values: dict[str, float] = field(default_factory=dict)

    def standard(self, df: DataFrame) -> DataFrame:
        """The usable rows with standard column names, so that a table's own names never matter."""
        def plain(name: str) -> Column:
            return F.col("`" + name.replace("`", "``") + "`")

        numbers = []
        for i, name in enumerate(self.numeric_columns):
            value = F.nanvl(plain(name).cast("double"), F.lit(None).cast("double"))
            numbers.append(F.coalesce(value, F.lit(self.fill_values.get(name)).cast("double")).alias(f"number_{i}"))
        texts = [plain(name).cast("string").alias(f"text_{i}") for i, name in enumerate(self.text_columns)]
        rows = df.select(plain(self.key).alias("key"), *texts, *numbers,
                         (plain(self.target) == F.lit(self.positive)).cast("double").alias("label"))
        return rows.dropna(subset=["label", *(f"number_{i}" for i in range(len(numbers)))])

    def fit(self, rows: DataFrame, family: str = "logistic_regression") -> PipelineModel:
        """Encoding fitted on all ``rows`` (from ``standard``), and a model fitted on their training part."""
        encoding = fit_encoding(rows, [f"text_{i}" for i in range(len(self.text_columns))],
                                [f"number_{i}" for i in range(len(self.numeric_columns))], {})
        train = rows.where(split_part(F.col("key")) == "train")
        return PipelineModel(stages=[*encoding.pipeline.stages, make_estimator(family).fit(encoding.transform(train))])

    def score(self, model: PipelineModel, rows: DataFrame) -> DataFrame:
        """key (under its own name), part, label and probability of label 1 of ``rows`` (from ``standard``)."""
        return model.transform(rows).select(F.col("key").alias(self.key), split_part(F.col("key")).alias("part"), "label",
                                            positive_probability("probability").alias("probability"))
