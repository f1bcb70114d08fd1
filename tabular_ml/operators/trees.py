"""Tree models fitted on one weighted row for all rows that a tree cannot tell apart.

Trees split numbers at no more than 31 thresholds, so rows whose numbers lie between the same
thresholds and whose categories and label agree are alike to them.  Counting alike rows first is
exact.  It leaves about as many rows as there are combinations, however large the table.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import PipelineModel, PredictionModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_ml.operators import growing
from tabular_ml.operators.encoding import Encoding
from tabular_ml.operators.models import make_estimator
from tabular_ml.session import materialized, spread_vectors

BINNED_COL = "binned"
MAX_BINS = 32
# Numbers kept for an alike row, and their bytes per task: trees pass over them once for every level.
ROW_NUMBERS = 8
TASK_BYTES = 4 * 1024 * 1024
# Bytes of dense vectors up to which a forest is grown on the rows themselves, all trees in one pass.
FOREST_BYTES = 1024 * 1024 * 1024


def _thresholds(rows: DataFrame, columns: list[str], bins: int) -> list[list[float]]:
    """Ascending thresholds of each column: between all values if they are few, else at quantiles."""
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in columns])
    shares = [i / bins for i in range(1, bins)]
    seen = rows.agg(*[F.percentile_approx(c, shares, 100 * bins).alias(f"at_{c}") for c in columns],
                    *[F.approx_count_distinct(c).alias(f"n_{c}") for c in columns]).first()
    found = []
    for c in columns:
        bounds = sorted(set(seen[f"at_{c}"] or []))
        if seen[f"n_{c}"] <= 2 * bins:  # an estimate: only now count exactly
            few = sorted(r[0] for r in rows.select(c).dropna().distinct().limit(bins + 1).collect())
            bounds = few[:-1] if len(few) <= bins else bounds
        found.append(bounds)
    return found


def fit_bins(encoding: Encoding, rows: DataFrame, bins: int = MAX_BINS) -> PipelineModel:
    """Stages that follow ``encoding`` and add the vector for trees: its slots, each number as its bin."""
    inputs = encoding.pipeline.stages[-1].getInputCols()
    split = len(inputs) - len(encoding.numeric_columns)
    numbers = inputs[split:]
    parts = ["*"]
    # The encoding's first stage fills missing numbers.
    for name, bounds in zip(numbers, _thresholds(encoding.pipeline.stages[0].transform(rows), numbers, bins)):
        # One lambda over a constant array: a comparison for each threshold makes a method too long to be compiled.
        ascending = f"CAST(array({', '.join(repr(repr(b)) for b in bounds)}) AS array<double>)"
        # Missing numbers stay missing.
        parts.append(f"IF(`{name}` IS NULL, NULL, CAST(size(filter({ascending}, b -> `{name}` > b)) AS DOUBLE)) AS `{name}__bin`")
    return PipelineModel(stages=[
        SQLTransformer(statement=f"SELECT {', '.join(parts)} FROM __THIS__"),
        VectorAssembler(inputCols=[*inputs[:split], *(f"{name}__bin" for name in numbers)],
                        outputCol=BINNED_COL, handleInvalid="keep")])


def alike_rows(rows: DataFrame, features_col: str = BINNED_COL, label_col: str = "label",
               by: list[str] | tuple = ()) -> DataFrame:
    """(by..., features, label, weight): each distinct combination and its number of rows.

    Rows that were counted before have a ``weight``, which is summed.
    """
    weight = F.sum("weight") if "weight" in rows.columns else F.count(F.lit(1)).cast("double")
    return rows.groupBy(*by, features_col, label_col).agg(weight.alias("weight"))


def bootstrap_counts(weight: Column, identity: Column, trees: int, seed: int) -> Column:
    """For each tree, how often a bootstrap sample draws one of ``weight`` alike rows.

    Each row is drawn a Poisson(1) number of times, so ``weight`` rows together Poisson(weight) times.
    Draws depend on ``identity`` and ``seed`` alone, not on partitioning.
    """
    @F.pandas_udf("array<double>")
    def draw(weights: pd.Series, keys: pd.Series) -> pd.Series:
        import numpy as np
        return pd.Series([np.random.default_rng([seed, key & 0xFFFFFFFFFFFFFFFF]).poisson(weight, trees).astype(float)
                          for weight, key in zip(weights.tolist(), keys.tolist())])

    return draw(weight, identity)


def grown_by_spark(estimator, rows: DataFrame, width: int, forest_bytes: int = FOREST_BYTES) -> bool:
    """Whether Spark itself fits ``estimator``: a forest on few enough ``rows`` with vectors of ``width`` slots."""
    return estimator.hasParam("numTrees") and estimator.getBootstrap() and rows.count() * width * 4 <= forest_bytes


def fit_alike(estimators: list, alike: DataFrame, width: int, fold_col: str | None = None,
              folds: list[int | None] | tuple = (None,)) -> dict[tuple[int, int | None], PredictionModel]:
    """Models of all ``estimators`` for each left-out fold, by the estimator's number and the fold.

    ``estimators`` are of one family and differ only in depth or in the number of trees or rounds.  A smaller
    model is the beginning of the largest, so only that is grown, for all folds at once.
    """
    one = estimators[0]
    features, label, seed = one.getFeaturesCol(), one.getLabelCol(), one.getSeed()
    depth = max(e.getMaxDepth() for e in estimators)
    boosted, forest = one.hasParam("stepSize"), one.hasParam("numTrees")
    count = max(e.getNumTrees() for e in estimators) if forest else 1
    if forest:
        identity = F.xxhash64(features, label, *([fold_col] if fold_col else []))
        alike = alike.withColumn("drawn", bootstrap_counts(F.col("weight"), identity, count, seed))
    alike = spread_vectors(materialized(alike, "alike"), ROW_NUMBERS, features, TASK_BYTES)
    blocks = growing.packed(alike, features, label, fold_col).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        top = growing.top_bins(blocks, width)
        if boosted:
            grown = growing.boost(blocks, list(folds), top, depth, max(e.getMaxIter() for e in estimators), one.getStepSize())
        else:
            trees = [growing.Tree(fold=fold, draw=i if forest else None) for fold in folds for i in range(count)]
            growing.grow(blocks, trees, top, depth, tried=math.ceil(math.sqrt(width)) if forest else None, seed=seed)
            grown = [trees[i:i + count] for i in range(0, len(trees), count)]
    finally:
        blocks.unpersist()
    made, models = growing.SparkTrees(alike.sparkSession, width), {}
    for fold, trees in zip(folds, grown, strict=True):
        for i, e in enumerate(estimators):
            size = e.getMaxIter() if boosted else e.getNumTrees() if forest else 1
            build = made.regressor if boosted else made.classifier
            models[i, fold] = made.model(e, [build(tree, e.getMaxDepth()) for tree in trees[:size]])
    return models


def fit_trees(estimator, rows: DataFrame, forest_bytes: int = FOREST_BYTES, counted: DataFrame | None = None):
    """Fit a tree, forest or boosted trees on ``rows`` with binned features, through their alike rows.

    ``counted`` may hold the same rows as counted before by ``alike_rows``, so that they are not counted anew.

    A forest needs a bootstrap sample of the rows for each tree.  Up to ``forest_bytes`` of vectors Spark
    draws them from the rows; beyond, each tree gets its own weights of the alike rows.
    """
    features, label = estimator.getFeaturesCol(), estimator.getLabelCol()
    first = rows.select(features).first()
    if first is None or grown_by_spark(estimator, rows, first[0].size, forest_bytes):
        return estimator.fit(rows)
    alike = alike_rows(rows if counted is None else counted, features, label)
    return fit_alike([estimator], alike, first[0].size)[0, None]


def fit_family(family: str, rows: DataFrame, seed: int = 42, counted: DataFrame | None = None, **overrides):
    """Fit a model of ``family`` on prepared ``rows``: the logistic model on features, trees on binned ones."""
    if family == "logistic_regression":
        return make_estimator(family, seed=seed, **overrides).fit(rows)
    return fit_trees(make_estimator(family, features_col=BINNED_COL, seed=seed, **overrides), rows, counted=counted)
