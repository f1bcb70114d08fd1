"""The four classifier families, their default settings, fitting and scoring.

Settings are bound through ``estimator.getParam(name)`` so every candidate really uses its
value.  Fitting and scoring are ``pyspark.ml``: the fits aggregate gradients and split
histograms on executors, and scoring is a narrow ``transform``.
"""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAMILIES = ["logistic_regression", "decision_tree", "random_forest", "boosted_trees"]

# Settings of each family: unregularized logistic model; gini trees of depth 5 with 32 bins;
# a forest of 20 bootstrapped trees over a square-root share of slots; 20 rounds of boosting
# with step 0.1 and logistic loss.
DEFAULT_SETTINGS = {
    "logistic_regression": {"regParam": 0.0, "elasticNetParam": 0.0, "maxIter": 100, "tol": 1e-6,
                            "fitIntercept": True, "standardization": True},
    "decision_tree": {"maxDepth": 5, "maxBins": 32, "impurity": "gini", "minInstancesPerNode": 1,
                      "minInfoGain": 0.0},
    "random_forest": {"numTrees": 20, "maxDepth": 5, "maxBins": 32, "impurity": "gini",
                      "bootstrap": True, "featureSubsetStrategy": "sqrt", "subsamplingRate": 1.0},
    "boosted_trees": {"maxIter": 20, "stepSize": 0.1, "maxDepth": 5, "maxBins": 32,
                      "lossType": "logistic", "subsamplingRate": 1.0, "featureSubsetStrategy": "all"},
}

# The settings each family reports as its effective configuration.
REPORTED_SETTINGS = {
    "logistic_regression": ["regParam", "elasticNetParam", "maxIter", "tol", "fitIntercept", "standardization"],
    "decision_tree": ["maxDepth", "maxBins", "impurity"],
    "random_forest": ["numTrees", "maxDepth", "maxBins", "impurity"],
    "boosted_trees": ["maxIter", "stepSize", "maxDepth", "lossType"],
}

_CLASSES = {
    "logistic_regression": LogisticRegression,
    "decision_tree": DecisionTreeClassifier,
    "random_forest": RandomForestClassifier,
    "boosted_trees": GBTClassifier,
}


def make_estimator(family: str, features_col: str = "features", label_col: str = "label",
                   seed: int = 42, **overrides):
    """An estimator of ``family`` with the default settings, a fixed seed and ``overrides``."""
    est = _CLASSES[family](featuresCol=features_col, labelCol=label_col)
    settings = dict(DEFAULT_SETTINGS[family])
    settings.update(overrides)
    if est.hasParam("seed"):
        settings.setdefault("seed", seed)
    for name, value in settings.items():
        est.set(est.getParam(name), value)
    return est


def positive_probability(col: str = "probability") -> Column:
    """Probability of label 1 from a probability vector."""
    return vector_to_array(F.col(col)).getItem(1)


def score(model, df: DataFrame, out_col: str = "probability_1") -> DataFrame:
    """Add the model's probability of label 1 (and keep its vector columns)."""
    return model.transform(df).withColumn(out_col, positive_probability("probability"))


def effective_settings(model, family: str) -> list[tuple[str, str]]:
    """(param, value as text) of a fitted model, values formatted as Spark prints them."""
    out = []
    for name in REPORTED_SETTINGS[family]:
        value = model.getOrDefault(model.getParam(name))
        out.append((name, _format_value(value)))
    return out


def _format_value(value) -> str:
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, float):
        text = repr(value)
        if "e" in text:
            mantissa, exp = text.split("e")
            if "." not in mantissa:
                mantissa += ".0"
            return f"{mantissa}E{int(exp)}"
        return text
    return str(value)
