"""Split a logistic model's score into what each input column adds to it."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_ml.operators.encoding import FILLED_SUFFIX, INDEX_SUFFIX, MARKED_SUFFIX
from tabular_ml.operators.models import positive_probability
from tabular_ml.operators.scoring import complete


def _contributions(unit: PipelineModel, means: list[float]) -> dict[str, Column]:
    """For each input column, coefficient times distance from the mean, summed over its slots.

    Slots lie in the order in which the encoding assembles them: the values of each text column,
    then the numbers.  A category's slots are all 0 but its own, so one look-up gives their sum.
    """
    weights = unit.stages[-1].coefficients.toArray().tolist()
    found, at = {}, 0
    for stage in unit.stages:
        if isinstance(stage, StringIndexerModel):
            name, width = stage.getInputCol().removesuffix(MARKED_SUFFIX), len(stage.labelsArray[0])
            own = weights[at:at + width]
            average = sum(w * m for w, m in zip(own, means[at:at + width]))
            # Null and unseen values have the number after the last.
            found[name] = F.get(F.array(*map(F.lit, [*own, 0.0])), F.col(name + INDEX_SUFFIX).cast("int")) - F.lit(average)
            at += width
    for name in unit.stages[-2].getInputCols()[-(len(weights) - at):]:
        found[name.removesuffix(FILLED_SUFFIX)] = F.lit(weights[at]) * (F.col(name).cast("double") - F.lit(means[at]))
        at += 1
    return found


def explain_rows(unit: PipelineModel, background: DataFrame, df: DataFrame, key: str = "customerID") -> DataFrame:
    """(key, feature, contribution, probability): why each row of ``df`` scores above or below the average.

    ``unit`` is a fitted encoding with a logistic model; averages are those of ``background``.  A row's
    contributions and the average score add up to its log odds.  Null and unseen categories count as none
    of the known ones.  Rows without a required number have null contributions and probability.
    """
    features = PipelineModel(stages=unit.stages[:-1]).transform(background).select("features")
    mean = features.select(Summarizer.mean(F.col("features")).alias("m")).first()["m"]
    if mean is None:
        raise ValueError("averages need at least one background row")
    scored = unit.transform(df.withColumn("_complete", complete(df)))
    parts = F.array(*[F.struct(F.lit(name).alias("feature"), F.when(F.col("_complete"), value).alias("contribution"))
                      for name, value in _contributions(unit, mean.toArray().tolist()).items()])
    return (scored.select(key, F.explode(parts).alias("_p"),
                          F.when(F.col("_complete"), positive_probability("probability")).alias("probability"))
            .select(key, "_p.feature", "_p.contribution", "probability"))
