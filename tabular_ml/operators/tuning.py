"""K-fold cross-validation and grid search over the classifier families.

Logistic models and small forests are fitted one by one for each candidate and fold, several at
once from a small thread pool (Spark schedules concurrent jobs).  Other tree models of a family are
grown together, for all folds and candidates.  The held-out scores of all
candidates and folds are then unioned and evaluated in ONE exact-AUC job grouped by
(candidate, fold), instead of one evaluation job per model.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_ml.operators.metrics import exact_auc
from tabular_ml.operators.models import make_estimator, positive_probability
from tabular_ml.operators.trees import BINNED_COL, alike_rows, fit_alike, fit_family, grown_by_spark
from tabular_ml.session import materialized

# The grid of each family: the tuned setting and its two candidate values.
GRIDS = {
    "logistic_regression": ("regParam", [0.01, 0.1]),
    "decision_tree": ("maxDepth", [5, 10]),
    "random_forest": ("numTrees", [10, 50]),
    "boosted_trees": ("maxIter", [10, 20]),
}


@dataclass
class Candidate:
    family: str
    param: str
    value: float

    def setting(self) -> dict[str, int | float]:
        return {self.param: int(self.value) if self.param in ("maxDepth", "numTrees", "maxIter") else float(self.value)}

    def fit(self, rows: DataFrame, seed: int = 42, counted: DataFrame | None = None):
        return fit_family(self.family, rows, seed=seed, counted=counted, **self.setting())


def candidates(families: list[str] | None = None) -> list[Candidate]:
    out = []
    for family in families or list(GRIDS):
        param, values = GRIDS[family]
        out.extend(Candidate(family, param, float(v)) for v in values)
    return out


def _scored(model, df: DataFrame, tags: dict) -> DataFrame:
    return model.transform(df).select(
        *[F.lit(v).alias(k) for k, v in tags.items()],
        positive_probability("probability").alias("score"), F.col("label"),
        (F.col("weight") if "weight" in df.columns else F.lit(1.0)).alias("weight"))


def auto_parallelism(train: DataFrame, cap: int = 8) -> int:
    """Fits to run at once: enough to fill the cores when each fit has few partitions."""
    cores = train.sparkSession.sparkContext.defaultParallelism
    parts = max(1, train.rdd.getNumPartitions())
    return max(2, min(cap, cores // parts))


def cross_validated_scores(train: DataFrame, cands: list[Candidate], fold_col: str = "fold",
                           folds: int = 5, parallelism: int | None = None, seed: int = 42) -> DataFrame:
    """Per (family, value, fold): n_fit, n_eval and the exact AUC of the fold's held-out scores.

    Rows that trees cannot tell apart are counted once for each fold; all tree models are fitted and
    judged on these counts.
    """
    jobs = [(c, k) for c in cands for k in range(folds)]
    counted, together = None, {}
    if any(c.family != "logistic_regression" for c in cands):
        counted = materialized(alike_rows(train, by=[fold_col]), "alike-by-fold")
        first = counted.select(BINNED_COL).first()
        for c in cands:
            if c.family != "logistic_regression" and first is not None:
                estimator = make_estimator(c.family, features_col=BINNED_COL, seed=seed, **c.setting())
                if not grown_by_spark(estimator, train, first[0].size):
                    together.setdefault(c.family, []).append((c, estimator))
    parallelism = parallelism or auto_parallelism(train)

    def fit(job):
        c, k = job
        return c.fit(train.where(F.col(fold_col) != k), seed,
                     None if counted is None else counted.where(F.col(fold_col) != k))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        grown = {family: pool.submit(fit_alike, [e for _, e in group], counted, first[0].size, fold_col, range(folds))
                 for family, group in together.items()}
        fitted = {i: pool.submit(fit, job) for i, job in enumerate(jobs) if job[0].family not in together}
        models = [fitted[i].result() if i in fitted else
                  grown[c.family].result()[[other for other, _ in together[c.family]].index(c), k]
                  for i, (c, k) in enumerate(jobs)]
    held_out = None
    for (c, k), model in zip(jobs, models):
        rows = train if c.family == "logistic_regression" else counted
        part = _scored(model, rows.where(F.col(fold_col) == k), {"family": c.family, "value": c.value, "fold": k})
        held_out = part if held_out is None else held_out.unionByName(part)
    aucs = exact_auc(held_out, "score", "label", ["family", "value", "fold"], weight="weight")
    sizes = train.groupBy(F.col(fold_col).alias("fold")).agg(F.count(F.lit(1)).alias("n_eval"))
    total = train.count()
    return (aucs.join(sizes, "fold")
            .withColumn("n_fit", F.lit(total) - F.col("n_eval"))
            .select("family", "value", "fold", "n_fit", "n_eval", "auc"))


def grid_search(train: DataFrame, families: list[str] | None = None, fold_col: str = "fold",
                folds: int = 5, parallelism: int | None = None, seed: int = 42) -> DataFrame:
    """(family, param, value, cv_auc): the mean fold AUC of every candidate."""
    cands = candidates(families)
    per_fold = cross_validated_scores(train, cands, fold_col, folds, parallelism, seed)
    params = train.sparkSession.createDataFrame(
        [(c.family, c.param, c.value) for c in cands], "family string, param string, value double")
    means = per_fold.groupBy("family", "value").agg(F.avg("auc").alias("cv_auc"))
    return params.join(means, ["family", "value"]).select("family", "param", "value", "cv_auc")


def pick_winners(grid_rows) -> dict[str, tuple[str, float, float]]:
    """family -> (param, value, cv_auc) with the highest cv_auc, ties to the smaller value."""
    best: dict[str, tuple[str, float, float]] = {}
    for r in sorted(grid_rows, key=lambda r: (r["family"], r["value"])):
        cur = best.get(r["family"])
        if cur is None or (r["cv_auc"] is not None and (cur[2] is None or r["cv_auc"] > cur[2])):
            best[r["family"]] = (r["param"], r["value"], r["cv_auc"])
    return best
