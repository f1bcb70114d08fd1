"""Keyed-hash train/test split and cross-validation folds.

The part and fold of a row depend only on its key, so they survive repartitioning, retries
and reruns, and a filter on them is a narrow transformation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_ml.functions.keyed import keyed_uniform


def split_part(key: Column, train_fraction: float = 0.8, seed: int = 42) -> Column:
    """'train' if u(split) < train_fraction, else 'test'."""
    return F.when(keyed_uniform("split", key, seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def fold_of(key: Column, folds: int = 5, seed: int = 42) -> Column:
    """floor(u(fold) * folds), from 0 to folds - 1."""
    return F.floor(keyed_uniform("fold", key, seed) * F.lit(folds)).cast("int")


# A histogram of this many ranges reaches the driver at a time; a range with at most so many rows
# is sorted in one task.
_RANGES = 4096
_SORTED_ROWS = 100_000


def pick_smallest(df: DataFrame, u: str, key: str, k: int, buckets: int = _RANGES,
                  sorted_rows: int = _SORTED_ROWS) -> Column:
    """A boolean column marking exactly the ``k`` rows with the smallest (u, key).

    ``u`` must be a uniform draw in [0, 1) (a keyed hash).  No global sort is needed: rows are
    counted in ``buckets`` (a power of two) ranges of u, and the range holding the k-th row is
    divided again until it has at most ``sorted_rows`` rows or a single value of u.  Only that
    range is sorted to find the threshold (u, key).  Returns ``(u, key) <= threshold``.
    """
    if k <= 0:
        return F.lit(False)
    low, width, left = 0.0, 1.0, k
    while True:
        # Ranges are binary fractions, so their bounds are exact.
        inside = df.where((F.col(u) >= low) & (F.col(u) < low + width))
        place = F.floor((F.col(u) - low) / width * buckets).cast("long")
        rows = 0
        for part, rows in sorted(tuple(r) for r in inside.groupBy(place).count().collect()):
            if left <= rows:
                break
            left -= rows
        else:
            return F.lit(True)
        width /= buckets
        low += part * width
        if rows <= sorted_rows or width <= 2.0 ** -48:
            break
    inside = df.where((F.col(u) >= low) & (F.col(u) < low + width)).select(F.col(u).alias("_u"), F.col(key).alias("_k"))
    tu, tk = inside.orderBy("_u", "_k").limit(left).orderBy(F.desc("_u"), F.desc("_k")).first()
    return (F.col(u) < F.lit(tu)) | ((F.col(u) == F.lit(tu)) & (F.col(key) <= F.lit(tk)))
