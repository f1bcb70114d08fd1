"""Score drift per category, against plain Python and on the given tables."""

from __future__ import annotations

import random

import pytest

from tabular_ml.operators.drift import score_drift
from tabular_ml.plans import scoring


def test_drift_equals_a_plain_comparison(spark):
    draw = random.Random(4)
    rows = [("kind", draw.choice(["a", "a", "a", "", None]), draw.random() < 0.4, round(draw.random() ** 2, 2))
            for _ in range(3000)]
    rows = [(f, v, active, min(1.0, s + 0.2) if active and v == "a" else s) for f, v, active, s in rows]
    rows += [("kind", "new", True, 0.5), ("kind", "gone", False, 0.25), ("kind", "gone", True, None)]
    found = {r["value"]: r for r in score_drift(
        spark.createDataFrame(rows, "feature string, value string, active boolean, score double")).collect()}
    assert set(found) == {"a", "", None, "new", "gone"}
    for value in ("a", "", None):
        old, new = ([s for _, v, active, s in rows if v == value and active is side] for side in (False, True))
        distance = max(abs(sum(s <= x for s in old) / len(old) - sum(s <= x for s in new) / len(new)) for x in old + new)
        r = found[value]
        assert (r["labelled"], r["active"]) == (len(old), len(new))
        assert r["ks"] == pytest.approx(distance, abs=1e-12)
        assert r["mean_active"] == pytest.approx(sum(new) / len(new))
        assert r["flagged"] == (distance > 1.63 * ((len(old) + len(new)) / (len(old) * len(new))) ** 0.5)
    assert found["a"]["flagged"]
    assert found["new"]["flagged"] and found["new"]["ks"] is None and found["new"]["mean_labelled"] is None
    assert not found["gone"]["flagged"] and found["gone"]["active"] == 0


def test_drift_report_covers_every_scored_account(spark, data_root):
    found = scoring.score_drift(spark, f"{data_root}/odd").collect()
    sums = {}
    for r in found:
        a, b = sums.get(r["feature"], (0, 0))
        sums[r["feature"]] = a + r["labelled"], b + r["active"]
    assert len(sums) == 3 and len(set(sums.values())) == 1
