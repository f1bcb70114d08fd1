"""The monthly backtest and the explanations of scores."""

from __future__ import annotations

import math
from tabular_ml.plans.scoring import explain_active_accounts

FEATURES = {"gender", "PhoneService", "InternetService", "SeniorCitizen", "tenure", "MonthlyCharges", "TotalCharges"}


def test_contributions_add_up_to_the_log_odds(spark, data_root):
    accounts = {}
    for r in explain_active_accounts(spark, f"{data_root}/sf0.001").collect():
        accounts.setdefault(r["customerID"], []).append(r)
    constants = []
    for rows in accounts.values():
        assert {r["feature"] for r in rows} == FEATURES and len(rows) == len(FEATURES)
        p = rows[0]["probability"]
        if p is None:
            assert all(r["contribution"] is None for r in rows)
        elif 0.001 < p < 0.999:
            constants.append(math.log(p / (1 - p)) - sum(r["contribution"] for r in rows))
    assert len(constants) > 100 and max(constants) - min(constants) < 1e-6
    assert any(rows[0]["probability"] is None for rows in accounts.values())
