"""Buyers that stop ordering: hand-made orders, and a model that does not depend on column names."""

from __future__ import annotations

from datetime import datetime

import duckdb

from tabular_ml.operators.specification import TableSpec
from tabular_ml.plans.buyers import BUYERS, buyers_at, lapsed_buyer_scores
from tests.conftest import normalized

# Reference SQL: the buyers, their label and their inputs.
BUYERS_SQL = """
SELECT c_custkey, c_mktsegment, coalesce(c_acctbal, 0), count(*) FILTER (before) AS n,
       sum(coalesce(o_totalprice, 0)) FILTER (before),
       floor(epoch(TIMESTAMP '2000-08-01' - max(o_orderdate) FILTER (before)) / 86400), bool_and(before)
FROM customer JOIN (SELECT *, o_orderdate < TIMESTAMP '2000-08-01' AS before FROM orders) ON o_custkey = c_custkey
WHERE o_orderdate IS NOT NULL GROUP BY c_custkey, c_mktsegment, c_acctbal HAVING n > 0"""


def test_buyers_at_an_instant(spark):
    day = datetime
    orders = spark.createDataFrame([
        (1, day(2000, 7, 31, 23), 5.0), (1, day(2000, 7, 1), None), (1, None, 9.0),
        (2, day(2000, 7, 30, 12), 1.0), (2, day(2000, 8, 1), 1.0),
        (3, day(2000, 8, 2), 1.0), (None, day(2000, 1, 1), 1.0), (9, day(2000, 1, 1), 1.0)],
        "o_custkey long, o_orderdate timestamp_ntz, o_totalprice double")
    customers = spark.createDataFrame([(k, None, float("nan")) for k in (1, 2, 3, 4)],
                                      "c_custkey long, c_mktsegment string, c_acctbal double")
    found = buyers_at(customers, orders, "2000-08-01 00:00:00").drop("c_mktsegment", "c_acctbal").collect()
    assert sorted(map(tuple, found)) == [(1, 2, 5.0, 0, True), (2, 1, 1.0, 1, False)]


def test_scores_follow_the_labels_not_the_names(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    tables = [spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("customer", "orders")]
    buyers = buyers_at(*tables, "2000-08-01 00:00:00")
    for t in ("customer", "orders"):
        duckdb.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    want = duckdb.execute(BUYERS_SQL).fetchall()
    assert normalized(buyers.na.fill(0.0, ["c_acctbal"]).collect()) == normalized(want)

    scores = {r["c_custkey"]: tuple(r)[1:] for r in lapsed_buyer_scores(spark, data_dir).collect()}
    assert {k: s[1] for k, s in scores.items()} == {r[0]: float(r[6]) for r in want}
    # An unregularized model with intercept predicts as many lapsed buyers as there are.
    train = [s for s in scores.values() if s[0] == "train"]
    assert abs(sum(s[2] - s[1] for s in train)) < 0.01 * len(train)

    names = {"c_custkey": "the key", "c_mktsegment": "a.b", "c_acctbal": "x`y", "order_count": "label", "spend": "features",
             "idle_days": "probability", "lapsed": "key"}
    other = TableSpec(names[BUYERS.key], [names[c] for c in BUYERS.text_columns], [names[c] for c in BUYERS.numeric_columns],
                      names[BUYERS.target], True, {names[c]: v for c, v in BUYERS.fill_values.items()})
    rows = other.standard(buyers.toDF(*[names[c] for c in buyers.columns])).persist()
    again = {r["the key"]: r["probability"] for r in other.score(other.fit(rows), rows).collect()}
    assert again.keys() == scores.keys() and all(abs(again[k] - s[2]) < 1e-6 for k, s in scores.items())
