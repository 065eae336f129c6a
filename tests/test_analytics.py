"""Graph components, steady state and the risk model, checked against brute force and held-out data."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlake.operators.graph import loan_customer_components
from loanlake.operators.markov import steady_state
from loanlake.operators.model import fit_default_model
from loanlake.operators import history
from loanlake.plans import analytics
from loanlake.plans.common import silver_events


def union_find_components(pairs, loans):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for loan, customer in pairs:
        a, b = find(("L", loan)), find(("C", customer))
        if a != b:
            parent[a] = b
    for loan in loans:
        find(("L", loan))
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        ls = sorted(n[1] for n in members if n[0] == "L")
        cs = {n[1] for n in members if n[0] == "C"}
        for loan in ls:
            out[loan] = (ls[0], len(ls), len(cs))
    return out


def test_components_match_union_find(spark):
    # Made-up ids: a chain L1-C1-L2-C2-L3, a pair, a loan only seen without a customer,
    # and a customer id equal to a loan id text (distinct node kinds).
    rows = [("L3", "C2"), ("L1", "C1"), ("L2", "C1"), ("L2", "C2"), ("L9", "L1"), ("L7", None),
            (None, "C5"), ("L1", "C1"), ("L5", "X")]
    df = spark.createDataFrame(rows, "loan_id string, customer_id string")
    got = {r["loan_id"]: (r["component"], r["component_loans"], r["component_customers"])
           for r in loan_customer_components(df).collect()}
    pairs = [(a, b) for a, b in rows if a is not None and b is not None]
    loans = {a for a, _ in rows if a is not None}
    assert got == union_find_components(pairs, loans)


def test_components_on_tables(spark, sf001):
    got = analytics.customer_loan_components(spark, sf001)
    events = spark.read.parquet(f"{sf001}/loan_events.parquet").select("loan_id", "customer_id").distinct().collect()
    pairs = [(r[0], r[1]) for r in events if r[0] is not None and r[1] is not None]
    loans = {r[0] for r in events if r[0] is not None}
    expected = union_find_components(pairs, loans)
    assert {r[0]: (r[1], r[2], r[3]) for r in got.collect()} == expected


def test_steady_state_sums_to_one(spark, sf001):
    shares = analytics.delinquency_steady_state(spark, sf001).collect()
    assert sum(r["share"] for r in shares) == pytest.approx(1.0)
    assert all(r["share"] >= 0 for r in shares)


def test_steady_state_absorbing(spark):
    rates = spark.createDataFrame(
        [("a", "a", 0.5), ("a", "b", 0.5)], "from_bucket string, to_bucket string, share double"
    )
    got = {r["bucket"]: r["share"] for r in steady_state(spark, rates).collect()}
    assert got == pytest.approx({"a": 0.0, "b": 1.0}, abs=1e-9)


def test_roll_rate_shares(spark, sf001):
    rates = history.roll_rates(history.month_end_state(silver_events(spark, sf001)))
    per = rates.groupBy("from_bucket").agg(F.sum("share").alias("s")).collect()
    assert all(r["s"] == pytest.approx(1.0) for r in per)


def test_risk_model_beats_chance_on_held_out_months(spark, sf001):
    fitted = fit_default_model(analytics.default_risk_panel(spark, sf001))
    assert fitted.holdout_rows > 0 and fitted.holdout_auc is not None
    assert fitted.holdout_auc > 0.75
    scored = analytics.default_risk_model(spark, sf001)
    probs = [r["pd_next_month"] for r in scored.collect()]
    assert probs and all(0.0 <= p <= 1.0 for p in probs)
