"""Stated laws of the jobs, checked on the generated tables."""

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from loanlake.operators.quality import with_quarantine_reasons
from loanlake.plans import gold, silver
from loanlake.plans.common import silver_events

REASON_ORDER = [
    "negative_days_past_due", "negative_balance", "interest_rate_out_of_range",
    "missing_loan_id", "missing_customer_id", "missing_event_time",
]


def test_quarantine_reasons_are_ordered_and_partition_silver(spark, sf001):
    flagged = with_quarantine_reasons(silver_events(spark, sf001))
    rows = flagged.select("reasons", "quarantined", "days_past_due", "loan_id").collect()
    assert len(rows) == silver_events(spark, sf001).count()
    for r in rows:
        assert r["reasons"] == sorted(r["reasons"], key=REASON_ORDER.index)
        assert r["quarantined"] == bool(r["reasons"])
        assert ("missing_loan_id" in r["reasons"]) == (r["loan_id"] is None)
        dpd = r["days_past_due"]
        assert ("negative_days_past_due" in r["reasons"]) == (dpd is not None and dpd < 0)


def test_region_resolution_ignores_case_spaces_and_accent_forms(spark, sf001):
    out = gold.region_text_resolution(spark, sf001).collect()
    dims = {r[0] for r in spark.read.parquet(f"{sf001}/region_reference.parquet").select("region").collect()}
    canon = {unicodedata.normalize("NFC", d).upper(): d for d in dims}
    for r in out:
        if r["region"] is None:
            assert r["resolved_region"] is None
            continue
        key = unicodedata.normalize("NFC", r["region"].strip()).upper()
        assert r["resolved_region"] == canon.get(key)
    assert any(r["resolved_region"] and r["region"] != r["resolved_region"] for r in out)


def test_sketch_error_bounds(spark, sf001):
    approx = gold.approx_loans_per_cohort(spark, sf001)
    exact = gold.cohort_mart(gold.enriched_events(spark, sf001))
    keys = ["cohort_month", "macro_region", "risk_segment"]
    joined = approx.join(exact, [approx[k].eqNullSafe(exact[k]) for k in keys]).select("loans_approx", "loans").collect()
    assert len(joined) == exact.count()
    errors = []
    for r in joined:
        if r["loans"] <= 100:
            assert r["loans_approx"] == r["loans"]
        errors.append(abs(r["loans_approx"] - r["loans"]) / max(r["loans"], 1))
    assert max(errors) <= 0.15
    assert sorted(errors)[int(0.95 * (len(errors) - 1))] <= 0.05


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {r["macro_region"]: r for r in gold.approx_dpd_quantiles(spark, sf001).collect()}
    enriched = gold.enriched_events(spark, sf001).where(F.col("days_past_due").isNotNull())
    values = {}
    for r in enriched.select("macro_region", "days_past_due").collect():
        values.setdefault(r[0], []).append(r[1])
    for region, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[region]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[region][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, f"{col} of {region} is not a value of the group"
            assert min(abs(rank - q * n) for rank in ranks) <= max(0.01 * n, 1)


def test_region_dimension_changes_shape(spark, sf001):
    rows = gold.region_dimension_changes(spark, sf001).collect()
    assert len(rows) == 15
    assert sum(1 for r in rows if r["loads"] == 1) == 1
    assert sum(1 for r in rows if r["versions"] == 2) == 1
    latest = gold.region_dimension_latest(spark, sf001)
    assert latest.count() == latest.select("region").distinct().count() == 15


def test_refined_sheet_types(spark, sf001):
    assert dict(silver.refined_sheet(spark, sf001).dtypes) == {
        "loan_id": "string", "cust_no": "string", "amt_due": "double", "paid_amount": "double",
        "fecha_pago": "timestamp_ntz", "due_date": "timestamp_ntz", "opened": "timestamp_ntz",
        "branch_code": "string", "status": "string", "autopay": "boolean", "comments": "string",
        "time_zone": "string",
    }


def test_collection_effectiveness_share(spark, sf001):
    for r in silver.collection_effectiveness(spark, sf001).collect():
        if r["amount_due"] == 0:
            assert r["paid_share"] is None
        else:
            assert math.isclose(r["paid_share"], r["amount_paid"] / r["amount_due"])


def test_collection_payment_lag_matches_brute_force(spark, sf001):
    sheet = silver.refined_sheet(spark, sf001).select("due_date", "fecha_pago").collect()
    groups = {}
    for r in sheet:
        if r["due_date"] is None or r["fecha_pago"] is None:
            continue
        lag = math.floor((r["fecha_pago"] - r["due_date"]).total_seconds() / 86400)
        groups.setdefault(r["due_date"].strftime("%Y-%m"), []).append(lag)
    got = {r["due_month"]: r for r in silver.collection_payment_lag(spark, sf001).collect()}
    assert set(got) == set(groups)
    for month, lags in groups.items():
        r = got[month]
        assert r["paid_rows"] == len(lags)
        assert r["avg_lag_days"] == pytest.approx(sum(lags) / len(lags))
        assert r["late_share"] == pytest.approx(sum(1 for x in lags if x > 0) / len(lags))
        ordered = sorted(lags)
        ranks = [i + 1 for i, x in enumerate(ordered) if x == r["median_lag_days"]]
        assert ranks and min(abs(k - 0.5 * len(lags)) for k in ranks) <= max(0.01 * len(lags), 1)


def test_unmatched_region_events_are_the_gold_events_without_class(spark, sf001):
    from loanlake.plans import report

    audit = report.region_match_audit(spark, sf001)
    unmatched = audit.where("dimension_rows = 0").agg(F.sum("events")).first()[0] or 0
    enriched = gold.enriched_events(spark, sf001)
    assert enriched.where(F.col("macro_region").isNull()).count() == unmatched
