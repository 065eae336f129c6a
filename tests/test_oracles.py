"""Every job with expected-result SQL matches DuckDB running that SQL over the same tables."""

import os

import pytest

from loanlake.plans import gold, gold_sql, history, history_sql, landing, landing_sql, portfolio, portfolio_sql
from loanlake.plans import report, report_sql, reported, reported_sql, silver, silver_sql
from tests.oracle import compare, duckdb_rows

CASES = {
    "gold_enriched_events": (gold.gold_enriched_events, gold_sql.ENRICHED_EVENTS_SQL),
    "loan_cohort_metrics": (gold.loan_cohort_metrics, gold_sql.COHORT_METRICS_SQL),
    "loan_current_state": (gold.loan_current_state, gold_sql.CURRENT_STATE_SQL),
    "risk_trend": (gold.risk_trend_job, gold_sql.RISK_TREND_SQL),
    "cohort_metrics_by_region": (gold.cohort_metrics_by_region, gold_sql.COHORT_METRICS_BY_REGION_SQL),
    "current_state_by_segment": (gold.current_state_by_segment, gold_sql.CURRENT_STATE_BY_SEGMENT_SQL),
    "top_regions_by_risk": (gold.top_regions_by_risk, gold_sql.TOP_REGIONS_BY_RISK_SQL),
    "region_dimension_latest": (gold.region_dimension_latest, gold_sql.REGION_DIMENSION_LATEST_SQL),
    "region_dimension_changes": (gold.region_dimension_changes, gold_sql.REGION_DIMENSION_CHANGES_SQL),
    "portfolio_snapshot_asof": (history.portfolio_snapshot_asof, history_sql.PORTFOLIO_SNAPSHOT_ASOF_SQL),
    "month_end_loan_state": (history.month_end_loan_state, history_sql.MONTH_END_LOAN_STATE_SQL),
    "loan_level_default_rate_by_month": (history.loan_level_default_rate_by_month, history_sql.LOAN_LEVEL_DEFAULT_RATE_SQL),
    "delinquency_bucket_distribution": (history.delinquency_bucket_distribution, history_sql.DELINQUENCY_DISTRIBUTION_SQL),
    "roll_rate_matrix": (history.roll_rate_matrix, history_sql.ROLL_RATE_MATRIX_SQL),
    "vintage_default_curves": (history.vintage_default_curves, history_sql.VINTAGE_CURVES_SQL),
    "first_default_event": (history.first_default_event, history_sql.FIRST_DEFAULT_EVENT_SQL),
    "cured_loans": (history.cured_loans, history_sql.CURED_LOANS_SQL),
    "customer_exposure": (history.customer_exposure, history_sql.CUSTOMER_EXPOSURE_SQL),
    "top_loans_by_balance": (history.top_loans_by_balance, history_sql.TOP_LOANS_BY_BALANCE_SQL),
    "rule_violations_by_month": (history.rule_violations_by_month, history_sql.RULE_VIOLATIONS_BY_MONTH_SQL),
    "late_arriving_events": (history.late_arriving_events, history_sql.LATE_ARRIVING_EVENTS_SQL),
    "duplicate_event_ids": (report.duplicate_event_ids, report_sql.DUPLICATE_EVENT_IDS_SQL),
    "rule_violation_counts": (report.rule_violation_counts, report_sql.RULE_VIOLATION_COUNTS_SQL),
    "critical_null_rates": (report.critical_null_rates, report_sql.CRITICAL_NULL_RATES_SQL),
    "quality_breakdown": (report.quality_breakdown, report_sql.QUALITY_BREAKDOWN_SQL),
    "null_rates_all_columns": (report.null_rates_all_columns, report_sql.NULL_RATES_ALL_COLUMNS_SQL),
    "ingest_activity_by_date": (report.ingest_activity_by_date, report_sql.INGEST_ACTIVITY_BY_DATE_SQL),
    "layer_row_counts": (report.layer_row_counts, report_sql.LAYER_ROW_COUNTS_SQL),
    "region_match_audit": (report.region_match_audit, report_sql.REGION_MATCH_AUDIT_SQL),
    "quality_by_source_file": (report.quality_by_source_file, report_sql.QUALITY_BY_SOURCE_FILE_SQL),
    "dedup_business_rows": (silver.dedup_business_rows, silver_sql.DEDUP_BUSINESS_ROWS_SQL),
    "cross_file_redeliveries": (silver.cross_file_redeliveries, silver_sql.CROSS_FILE_REDELIVERIES_SQL),
    "conflicting_event_ids": (silver.conflicting_event_ids, silver_sql.CONFLICTING_EVENT_IDS_SQL),
    "refine_row_reconciliation": (silver.refine_row_reconciliation, silver_sql.REFINE_ROW_RECONCILIATION_SQL),
    "collection_status_counts": (silver.collection_status_counts, silver_sql.COLLECTION_STATUS_COUNTS_SQL),
    "orphan_sheet_loans": (silver.orphan_sheet_loans, silver_sql.ORPHAN_SHEET_LOANS_SQL),
    "payment_reconciliation": (portfolio.payment_reconciliation, portfolio_sql.PAYMENT_RECONCILIATION_SQL),
    "delinquency_spells": (portfolio.delinquency_spells, portfolio_sql.DELINQUENCY_SPELLS_SQL),
    "portfolio_roll_forward": (portfolio.portfolio_roll_forward, portfolio_sql.PORTFOLIO_ROLL_FORWARD_SQL),
    "customer_concentration": (
        lambda spark, folder: portfolio.exposure_concentration(spark, folder).where("holder_type = 'customer'"),
        portfolio_sql.CUSTOMER_CONCENTRATION_SQL,
    ),
    "collections_worklist": (portfolio.collections_worklist, portfolio_sql.COLLECTIONS_WORKLIST_SQL),
    "loan_state_history": (reported.loan_state_history, reported_sql.LOAN_STATE_HISTORY_SQL),
    "cohort_restatements": (reported.cohort_restatements, reported_sql.COHORT_RESTATEMENTS_SQL),
    "feed_drift_by_month": (reported.feed_drift_by_month, reported_sql.FEED_DRIFT_SQL),
    "landing_header_drift": (landing.landing_header_drift, landing_sql.LANDING_HEADER_DRIFT_SQL),
    "landing_line_defects": (landing.landing_line_defects, landing_sql.LANDING_LINE_DEFECTS_SQL),
}


def _folders(data_root):
    out = [f"{data_root}/sf0.01"]
    odd = os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if os.path.isdir(f"{data_root}/odd"):
        out.append(f"{data_root}/odd")
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_expected_result_sql(spark, data_root, name):
    job, sql = CASES[name]
    for folder in _folders(data_root):
        df = job(spark, folder)
        got = [tuple(r) for r in df.collect()]
        expected = duckdb_rows(folder, sql, df.columns)
        ok, message = compare(got, expected)
        assert ok, f"{name} at {folder}: {message}"
