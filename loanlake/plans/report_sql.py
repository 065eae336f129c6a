"""Expected-result SQL (DuckDB) for the quality and report jobs in :mod:`loanlake.plans.report`."""

from loanlake.plans.sql_common import CURRENT_STATE_CTE, SILVER_EVENTS_CTE, WS

DUPLICATE_EVENT_IDS_SQL = f"""WITH {SILVER_EVENTS_CTE}
SELECT count(*) AS rows, count(DISTINCT (event_id,)) AS distinct_event_ids,
  count(*) - count(DISTINCT (event_id,)) AS duplicate_ids FROM silver"""

RULE_VIOLATION_COUNTS_SQL = f"""WITH {SILVER_EVENTS_CTE}
SELECT 'negative_days_past_due' AS rule, count(*) FILTER (WHERE days_past_due < 0) AS violations FROM silver
UNION ALL SELECT 'negative_balance', count(*) FILTER (WHERE outstanding_balance < 0) FROM silver
UNION ALL SELECT 'interest_rate_out_of_range', count(*) FILTER (WHERE interest_rate < 0 OR interest_rate > 1) FROM silver"""

CRITICAL_NULL_RATES_SQL = f"""WITH {SILVER_EVENTS_CTE},
n AS (SELECT count(*) AS total, count(*) FILTER (WHERE loan_id IS NULL) AS a,
  count(*) FILTER (WHERE customer_id IS NULL) AS b, count(*) FILTER (WHERE event_time IS NULL) AS c FROM silver)
SELECT 'loan_id' AS column_name, a AS null_rows, coalesce(round_even(100.0 * a / nullif(total, 0), 2), 0.0) AS null_pct FROM n
UNION ALL SELECT 'customer_id', b, coalesce(round_even(100.0 * b / nullif(total, 0), 2), 0.0) FROM n
UNION ALL SELECT 'event_time', c, coalesce(round_even(100.0 * c / nullif(total, 0), 2), 0.0) FROM n"""

QUALITY_BREAKDOWN_SQL = f"""WITH {SILVER_EVENTS_CTE},
q AS (SELECT count(*) AS rows, count(*) - count(DISTINCT (event_id,)) AS dup FROM silver)
SELECT 'valid' AS bucket, rows - dup AS rows FROM q
UNION ALL SELECT 'quarantined', 0 FROM q
UNION ALL SELECT 'duplicate', dup FROM q"""

INGEST_ACTIVITY_BY_DATE_SQL = """SELECT ingest_date, count(DISTINCT source_file) AS files, count(*) AS rows,
  count(DISTINCT loan_id) AS loans,
  count(*) FILTER (WHERE event_time < ingest_timestamp - INTERVAL 30 DAY) AS late_rows,
  min(ingest_timestamp) AS first_ingest, max(ingest_timestamp) AS last_ingest
FROM loan_events GROUP BY ingest_date"""

LAYER_ROW_COUNTS_SQL = f"""WITH {CURRENT_STATE_CTE},
cohorts AS (SELECT DISTINCT cohort_month, macro_region, risk_segment FROM enriched)
SELECT 'bronze' AS layer, (SELECT count(*) FROM loan_events) AS rows
UNION ALL SELECT 'silver', (SELECT count(*) FROM silver)
UNION ALL SELECT 'quarantine', 0
UNION ALL SELECT 'gold_cohort', (SELECT count(*) FROM cohorts)
UNION ALL SELECT 'gold_current', (SELECT count(*) FROM current_state)"""

REGION_MATCH_AUDIT_SQL = f"""WITH {SILVER_EVENTS_CTE},
dim AS (SELECT region, count(DISTINCT (macro_region, risk_segment)) AS dimension_rows FROM region_reference GROUP BY region)
SELECT s.region, count(*) AS events, coalesce(max(d.dimension_rows), 0) AS dimension_rows
FROM silver s LEFT JOIN dim d ON s.region = d.region GROUP BY s.region"""

QUALITY_BY_SOURCE_FILE_SQL = f"""WITH dim AS (SELECT DISTINCT region FROM region_reference),
flagged AS (SELECT e.*, d.region IS NULL AS unmatched FROM loan_events e
  LEFT JOIN dim d ON trim(e.region, {WS}) = d.region),
per_file AS (SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE days_past_due < 0) AS negative_dpd,
  count(*) FILTER (WHERE outstanding_balance < 0) AS negative_balance,
  count(*) FILTER (WHERE interest_rate < 0 OR interest_rate > 1) AS rate_out_of_range,
  count(*) FILTER (WHERE loan_id IS NULL) AS null_loan_id,
  count(*) FILTER (WHERE unmatched) AS unmatched_region
  FROM flagged GROUP BY source_file),
distinct_rows AS (SELECT source_file, count(*) AS d FROM (SELECT DISTINCT * FROM loan_events) GROUP BY source_file)
SELECT p.source_file, rows, rows - d AS exact_copies, negative_dpd, negative_balance, rate_out_of_range,
  null_loan_id, unmatched_region FROM per_file p JOIN distinct_rows USING (source_file)"""

NULL_RATES_ALL_COLUMNS_COLUMNS = (
    "event_id", "loan_id", "customer_id", "event_time", "region", "principal_amount",
    "installment_amount", "outstanding_balance", "interest_rate", "days_past_due", "term_months",
    "event_type", "notes", "ingest_timestamp", "ingest_date", "source_system", "ingest_type", "source_file",
)

NULL_RATES_ALL_COLUMNS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in ("principal_amount", "installment_amount", "outstanding_balance", "interest_rate") else "")
    + f") AS null_rows, coalesce(round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in ("principal_amount", "installment_amount", "outstanding_balance", "interest_rate") else "")
    + ") / nullif(count(*), 0), 2), 0.0) AS null_pct FROM loan_events"
    for c in NULL_RATES_ALL_COLUMNS_COLUMNS
)
