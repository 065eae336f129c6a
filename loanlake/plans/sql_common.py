"""Shared pieces of the expected-result SQL (DuckDB dialect) that tests compare the jobs with.

The SQL states each result declaratively over the raw tables registered as
views under their own names; it is a test oracle, not part of any job.
"""

from __future__ import annotations

from loanlake.functions.text import UNICODE_WHITESPACE

# A SQL string literal holding every outer white-space character that cleaning strips.
WS = "'" + UNICODE_WHITESPACE + "'"


def _clean(c: str) -> str:
    return f"nullif(trim({c}, {WS}), 'nan')"


# Silver loan events: text stripped, exact 'nan' made null, rows equal in all columns kept once.
SILVER_EVENTS_CTE = f"""silver AS (
  SELECT DISTINCT event_id, {_clean('loan_id')} AS loan_id, {_clean('customer_id')} AS customer_id,
    event_time, {_clean('region')} AS region, principal_amount, installment_amount,
    outstanding_balance, interest_rate, days_past_due, term_months,
    {_clean('event_type')} AS event_type, {_clean('notes')} AS notes, ingest_timestamp, ingest_date,
    {_clean('source_system')} AS source_system, {_clean('ingest_type')} AS ingest_type,
    {_clean('source_file')} AS source_file
  FROM loan_events)"""

# The deterministic tiebreak after the ordering keys: remaining event columns, non-null first.
_TIE = ("customer_id", "region", "principal_amount", "installment_amount", "outstanding_balance",
        "interest_rate", "days_past_due", "term_months", "event_type", "notes")
TIEBREAK_DESC_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in _TIE)
TIEBREAK_ASC_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in _TIE)

# Enriched events: Silver events left-joined to distinct region classes, plus the risk fields.
ENRICHED_EVENTS_CTE = SILVER_EVENTS_CTE + f""",
classes AS (
  SELECT DISTINCT {_clean('region')} AS region, {_clean('macro_region')} AS macro_region,
    {_clean('risk_segment')} AS risk_segment
  FROM region_reference),
enriched AS (
  SELECT s.*, c.macro_region, c.risk_segment,
    strftime(s.event_time, '%Y-%m') AS cohort_month,
    coalesce(s.days_past_due > 30, false) AS is_in_default,
    CASE WHEN coalesce(s.days_past_due > 30, false) THEN s.outstanding_balance ELSE 0.0 END AS balance_at_risk
  FROM silver s LEFT JOIN classes c ON s.region = c.region)"""

# Cohort mart over the enriched events.
COHORT_CTE = ENRICHED_EVENTS_CTE + """,
cohorts AS (
  SELECT cohort_month, macro_region, risk_segment,
    count(DISTINCT loan_id) AS loans,
    coalesce(sum(outstanding_balance), 0.0) AS total_balance,
    coalesce(sum(balance_at_risk), 0.0) AS balance_at_risk,
    avg(days_past_due) AS avg_dpd,
    avg(CAST(is_in_default AS INTEGER)) AS default_rate
  FROM enriched GROUP BY ALL)"""

# Current-state mart: the latest enriched row per loan.
CURRENT_STATE_CTE = ENRICHED_EVENTS_CTE + """,
current_state AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC NULLS FIRST,
      event_id DESC NULLS LAST, ingest_timestamp DESC NULLS LAST, source_file DESC NULLS LAST,
      risk_segment ASC NULLS LAST, """ + TIEBREAK_DESC_SQL + """) AS rn
    FROM enriched) WHERE rn = 1)"""

# Latest Silver event per non-null loan (a null time counts as latest).
CURRENT_ROWS_CTE = SILVER_EVENTS_CTE + """,
current_rows AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC NULLS FIRST,
      event_id DESC NULLS LAST, ingest_timestamp DESC NULLS LAST, source_file DESC NULLS LAST, """ + TIEBREAK_DESC_SQL + """) AS rn
    FROM silver WHERE loan_id IS NOT NULL) WHERE rn = 1)"""

# Silver events that have both a loan and a time.
KNOWN_EVENTS_CTE = SILVER_EVENTS_CTE + """,
known AS (SELECT * FROM silver WHERE loan_id IS NOT NULL AND event_time IS NOT NULL)"""

# Delinquency bucket of days_past_due.
DPD_BUCKET_SQL = """CASE WHEN days_past_due IS NULL THEN 'unknown' WHEN days_past_due < 0 THEN 'negative'
  WHEN days_past_due = 0 THEN 'current' WHEN days_past_due <= 30 THEN '1-30'
  WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' ELSE '91+' END"""
