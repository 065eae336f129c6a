"""Expected-result SQL (DuckDB) for the Silver and sheet jobs in :mod:`loanlake.plans.silver`."""

from loanlake.plans.sql_common import WS

BUSINESS = (
    "event_id, loan_id, customer_id, event_time, region, principal_amount, installment_amount, "
    "outstanding_balance, interest_rate, days_past_due, term_months, event_type, notes"
)

DEDUP_BUSINESS_ROWS_SQL = f"""SELECT {BUSINESS}, count(*) AS deliveries,
  min(ingest_timestamp) AS first_ingest_timestamp,
  arg_min(source_file, (ingest_timestamp, source_file)) AS first_source_file
FROM loan_events GROUP BY ALL"""

CROSS_FILE_REDELIVERIES_SQL = f"""SELECT {BUSINESS}, count(DISTINCT source_file) AS files, count(*) AS rows,
  min(ingest_timestamp) AS first_ingest, max(ingest_timestamp) AS last_ingest
FROM loan_events GROUP BY ALL HAVING count(DISTINCT source_file) >= 2"""

CONFLICTING_EVENT_IDS_SQL = f"""WITH v AS (SELECT event_id, count(*) AS versions, sum(n) AS rows FROM (
    SELECT {BUSINESS}, count(*) AS n FROM loan_events WHERE event_id IS NOT NULL GROUP BY ALL)
  GROUP BY event_id HAVING count(*) >= 2)
SELECT v.event_id, v.versions, v.rows, count(DISTINCT e.loan_id) AS loans, count(DISTINCT e.source_file) AS files
FROM v JOIN loan_events e USING (event_id) GROUP BY ALL"""


def _missing(c: str) -> str:
    return f"coalesce(trim(CAST({c} AS VARCHAR), {WS}) IN ('', 'nan', 'None'), true)"


_EVENT_BUSINESS_EMPTY = " AND ".join(_missing(c) for c in BUSINESS.split(", "))


def _clean(c: str) -> str:
    return f"nullif(trim({c}, {WS}), 'nan')"


REFINE_ROW_RECONCILIATION_SQL = f"""WITH t AS (
  SELECT source_file AS file, NOT ({_EVENT_BUSINESS_EMPTY}) AS keep, event_id, {_clean('loan_id')} AS loan_id,
    {_clean('customer_id')} AS customer_id, event_time, {_clean('region')} AS region, principal_amount,
    installment_amount, outstanding_balance, interest_rate, days_past_due, term_months,
    {_clean('event_type')} AS event_type, {_clean('notes')} AS notes, ingest_timestamp, ingest_date,
    {_clean('source_system')} AS source_system, {_clean('ingest_type')} AS ingest_type,
    {_clean('source_file')} AS source_file
  FROM loan_events),
g AS (SELECT *, count(*) AS n FROM t GROUP BY ALL)
SELECT file AS source_file, sum(n) AS bronze_rows, coalesce(sum(n) FILTER (WHERE NOT keep), 0) AS empty_rows,
  coalesce(sum(n - 1) FILTER (WHERE keep), 0) AS duplicate_rows, count(*) FILTER (WHERE keep) AS silver_rows
FROM g GROUP BY file"""

SHEET_COLUMNS = (
    "loan_id", "cust_no", "amt_due", "paid_amount", "fecha_pago", "due_date", "opened",
    "branch_code", "status", "autopay", "comments", "time_zone", "empty_col",
)

_SHEET_EMPTY = " AND ".join(_missing(c) for c in SHEET_COLUMNS)

COLLECTION_STATUS_COUNTS_SQL = f"""WITH rows_ AS (SELECT DISTINCT * FROM collection_sheet WHERE NOT ({_SHEET_EMPTY}))
SELECT CASE WHEN regexp_matches(trim(due_date, {WS}), '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}$')
    THEN strftime(try_strptime(trim(due_date, {WS}), '%Y-%m-%d'), '%Y-%m') END AS due_month,
  nullif(upper(trim(status, {WS})), '') AS status, count(*) AS rows,
  count(DISTINCT nullif(trim(loan_id, {WS}), '')) AS loans
FROM rows_ GROUP BY ALL"""

ORPHAN_SHEET_LOANS_SQL = f"""WITH s AS (SELECT trim(loan_id, {WS}) AS loan_id, count(*) AS sheet_rows FROM collection_sheet
  WHERE loan_id IS NOT NULL AND trim(loan_id, {WS}) <> '' GROUP BY 1),
e AS (SELECT loan_id, count(*) AS events FROM loan_events WHERE loan_id IS NOT NULL GROUP BY 1)
SELECT s.loan_id, sheet_rows, coalesce(events, 0) AS events, coalesce(events, 0) = 0 AS orphan
FROM s LEFT JOIN e USING (loan_id)"""
