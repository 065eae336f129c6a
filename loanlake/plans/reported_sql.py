"""Expected results of the jobs that explain past reports (DuckDB)."""

from loanlake.plans.sql_common import SILVER_EVENTS_CTE

_STATE = "event_id, event_time, outstanding_balance, days_past_due"

LOAN_STATE_HISTORY_SQL = f"""WITH {SILVER_EVENTS_CTE},
moments AS (SELECT DISTINCT loan_id, ingest_timestamp AS valid_from FROM silver),
reported AS (
  SELECT m.loan_id, m.valid_from, s.event_id, s.event_time, s.outstanding_balance, s.days_past_due
  FROM moments m JOIN silver s ON s.loan_id IS NOT DISTINCT FROM m.loan_id AND s.ingest_timestamp <= m.valid_from
  QUALIFY row_number() OVER (PARTITION BY m.loan_id, m.valid_from ORDER BY s.event_time DESC NULLS FIRST,
    s.event_id DESC NULLS LAST, s.ingest_timestamp DESC, s.source_file DESC NULLS LAST,
    s.outstanding_balance DESC NULLS LAST, s.days_past_due DESC NULLS LAST) = 1),
changes AS (
  SELECT *, row({_STATE}) IS DISTINCT FROM lag(row({_STATE})) OVER w OR row_number() OVER w = 1 AS opens
  FROM reported WINDOW w AS (PARTITION BY loan_id ORDER BY valid_from))
SELECT loan_id, row_number() OVER w AS version, valid_from, lead(valid_from) OVER w AS valid_to, {_STATE}
FROM changes WHERE opens WINDOW w AS (PARTITION BY loan_id ORDER BY valid_from)"""

COHORT_RESTATEMENTS_SQL = f"""WITH {SILVER_EVENTS_CTE},
timed AS (
  SELECT *, date_trunc('month', event_time) AS cohort, date_trunc('month', ingest_date) AS month,
    CAST(outstanding_balance AS DECIMAL(30,6)) AS balance
  FROM silver WHERE event_time IS NOT NULL),
reports AS (
  SELECT cohort, unnest(generate_series(min(month), (SELECT max(month) FROM timed), INTERVAL 1 MONTH)) AS report
  FROM timed GROUP BY cohort)
SELECT strftime(r.cohort, '%Y-%m') AS cohort_month, strftime(report, '%Y-%m') AS report_month,
  count(DISTINCT loan_id) AS loans, CAST(round(coalesce(sum(balance), 0), 2) AS DOUBLE) AS total_balance,
  CAST(round(coalesce(sum(balance) FILTER (days_past_due > 30), 0), 2) AS DOUBLE) AS balance_at_risk,
  count(*) FILTER (days_past_due > 30) / count(*) AS default_rate,
  CAST(round(coalesce(sum(balance) FILTER (days_past_due > 30 AND month = report), 0), 2) AS DOUBLE) AS restated
FROM reports r JOIN timed t ON t.cohort = r.cohort AND t.month <= r.report GROUP BY r.cohort, report"""

_NUMBERS = ("principal_amount", "installment_amount", "outstanding_balance", "interest_rate", "days_past_due", "term_months")


def _cells(column: str) -> str:
    number = f"CASE WHEN isnan(CAST({column} AS DOUBLE)) THEN NULL ELSE CAST({column} AS DOUBLE) END" if column in _NUMBERS else "NULL"
    text = "NULL" if column in _NUMBERS else column
    return f"SELECT strftime(ingest_date, '%Y-%m') AS month, '{column}' AS column_name, {number} AS number, {text} AS text FROM loan_events"


FEED_DRIFT_SQL = f"""WITH cells AS ({' UNION ALL '.join(map(_cells, (*_NUMBERS, 'region', 'event_type')))}),
totals AS (
  SELECT month, column_name, count(*) AS rows_, count(*) FILTER (number IS NOT NULL OR text IS NOT NULL) AS known
  FROM cells GROUP BY ALL),
pairs AS (
  SELECT *, lag(month) OVER w AS earlier, lag(rows_) OVER w AS earlier_rows, lag(known) OVER w AS earlier_known
  FROM totals WINDOW w AS (PARTITION BY column_name ORDER BY month)),
shares AS (
  SELECT p.month, p.column_name, c.number, c.text, coalesce(count(*) FILTER (c.month = p.month) / nullif(any_value(p.known), 0), NULL)
    - count(*) FILTER (c.month = p.earlier) / nullif(any_value(p.earlier_known), 0) AS more
  FROM pairs p JOIN cells c ON c.column_name = p.column_name AND c.month IN (p.month, p.earlier)
  WHERE p.earlier IS NOT NULL AND (c.number IS NOT NULL OR c.text IS NOT NULL) GROUP BY ALL),
gaps AS (
  SELECT *, abs(sum(more) OVER (PARTITION BY month, column_name ORDER BY number)) AS gap FROM shares),
drifts AS (
  SELECT month, column_name, CASE WHEN bool_or(text IS NOT NULL) THEN sum(abs(more)) / 2 ELSE max(gap) END AS drift
  FROM gaps GROUP BY ALL)
SELECT p.month, p.column_name, rows_ AS "rows", 1 - known / rows_ AS null_share,
  1 - earlier_known / earlier_rows AS previous_null_share, drift
FROM pairs p LEFT JOIN drifts USING (month, column_name) WHERE earlier IS NOT NULL"""
