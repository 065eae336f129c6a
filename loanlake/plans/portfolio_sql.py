"""Expected results of the portfolio jobs (DuckDB)."""

from loanlake.plans.sql_common import SILVER_EVENTS_CTE, TIEBREAK_DESC_SQL, WS

_DATE = "coalesce(try_strptime(trim({0}, {1}), '%Y-%m-%d'), try_strptime(trim({0}, {1}), '%m/%d/%Y'))"

# Payments of the refined collections sheet: typed, equal rows once.
PAYMENTS_CTE = f"""sheet AS (
  SELECT DISTINCT trim(loan_id, {WS}) AS loan_id, trim(cust_no, {WS}) AS cust_no,
    try_cast(nullif(replace(trim(amt_due, {WS}), ',', ''), 'nan') AS DOUBLE) AS amt_due,
    try_cast(nullif(trim(paid_amount, {WS}), 'nan') AS DOUBLE) AS paid_amount,
    {_DATE.format('fecha_pago', WS)} AS fecha_pago, {_DATE.format('due_date', WS)} AS due_date,
    try_cast(trim(opened, {WS}) AS TIMESTAMP) AS opened, trim(branch_code, {WS}) AS branch_code,
    trim(status, {WS}) AS status, trim(autopay, {WS}) AS autopay,
    nullif(trim(comments, {WS}), 'nan') AS comments, trim(time_zone, {WS}) AS time_zone
  FROM collection_sheet),
payments AS (
  SELECT row_number() OVER () AS payment, loan_id, due_date, fecha_pago, paid_amount
  FROM sheet WHERE loan_id <> '' AND fecha_pago IS NOT NULL AND paid_amount > 0)"""

PAYMENT_RECONCILIATION_SQL = f"""WITH {SILVER_EVENTS_CTE}, {PAYMENTS_CTE},
ranked AS (
  SELECT p.*, s.event_id, s.event_time, date_diff('day', CAST(p.fecha_pago AS DATE), CAST(s.event_time AS DATE)) AS days_apart,
    row_number() OVER (PARTITION BY payment ORDER BY
      abs(date_diff('day', CAST(p.fecha_pago AS DATE), CAST(s.event_time AS DATE))), s.event_time, s.event_id NULLS LAST) AS place
  FROM payments p LEFT JOIN silver s ON s.loan_id = p.loan_id AND s.event_type = 'PAYMENT'
    AND abs(date_diff('day', CAST(p.fecha_pago AS DATE), CAST(s.event_time AS DATE))) <= 5)
SELECT loan_id, due_date, fecha_pago, paid_amount, event_id, event_time, days_apart FROM ranked WHERE place = 1"""

_ORDER = "event_time NULLS FIRST, event_id NULLS FIRST, ingest_timestamp NULLS FIRST, source_file NULLS FIRST"

DELINQUENCY_SPELLS_SQL = f"""WITH {SILVER_EVENTS_CTE},
rows_ AS (
  SELECT *, CASE WHEN days_past_due = 0 THEN 'current' WHEN days_past_due <= 30 THEN '1-30'
    WHEN days_past_due <= 60 THEN '31-60' WHEN days_past_due <= 90 THEN '61-90' ELSE '91+' END AS bucket
  FROM silver WHERE loan_id IS NOT NULL AND event_time IS NOT NULL AND days_past_due >= 0),
marked AS (
  SELECT *, CASE WHEN lag(bucket) OVER w = bucket THEN 0 ELSE 1 END AS starts, row_number() OVER w AS place FROM rows_
  WINDOW w AS (PARTITION BY loan_id ORDER BY {_ORDER}, days_past_due)),
numbered AS (SELECT *, sum(starts) OVER (PARTITION BY loan_id ORDER BY place) AS spell FROM marked),
spells AS (
  SELECT loan_id, spell, any_value(bucket) AS bucket, min(event_time) AS start_time, count(*) AS events,
    max(days_past_due) AS max_days_past_due
  FROM numbered GROUP BY loan_id, spell)
SELECT *, lead(start_time) OVER (PARTITION BY loan_id ORDER BY spell) AS end_time FROM spells"""

# Each loan's latest event with its region matched whatever its case, outer space or accent form.
RESOLVED_STATE_CTE = f"""{SILVER_EVENTS_CTE},
dimension AS (
  SELECT region, macro_region, risk_segment FROM region_reference
  QUALIFY row_number() OVER (PARTITION BY region ORDER BY ingest_timestamp DESC, source_file DESC) = 1),
state AS (
  SELECT s.*, d.region AS resolved_region, d.macro_region, d.risk_segment FROM (
    SELECT * FROM silver QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC NULLS FIRST,
      event_id DESC NULLS LAST, ingest_timestamp DESC NULLS LAST, source_file DESC NULLS LAST, {TIEBREAK_DESC_SQL}) = 1) s
  LEFT JOIN dimension d ON upper(nfc_normalize(s.region)) = upper(nfc_normalize(trim(d.region, {WS}))))"""

PORTFOLIO_ROLL_FORWARD_SQL = f"""WITH {RESOLVED_STATE_CTE},
moved AS (
  SELECT loan_id, event_type, date_trunc('month', event_time) AS month,
    CAST(outstanding_balance AS DECIMAL(30,6)) - coalesce(CAST(lag(outstanding_balance) OVER (PARTITION BY loan_id
      ORDER BY {_ORDER}, outstanding_balance NULLS FIRST, event_type NULLS FIRST) AS DECIMAL(30,6)), 0) AS by_
  FROM silver WHERE loan_id IS NOT NULL AND event_time IS NOT NULL AND outstanding_balance IS NOT NULL),
classed AS (SELECT m.*, s.macro_region, s.risk_segment FROM moved m JOIN state s USING (loan_id)),
months AS (
  SELECT macro_region, risk_segment, unnest(generate_series(min(month), (SELECT max(month) FROM moved), INTERVAL 1 MONTH)) AS month
  FROM classed GROUP BY macro_region, risk_segment),
sums AS (
  SELECT n.month, n.macro_region, n.risk_segment,
    coalesce(sum(by_) FILTER (event_type IN ('DISBURSEMENT', 'DRAWDOWN')), 0) AS disbursed,
    -coalesce(sum(by_) FILTER (event_type = 'PAYMENT'), 0) AS repaid,
    -coalesce(sum(by_) FILTER (event_type = 'WRITE_OFF'), 0) AS written_off,
    coalesce(sum(by_), 0) AS change
  FROM months n LEFT JOIN classed c ON c.month = n.month AND c.macro_region IS NOT DISTINCT FROM n.macro_region
    AND c.risk_segment IS NOT DISTINCT FROM n.risk_segment
  GROUP BY ALL),
closed AS (SELECT *, sum(change) OVER (PARTITION BY macro_region, risk_segment ORDER BY month) AS closing FROM sums)
SELECT strftime(month, '%Y-%m') AS cohort_month, macro_region, risk_segment,
  CAST(round(closing - change, 2) AS DOUBLE) AS opening, CAST(round(disbursed, 2) AS DOUBLE) AS disbursed,
  CAST(round(repaid, 2) AS DOUBLE) AS repaid, CAST(round(written_off, 2) AS DOUBLE) AS written_off,
  CAST(round(change - disbursed + repaid + written_off, 2) AS DOUBLE) AS other, CAST(round(closing, 2) AS DOUBLE) AS closing
FROM closed"""

# Holders are customers here; connected groups need a loop that SQL of this kind doesn't have.
CUSTOMER_CONCENTRATION_SQL = f"""WITH {RESOLVED_STATE_CTE},
loans AS (
  SELECT coalesce('customer ' || customer_id, 'loan ' || loan_id) AS holder, resolved_region, outstanding_balance AS balance
  FROM state WHERE loan_id IS NOT NULL AND outstanding_balance > 0),
scoped AS (
  SELECT 'book' AS scope, NULL AS region, holder, balance FROM loans
  UNION ALL SELECT 'region', resolved_region, holder, balance FROM loans),
held AS (SELECT scope, region, holder, sum(balance) AS balance FROM scoped GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY scope, region ORDER BY balance DESC) AS place FROM held)
SELECT 'customer' AS holder_type, scope, region, count(*) AS holders, round(sum(balance), 2) AS balance,
  sum(balance) FILTER (place <= 10) / sum(balance) AS top10_share, sum(balance * balance) / sum(balance) ^ 2 AS herfindahl
FROM ranked GROUP BY scope, region"""

COLLECTIONS_WORKLIST_SQL = f"""WITH {RESOLVED_STATE_CTE}, {PAYMENTS_CTE},
exposure AS (
  SELECT customer_id, coalesce(sum(outstanding_balance), 0) AS customer_balance
  FROM state WHERE loan_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id),
open_ AS (
  SELECT loan_id, count(*) AS sheet_rows, max(fecha_pago) AS last_payment,
    CAST(round(sum(CAST(amt_due AS DECIMAL(30,6)) - CAST(coalesce(paid_amount, 0) AS DECIMAL(30,6))), 2) AS DOUBLE) AS amount_open,
    first(upper(status) ORDER BY due_date DESC NULLS LAST, opened DESC NULLS LAST, upper(status) NULLS LAST) AS last_status
  FROM sheet GROUP BY loan_id)
SELECT s.loan_id, resolved_region, customer_id, outstanding_balance, days_past_due, customer_balance,
  row_number() OVER (PARTITION BY resolved_region ORDER BY outstanding_balance DESC NULLS LAST, s.loan_id) AS priority,
  coalesce(sheet_rows, 0) AS sheet_rows, amount_open, last_payment, last_status
FROM state s LEFT JOIN exposure USING (customer_id) LEFT JOIN open_ o ON o.loan_id = s.loan_id
WHERE s.loan_id IS NOT NULL AND days_past_due > 30"""
