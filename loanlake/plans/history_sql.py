"""Expected-result SQL (DuckDB) for the event-history jobs in :mod:`loanlake.plans.history`."""

from loanlake.plans.sql_common import (
    CURRENT_ROWS_CTE, DPD_BUCKET_SQL, KNOWN_EVENTS_CTE, SILVER_EVENTS_CTE, TIEBREAK_ASC_SQL, TIEBREAK_DESC_SQL,
)

PORTFOLIO_SNAPSHOT_ASOF_SQL = f"""WITH {KNOWN_EVENTS_CTE}
SELECT loan_id, event_id, event_time, outstanding_balance, days_past_due,
  coalesce(days_past_due > 30, false) AS is_in_default FROM (
  SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC NULLS LAST,
    ingest_timestamp DESC, source_file DESC, {TIEBREAK_DESC_SQL}) AS rn
  FROM known WHERE event_time <= TIMESTAMP '2025-06-30 23:59:59.999999') WHERE rn = 1"""

MONTH_END_STATE_CTE = KNOWN_EVENTS_CTE + """,
month_end AS (
  SELECT loan_id, month, event_id, event_time, outstanding_balance, days_past_due FROM (
    SELECT *, strftime(event_time, '%Y-%m') AS month, row_number() OVER (
      PARTITION BY loan_id, strftime(event_time, '%Y-%m') ORDER BY event_time DESC, event_id DESC NULLS LAST,
      ingest_timestamp DESC, source_file DESC, """ + TIEBREAK_DESC_SQL + """) AS rn
    FROM known) WHERE rn = 1)"""

MONTH_END_LOAN_STATE_SQL = f"WITH {MONTH_END_STATE_CTE} SELECT * FROM month_end"

LOAN_LEVEL_DEFAULT_RATE_SQL = f"""WITH {KNOWN_EVENTS_CTE}
SELECT strftime(event_time, '%Y-%m') AS month, count(DISTINCT loan_id) AS loans,
  count(DISTINCT loan_id) FILTER (WHERE days_past_due > 30) AS loans_in_default,
  count(DISTINCT loan_id) FILTER (WHERE days_past_due > 30) / count(DISTINCT loan_id) AS default_rate
FROM known GROUP BY ALL"""

DELINQUENCY_DISTRIBUTION_SQL = f"""WITH {SILVER_EVENTS_CTE}
SELECT strftime(event_time, '%Y-%m') AS month, {DPD_BUCKET_SQL} AS bucket, count(*) AS events,
  count(DISTINCT loan_id) AS loans, coalesce(sum(outstanding_balance), 0.0) AS balance
FROM silver GROUP BY ALL"""

ROLL_RATE_MATRIX_SQL = f"""WITH {MONTH_END_STATE_CTE},
panel AS (SELECT loan_id, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS m,
  {DPD_BUCKET_SQL} AS bucket FROM month_end),
steps AS (SELECT a.bucket AS from_bucket, b.bucket AS to_bucket FROM panel a JOIN panel b
  ON a.loan_id = b.loan_id AND b.m = a.m + 1),
counts AS (SELECT from_bucket, to_bucket, count(*) AS transitions FROM steps GROUP BY ALL)
SELECT *, transitions / sum(transitions) OVER (PARTITION BY from_bucket) AS share FROM counts"""

VINTAGE_CURVES_SQL = f"""WITH {KNOWN_EVENTS_CTE},
ev AS (SELECT loan_id, year(event_time) * 12 + month(event_time) - 1 AS m, days_past_due FROM known),
loans AS (SELECT loan_id, min(m) AS v, min(m) FILTER (WHERE days_past_due > 30) AS d, max(m) AS l FROM ev GROUP BY loan_id),
vint AS (SELECT v, count(*) AS loans, max(l - v) AS max_mob FROM loans GROUP BY v),
grid AS (SELECT v, loans, unnest(range(0, max_mob + 1)) AS mob FROM vint)
SELECT printf('%04d-%02d', g.v // 12, g.v % 12 + 1) AS vintage, g.mob AS months_on_book, g.loans,
  (SELECT count(*) FROM loans x WHERE x.v = g.v AND x.d - x.v <= g.mob) AS defaulted,
  (SELECT count(*) FROM loans x WHERE x.v = g.v AND x.d - x.v <= g.mob) / g.loans AS cum_default_rate
FROM grid g"""

FIRST_DEFAULT_EVENT_SQL = f"""WITH {KNOWN_EVENTS_CTE},
first_seen AS (SELECT loan_id, min(event_time) AS t0 FROM known GROUP BY loan_id),
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY event_time,
  event_id ASC NULLS LAST, ingest_timestamp, source_file, {TIEBREAK_ASC_SQL}) AS rn FROM known WHERE days_past_due > 30) WHERE rn = 1)
SELECT fd.loan_id, event_id, event_time, days_past_due, outstanding_balance,
  CAST(floor((epoch_us(event_time) - epoch_us(t0)) / 86400000000) AS BIGINT) AS days_since_first_event
FROM fd JOIN first_seen USING (loan_id)"""

CURED_LOANS_SQL = f"""WITH {KNOWN_EVENTS_CTE},
fd AS (SELECT loan_id, min(event_time) AS first_default_time FROM known WHERE days_past_due > 30 GROUP BY loan_id),
fc AS (SELECT k.loan_id, fd.first_default_time, min(k.event_time) AS first_cure_time FROM known k JOIN fd USING (loan_id)
  WHERE k.event_time > fd.first_default_time AND k.days_past_due BETWEEN 0 AND 30 GROUP BY ALL)
SELECT fc.loan_id, fc.first_default_time, fc.first_cure_time,
  (SELECT count(*) FROM known k WHERE k.loan_id = fc.loan_id AND k.days_past_due > 30
     AND k.event_time <= fc.first_cure_time) AS events_in_default
FROM fc"""

CUSTOMER_EXPOSURE_SQL = f"""WITH {CURRENT_ROWS_CTE},
cur AS (SELECT customer_id, count(*) AS loans, coalesce(sum(outstanding_balance), 0.0) AS balance,
  count(*) FILTER (WHERE days_past_due > 30) AS loans_in_default
  FROM current_rows WHERE customer_id IS NOT NULL GROUP BY customer_id),
ev AS (SELECT customer_id, count(*) AS events FROM silver WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT cur.customer_id, loans, balance, loans_in_default, events FROM cur LEFT JOIN ev USING (customer_id)"""

TOP_LOANS_BY_BALANCE_SQL = f"""WITH {CURRENT_ROWS_CTE}
SELECT row_number() OVER (ORDER BY outstanding_balance DESC, loan_id) AS rank, loan_id, customer_id,
  outstanding_balance, days_past_due, event_time
FROM current_rows WHERE outstanding_balance IS NOT NULL
ORDER BY outstanding_balance DESC, loan_id LIMIT 10"""

RULE_VIOLATIONS_BY_MONTH_SQL = f"""WITH {SILVER_EVENTS_CTE}
SELECT strftime(event_time, '%Y-%m') AS cohort_month, count(*) AS rows,
  count(*) FILTER (WHERE days_past_due < 0) AS negative_dpd,
  count(*) FILTER (WHERE outstanding_balance < 0) AS negative_balance,
  count(*) FILTER (WHERE interest_rate < 0 OR interest_rate > 1) AS rate_out_of_range
FROM silver GROUP BY ALL"""

LATE_ARRIVING_EVENTS_SQL = f"""WITH {SILVER_EVENTS_CTE}
SELECT strftime(event_time, '%Y-%m') AS cohort_month, count(*) AS rows,
  count(*) FILTER (WHERE ingest_date > CAST(date_trunc('month', event_time) + INTERVAL 1 MONTH + INTERVAL 4 DAY AS DATE)) AS late_rows,
  max(CAST(floor((epoch_us(ingest_timestamp) - epoch_us(event_time)) / 86400000000) AS BIGINT)) AS max_delay_days
FROM silver WHERE event_time IS NOT NULL GROUP BY ALL"""
