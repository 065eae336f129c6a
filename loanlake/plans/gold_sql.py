"""Expected-result SQL (DuckDB) for the Gold jobs in :mod:`loanlake.plans.gold`."""

from loanlake.plans.sql_common import COHORT_CTE, CURRENT_STATE_CTE, ENRICHED_EVENTS_CTE, SILVER_EVENTS_CTE

ENRICHED_EVENTS_SQL = f"WITH {ENRICHED_EVENTS_CTE} SELECT * FROM enriched"

COHORT_METRICS_SQL = f"WITH {COHORT_CTE} SELECT * FROM cohorts"

CURRENT_STATE_SQL = f"WITH {CURRENT_STATE_CTE} SELECT * FROM current_state"

RISK_TREND_SQL = f"""WITH {COHORT_CTE}
SELECT cohort_month, coalesce(sum(balance_at_risk), 0.0) AS balance_at_risk FROM cohorts GROUP BY ALL"""

COHORT_METRICS_BY_REGION_SQL = f"""WITH {ENRICHED_EVENTS_CTE}
SELECT cohort_month, region, risk_segment, count(DISTINCT loan_id) AS loans,
  coalesce(sum(outstanding_balance), 0.0) AS total_balance,
  coalesce(sum(balance_at_risk), 0.0) AS balance_at_risk, avg(days_past_due) AS avg_dpd,
  avg(CAST(is_in_default AS INTEGER)) AS default_rate
FROM enriched GROUP BY ALL"""

CURRENT_STATE_BY_SEGMENT_SQL = f"""WITH {CURRENT_STATE_CTE}
SELECT macro_region, risk_segment,
  count(*) FILTER (WHERE loan_id IS NOT NULL) AS loans,
  count(*) FILTER (WHERE loan_id IS NOT NULL AND is_in_default) AS loans_in_default,
  coalesce(sum(outstanding_balance) FILTER (WHERE loan_id IS NOT NULL), 0.0) AS balance,
  coalesce(sum(balance_at_risk) FILTER (WHERE loan_id IS NOT NULL), 0.0) AS balance_at_risk
FROM current_state GROUP BY ALL"""

TOP_REGIONS_BY_RISK_SQL = f"""WITH {COHORT_CTE},
sums AS (SELECT cohort_month, macro_region, coalesce(sum(balance_at_risk), 0.0) AS balance_at_risk
  FROM cohorts WHERE cohort_month IS NOT NULL AND macro_region IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY cohort_month ORDER BY balance_at_risk DESC, macro_region) AS rank FROM sums)
SELECT cohort_month, rank, macro_region, balance_at_risk FROM ranked WHERE rank <= 3"""

REGION_DIMENSION_LATEST_SQL = """SELECT region, macro_region, risk_segment, ingest_date FROM (
  SELECT *, row_number() OVER (PARTITION BY region ORDER BY ingest_timestamp DESC, source_file DESC) AS rn
  FROM region_reference) WHERE rn = 1"""

REGION_DIMENSION_CHANGES_SQL = """SELECT region, count(DISTINCT source_file) AS loads,
  min(ingest_date) AS first_seen, max(ingest_date) AS last_seen,
  count(DISTINCT (macro_region, risk_segment)) AS versions,
  arg_max(macro_region, (ingest_timestamp, source_file)) AS latest_macro_region,
  arg_max(risk_segment, (ingest_timestamp, source_file)) AS latest_risk_segment
FROM region_reference GROUP BY region"""

# Silver rows per event month with exact duplicates removed, for checking the enrichment law.
SILVER_EVENT_COUNT_SQL = f"WITH {SILVER_EVENTS_CTE} SELECT count(*) AS rows FROM silver"
