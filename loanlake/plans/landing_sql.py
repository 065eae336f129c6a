"""Expected-result SQL (DuckDB) for the landing audits in :mod:`loanlake.plans.landing`."""

LANDING_HEADER_DRIFT_SQL = """WITH h AS (SELECT file_name, string_split(line, ',') AS h FROM loan_event_lines WHERE line_no = 1),
c AS (SELECT ['event_id', 'loan_id', 'customer_id', 'event_time', 'region', 'principal_amount',
  'installment_amount', 'outstanding_balance', 'interest_rate', 'days_past_due', 'term_months',
  'event_type', 'notes'] AS c)
SELECT file_name, len(h) AS header_fields, h = c AS same_order,
  list_filter(c, lambda x: NOT list_contains(h, x)) AS missing,
  list_filter(h, lambda x: NOT list_contains(c, x)) AS extra
FROM h, c"""

LANDING_LINE_DEFECTS_SQL = """WITH hdr AS (SELECT file_name,
    len(string_split(regexp_replace(line, '"[^"]*(?:""[^"]*)*"', 'q', 'g'), ',')) AS hf
  FROM loan_event_lines WHERE line_no = 1),
d AS (SELECT file_name, line FROM loan_event_lines WHERE line_no > 1),
per AS (SELECT file_name, line, count(*) AS n FROM d GROUP BY ALL),
files AS (SELECT line, count(*) AS nf FROM per WHERE line <> '' GROUP BY line),
agg AS (SELECT p.file_name, sum(n) AS data_lines, sum(n) FILTER (WHERE line = '') AS blank_lines,
  sum(n) FILTER (WHERE line <> '' AND len(string_split(regexp_replace(line, '"[^"]*(?:""[^"]*)*"', 'q', 'g'), ',')) < hf) AS short_lines,
  sum(n - 1) FILTER (WHERE line <> '') AS repeated_lines,
  sum(n) FILTER (WHERE line <> '' AND nf >= 2) AS foreign_lines
  FROM per p LEFT JOIN files USING (line) LEFT JOIN hdr USING (file_name) GROUP BY p.file_name)
SELECT f.file_name, coalesce(data_lines, 0) AS data_lines, coalesce(blank_lines, 0) AS blank_lines,
  coalesce(short_lines, 0) AS short_lines, coalesce(repeated_lines, 0) AS repeated_lines,
  coalesce(foreign_lines, 0) AS foreign_lines
FROM (SELECT DISTINCT file_name FROM loan_event_lines) f LEFT JOIN agg USING (file_name)"""
