"""Column names and fixed vocabularies shared by the layers."""

from __future__ import annotations

# Columns added to every Bronze row to record where and when it was ingested.
LINEAGE_COLUMNS = ("ingest_timestamp", "ingest_date", "source_system", "ingest_type", "source_file")

# Partition column below ingest_date where a stream writes Bronze; readers leave it out.
BATCH_COLUMN = "ingest_batch"

# Business columns of the loan event feed, in the canonical landing-file order.
CANONICAL_EVENT_HEADER = (
    "event_id", "loan_id", "customer_id", "event_time", "region", "principal_amount",
    "installment_amount", "outstanding_balance", "interest_rate", "days_past_due",
    "term_months", "event_type", "notes",
)

# The declared text schema of the event landing feed: the canonical header plus
# the optional `channel` column some sources add.
LANDING_EVENT_COLUMNS = CANONICAL_EVENT_HEADER + ("channel",)

# Business columns of the typed event table (all columns but lineage).
EVENT_BUSINESS_COLUMNS = CANONICAL_EVENT_HEADER

# Typed schema of a Bronze / Silver loan event table.
EVENT_SCHEMA_DDL = (
    "event_id bigint, loan_id string, customer_id string, event_time timestamp_ntz, "
    "region string, principal_amount double, installment_amount double, "
    "outstanding_balance double, interest_rate double, days_past_due bigint, "
    "term_months bigint, event_type string, notes string, ingest_timestamp timestamp_ntz, "
    "ingest_date date, source_system string, ingest_type string, source_file string"
)

# Loan columns that the Gold job and the report force to numbers.
GOLD_NUMERIC_COLUMNS = (
    "principal_amount", "installment_amount", "outstanding_balance",
    "interest_rate", "days_past_due", "term_months",
)

# Region dimension business columns.
REGION_COLUMNS = ("region", "macro_region", "risk_segment")

# Cell texts read as null when a landing CSV is parsed (pandas' default NA set).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Stripped texts that count as a missing value when judging emptiness and parse rates.
MISSING_TEXTS = ("", "nan", "None")

# Name words that mark a text column as temporal when some value parses as a date.
TEMPORAL_NAME_WORDS = ("date", "time", "ts", "timestamp", "fecha", "hora")

# Delinquency buckets of days past due, in reporting order.
DPD_BUCKETS = ("current", "1-30", "31-60", "61-90", "91+", "negative", "unknown")

# Days past due strictly above this mark a loan event as in default.
DEFAULT_DPD_THRESHOLD = 30
