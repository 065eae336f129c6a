"""Silver layer: generic refinement jobs and the quarantine split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.credit import cohort_month
from loanlake.functions.parse import parse_timestamp
from loanlake.functions.text import strip_text
from loanlake.operators.cleaning import (
    column_name_map,
    drop_empty_rows,
    normalize_columns,
    not_empty_row,
    profile_frame,
    profile_table,
    refine,
    trim_strings,
)
from loanlake.operators.quality import with_quarantine_reasons
from loanlake.plans.common import collection_sheet, loan_events, region_reference, silver_events
from loanlake.schema import EVENT_BUSINESS_COLUMNS, LINEAGE_COLUMNS
from loanlake.session import work_dir
from loanlake.sources.parquet_tree import read_parquet_tree
from loanlake.sources.sinks import write_snapshot


def refine_to_table(spark: SparkSession, bronze: DataFrame, path: str, lineage=LINEAGE_COLUMNS) -> DataFrame:
    """Refine a Bronze table and replace the Silver table at ``path``; return it read back.

    The row counts before and after cleaning are written beside it, to ``<path>_row_counts``.
    """
    present_lineage = [c for c in lineage if c in bronze.columns]
    result = refine(bronze, exclude=present_lineage)
    write_snapshot(result.frame, path)
    silver = spark.read.parquet(path)
    before = F.lit(result.profile.rows).cast("long").alias("rows_before")
    write_snapshot(silver.agg(before, F.count(F.lit(1)).alias("rows_after")), f"{path}_row_counts")
    return silver


def refine_drifting_bronze(spark: SparkSession, bronze_path: str, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Refine a Bronze history whose files differ in columns, types and folder depth into a Silver snapshot.

    Every Parquet file below the table counts.  Conflicting types are widened before the columns are
    profiled, so a number that was text for a while is one number again.  ``columns`` orders the result and
    may leave columns out.  Finding no file is an error.
    """
    bronze = read_parquet_tree(spark, bronze_path)
    bronze = bronze.withColumn("ingest_date", F.col("ingest_date").try_cast("date"))
    return refine_to_table(spark, bronze.select(*columns) if columns else bronze, path)


def silver_refine_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine the Bronze loan events into the Silver events table (snapshot)."""
    path = f"{work_dir(spark, 'silver')}/loan_events"
    return refine_to_table(spark, loan_events(spark, tables_dir), path)


def silver_refine_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine the Bronze region dimension into the Silver region table (snapshot)."""
    path = f"{work_dir(spark, 'silver')}/region_reference"
    return refine_to_table(spark, region_reference(spark, tables_dir), path)


def silver_refine_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refine the all-text collections sheet with the generic rules (snapshot)."""
    path = f"{work_dir(spark, 'silver')}/collection_sheet"
    return refine_to_table(spark, collection_sheet(spark, tables_dir), path, lineage=())


def refined_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The refined collections sheet without writing it."""
    return refine(collection_sheet(spark, tables_dir)).frame


def normalize_column_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and normalised name of every column of the collections sheet, in table order."""
    sheet = collection_sheet(spark, tables_dir)
    rows = column_name_map(sheet.columns)
    return spark.createDataFrame(rows, "position bigint, raw_name string, clean_name string")


def column_type_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-pass profile of every sheet column: non-missing, numeric and date parse counts, chosen type."""
    sheet = normalize_columns(collection_sheet(spark, tables_dir))
    return profile_frame(spark, profile_table(sheet))


def drop_empty_rows_and_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sheet without all-null columns and rows holding no value; cells untouched."""
    sheet = normalize_columns(collection_sheet(spark, tables_dir))
    profile = profile_table(sheet)
    kept = [p.name for p in profile.columns if p.chosen_type != "dropped" or profile.rows == 0]
    return drop_empty_rows(sheet.select(*kept))


def trim_text_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet cell stripped of outer Unicode white space, exact ``nan`` as null."""
    return trim_strings(normalize_columns(collection_sheet(spark, tables_dir)))


def silver_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver events with the ordered reasons they break; clean and quarantined rows
    are written to their own tables and the flagged rows returned."""
    flagged = with_quarantine_reasons(silver_events(spark, tables_dir))
    root = work_dir(spark, "silver-quarantine")
    write_snapshot(flagged, f"{root}/flagged")
    stored = spark.read.parquet(f"{root}/flagged")
    write_snapshot(stored.where(~F.col("quarantined")).drop("reasons", "quarantined"), f"{root}/silver_events")
    write_snapshot(stored.where(F.col("quarantined")), f"{root}/quarantine")
    return stored


def refine_row_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: Bronze rows, empty rows, exact copies removed and Silver rows kept."""
    bronze = loan_events(spark, tables_dir)
    keep = not_empty_row(bronze, list(EVENT_BUSINESS_COLUMNS))
    trimmed = trim_strings(bronze.withColumn("__file", F.col("source_file"))).withColumn("__keep", keep)
    per_row = trimmed.groupBy(*bronze.columns, "__file", "__keep").agg(F.count(F.lit(1)).alias("__n"))
    return per_row.groupBy(F.col("__file").alias("source_file")).agg(
        F.sum("__n").cast("bigint").alias("bronze_rows"),
        F.sum(F.when(~F.col("__keep"), F.col("__n")).otherwise(0)).cast("bigint").alias("empty_rows"),
        F.sum(F.when(F.col("__keep"), F.col("__n") - 1).otherwise(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("__keep")).cast("bigint").alias("silver_rows"),
    )


def collection_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collection outcomes per due month with status text normalised (stripped, upper case)."""
    sheet = normalize_columns(collection_sheet(spark, tables_dir))
    rows = drop_empty_rows(sheet).dropDuplicates()
    status = F.upper(strip_text(F.col("status")))
    due = strip_text(F.col("due_date"))
    due_month = F.when(
        due.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), cohort_month(parse_timestamp(due))
    )
    loan = strip_text(F.col("loan_id"))
    return rows.groupBy(due_month.alias("due_month"), F.nullif(status, F.lit("")).alias("status")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.nullif(loan, F.lit(""))).alias("loans"),
    )


def collection_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per due month of the refined sheet: amounts due and paid and the paid share."""
    sheet = refined_sheet(spark, tables_dir)
    amount_due = F.coalesce(F.sum("amt_due"), F.lit(0.0)).cast("double")
    amount_paid = F.coalesce(F.sum("paid_amount"), F.lit(0.0)).cast("double")
    out = sheet.groupBy(cohort_month(F.col("due_date")).alias("due_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        amount_due.alias("amount_due"),
        amount_paid.alias("amount_paid"),
        F.count_if(F.col("fecha_pago").isNotNull()).cast("bigint").alias("rows_with_payment_date"),
    )
    return out.withColumn(
        "paid_share", F.when(F.col("amount_due") != 0, F.col("amount_paid") / F.col("amount_due"))
    ).select("due_month", "rows", "amount_due", "amount_paid", "paid_share", "rows_with_payment_date")


def orphan_sheet_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet loan ids with their sheet rows and event rows; orphans have no event."""
    sheet = collection_sheet(spark, tables_dir)
    loan = strip_text(F.col("loan_id"))
    ids = sheet.select(loan.alias("loan_id")).where(F.col("loan_id").isNotNull() & (F.col("loan_id") != ""))
    per_id = ids.groupBy("loan_id").agg(F.count(F.lit(1)).alias("sheet_rows"))
    events = loan_events(spark, tables_dir).where(F.col("loan_id").isNotNull()).groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("events")
    )
    out = per_id.join(events, "loan_id", "left").withColumn("events", F.coalesce(F.col("events"), F.lit(0)))
    return out.withColumn("orphan", F.col("events") == 0)


def dedup_business_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct business tuple with its deliveries and first delivery."""
    events = loan_events(spark, tables_dir)
    first = F.min_by(
        F.struct("ingest_timestamp", "source_file"), F.struct("ingest_timestamp", "source_file")
    )
    out = events.groupBy(*EVENT_BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("deliveries"), first.alias("__first")
    )
    return out.select(
        *EVENT_BUSINESS_COLUMNS, "deliveries",
        F.col("__first.ingest_timestamp").alias("first_ingest_timestamp"),
        F.col("__first.source_file").alias("first_source_file"),
    )


def cross_file_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business tuples delivered in more than one landing file."""
    events = loan_events(spark, tables_dir)
    per_file = events.groupBy(*EVENT_BUSINESS_COLUMNS, "source_file").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min("ingest_timestamp").alias("__first"),
        F.max("ingest_timestamp").alias("__last"),
    )
    out = per_file.groupBy(*EVENT_BUSINESS_COLUMNS).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("__rows").cast("bigint").alias("rows"),
        F.min("__first").alias("first_ingest"),
        F.max("__last").alias("last_ingest"),
    )
    return out.where(F.col("files") >= 2)


def conflicting_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event ids carried by at least two different business tuples."""
    events = loan_events(spark, tables_dir).where(F.col("event_id").isNotNull())
    others = [c for c in EVENT_BUSINESS_COLUMNS if c != "event_id"]
    per_version = events.groupBy("event_id", *others).agg(F.count(F.lit(1)).alias("__rows"))
    versions = per_version.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("__rows").cast("bigint").alias("rows")
    ).where(F.col("versions") >= 2)
    per_id = events.join(versions.select("event_id"), "event_id", "left_semi").groupBy("event_id").agg(
        F.count_distinct("loan_id").alias("loans"), F.count_distinct("source_file").alias("files")
    )
    return versions.join(per_id, "event_id").select("event_id", "versions", "rows", "loans", "files")



def collection_payment_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per due month of the refined sheet: paid rows, mean and median whole days from due date
    to payment date, and the share of payments made after the due date."""
    from loanlake.functions.credit import floor_days_between

    sheet = refined_sheet(spark, tables_dir).where(F.col("due_date").isNotNull() & F.col("fecha_pago").isNotNull())
    lagged = sheet.select(
        cohort_month(F.col("due_date")).alias("due_month"),
        floor_days_between(F.col("due_date"), F.col("fecha_pago")).alias("lag_days"),
    )
    return lagged.groupBy("due_month").agg(
        F.count(F.lit(1)).alias("paid_rows"),
        F.avg("lag_days").alias("avg_lag_days"),
        F.percentile_approx("lag_days", 0.5, 10_000).cast("bigint").alias("median_lag_days"),
        F.avg((F.col("lag_days") > 0).cast("int")).alias("late_share"),
    )
