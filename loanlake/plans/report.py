"""The run report's figures and the quality checks behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.credit import percent
from loanlake.operators import quality
from loanlake.operators.enrich import enrich_events, region_classes
from loanlake.functions.text import strip_text
from loanlake.plans.common import loan_events, region_reference, silver_events, silver_regions
from loanlake.plans.gold import current_state_mart, cohort_mart
from loanlake.operators.quality import rule_flags
from loanlake.schema import CANONICAL_EVENT_HEADER
from loanlake.session import broadcast_if_small
from loanlake.sources.parquet_tree import optional_scan


def duplicate_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows, distinct event ids (null as one value) and the surplus rows."""
    return quality.duplicate_event_ids(silver_events(spark, tables_dir))


def rule_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows breaking each business rule."""
    return quality.rule_violation_counts(silver_events(spark, tables_dir))


def critical_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null rows and percentage in loan_id, customer_id and event_time of the Silver events."""
    return quality.critical_null_rates(silver_events(spark, tables_dir))


def quality_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid, quarantined and duplicate buckets of the Silver rows."""
    return quality.quality_breakdown(silver_events(spark, tables_dir), 0)


def null_rates_all_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null rows and percentage for every column of the raw event table."""
    return quality.null_rates(loan_events(spark, tables_dir))


def layer_counts(bronze: DataFrame, silver: DataFrame, quarantine: DataFrame, cohorts: DataFrame, current: DataFrame) -> DataFrame:
    """Rows per layer as (layer, rows)."""
    parts = [
        ("bronze", bronze), ("silver", silver), ("quarantine", quarantine),
        ("gold_cohort", cohorts), ("gold_current", current),
    ]
    frames = [df.select(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("rows")) for name, df in parts]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def layer_row_counts(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows in Bronze, Silver, quarantine (absent: 0) and both Gold marts."""
    bronze = loan_events(spark, tables_dir)
    silver = silver_events(spark, tables_dir)
    enriched = enrich_events(silver, silver_regions(spark, tables_dir))
    quarantine = optional_scan(spark, quarantine_path, "event_id bigint")
    return layer_counts(bronze, silver, quarantine, cohort_mart(enriched), current_state_mart(enriched))


def ingest_activity_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest date: landing files, rows, distinct loans, late rows and ingest time range."""
    events = loan_events(spark, tables_dir)
    late = F.col("event_time") < F.col("ingest_timestamp") - F.expr("INTERVAL 30 DAYS")
    return events.groupBy("ingest_date").agg(
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("loan_id").alias("loans"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("bigint").alias("late_rows"),
        F.min("ingest_timestamp").alias("first_ingest"),
        F.max("ingest_timestamp").alias("last_ingest"),
    )


def summary_rows(bronze: DataFrame, silver: DataFrame, gold_current_rows: DataFrame, quarantine: DataFrame) -> DataFrame:
    """The run report's (section, metric, value) figures from one aggregate per layer."""
    b = bronze.agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_distinct("ingest_date").alias("ingest_dates"),
        F.count_distinct("source_file").alias("source_files"),
    )
    s = quality.silver_quality_row(silver)
    g = gold_current_rows.agg(F.count(F.lit(1)).alias("gold_rows"))
    q = quarantine.agg(F.count(F.lit(1)).alias("quarantine_rows"))
    row = b.crossJoin(s).crossJoin(g).crossJoin(q)
    metrics = [
        ("layers", "bronze_rows", F.col("bronze_rows")),
        ("layers", "silver_rows", F.col("rows")),
        ("layers", "quarantine_rows", F.col("quarantine_rows")),
        ("layers", "gold_rows", F.col("gold_rows")),
        ("ingest", "ingest_dates", F.col("ingest_dates")),
        ("ingest", "source_files", F.col("source_files")),
        ("quality", "duplicate_ids", F.col("duplicate_ids")),
        ("quality", "negative_days_past_due", F.col("negative_days_past_due")),
        ("quality", "negative_balance", F.col("negative_balance")),
        ("quality", "interest_rate_out_of_range", F.col("interest_rate_out_of_range")),
        ("nulls", "pct_loan_id", percent(F.col("null_loan_id"), F.col("rows"))),
        ("nulls", "pct_customer_id", percent(F.col("null_customer_id"), F.col("rows"))),
        ("nulls", "pct_event_time", percent(F.col("null_event_time"), F.col("rows"))),
        ("breakdown", "valid", F.col("rows") - F.col("duplicate_ids")),
        ("breakdown", "quarantined", F.col("quarantine_rows")),
        ("breakdown", "duplicates", F.col("duplicate_ids")),
    ]
    stacked = F.explode(F.array(*[
        F.struct(F.lit(sec).alias("section"), F.lit(m).alias("metric"), v.cast("double").alias("value"))
        for sec, m, v in metrics
    ])).alias("__m")
    return row.select(stacked).select("__m.section", "__m.metric", "__m.value")


def run_summary(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Rows per layer, ingest activity, duplicate ids, rule violations, null rates and breakdown."""
    bronze = loan_events(spark, tables_dir)
    silver = silver_events(spark, tables_dir)
    current = current_state_mart(enrich_events(silver, silver_regions(spark, tables_dir)))
    quarantine = optional_scan(spark, quarantine_path, "event_id bigint")
    return summary_rows(bronze, silver, current, quarantine)


def quality_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: rows, exact copies, rule violations, missing loan ids, unmatched regions."""
    events = loan_events(spark, tables_dir)
    regions = broadcast_if_small(
        region_reference(spark, tables_dir).select(F.col("region").alias("__dim_region")).distinct()
    )
    stripped = events.withColumn("__region", strip_text(F.col("region")))
    flagged = stripped.join(regions, stripped["__region"] == regions["__dim_region"], "left")
    flags = rule_flags()
    per_row = flagged.groupBy(*events.columns).agg(
        F.count(F.lit(1)).alias("__n"),
        F.first(F.col("__dim_region").isNull()).alias("__unmatched"),
    )
    return per_row.groupBy("source_file").agg(
        F.sum("__n").cast("bigint").alias("rows"),
        F.sum(F.col("__n") - 1).cast("bigint").alias("exact_copies"),
        F.sum(F.when(flags["negative_days_past_due"], F.col("__n")).otherwise(0)).cast("bigint").alias("negative_dpd"),
        F.sum(F.when(flags["negative_balance"], F.col("__n")).otherwise(0)).cast("bigint").alias("negative_balance"),
        F.sum(F.when(flags["interest_rate_out_of_range"], F.col("__n")).otherwise(0)).cast("bigint").alias("rate_out_of_range"),
        F.sum(F.when(F.col("loan_id").isNull(), F.col("__n")).otherwise(0)).cast("bigint").alias("null_loan_id"),
        F.sum(F.when(F.col("__unmatched"), F.col("__n")).otherwise(0)).cast("bigint").alias("unmatched_region"),
    )


def region_match_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stripped region text of the Silver events, its events and matching dimension classes."""
    silver = silver_events(spark, tables_dir)
    per_region = silver.groupBy("region").agg(F.count(F.lit(1)).alias("events"))
    classes = region_reference(spark, tables_dir).groupBy(F.col("region").alias("__r")).agg(
        F.count_distinct("macro_region", "risk_segment").alias("dimension_rows")
    )
    joined = per_region.join(broadcast_if_small(classes), per_region["region"] == classes["__r"], "left")
    return joined.select("region", "events", F.coalesce(F.col("dimension_rows"), F.lit(0)).alias("dimension_rows"))
