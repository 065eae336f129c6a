"""Gold layer: enriched events, the cohort mart, the current-state mart and views on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.functions.credit import is_in_default
from loanlake.operators.aggregates import cohort_metrics, ordered, risk_trend, sum_or_zero
from loanlake.operators.cleaning import require_columns
from loanlake.operators.enrich import (
    enrich_events,
    enrich_resolved,
    latest_region_dimension,
    region_resolution,
)
from loanlake.operators.latest import latest_event_keys, latest_event_order, latest_per_key, tiebreak
from loanlake.plans.common import region_reference, silver_event_copies, silver_events, silver_events_of, silver_regions
from loanlake.session import work_dir
from loanlake.sources.sinks import write_snapshot

COHORT_KEYS = ("cohort_month", "macro_region", "risk_segment")


def current_state_order(columns=None):
    """Latest enriched event first; among fan-out rows of one event, the lowest risk segment."""
    return latest_event_keys() + [F.col("risk_segment").asc_nulls_last()] + tiebreak(columns)


def cohort_mart(enriched: DataFrame) -> DataFrame:
    return cohort_metrics(enriched, COHORT_KEYS)


def current_state_mart(enriched: DataFrame) -> DataFrame:
    """One row per loan_id (all null ids as one loan): its latest enriched event."""
    return latest_per_key(enriched, ["loan_id"], current_state_order)


def enriched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_events(silver_events(spark, tables_dir), silver_regions(spark, tables_dir))


def enriched_event_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_events(silver_event_copies(spark, tables_dir), silver_regions(spark, tables_dir))


def gold_enriched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver events with macro region, risk segment, cohort month, default flag and balance at risk."""
    return enriched_events(spark, tables_dir)


def loan_cohort_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort mart, written as a whole snapshot and read back."""
    path = f"{work_dir(spark, 'gold')}/loan_cohort_metrics"
    write_snapshot(cohort_mart(enriched_events(spark, tables_dir)), path)
    return spark.read.parquet(path)


def loan_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state mart, written as a whole snapshot and read back."""
    path = f"{work_dir(spark, 'gold')}/loan_current_state"
    write_snapshot(current_state_mart(enriched_event_copies(spark, tables_dir)), path)
    return spark.read.parquet(path)


def build_gold_marts(spark: SparkSession, silver: DataFrame, regions: DataFrame, root: str) -> DataFrame:
    """Write both marts from the same enriched events; return (mart, rows) per mart."""
    enriched = enrich_events(silver, regions)
    require_columns(enriched, ("loan_id", "event_time", "days_past_due", "outstanding_balance"), "gold marts")
    counts = []
    for name, mart in (
        ("loan_cohort_metrics", cohort_mart(enriched)),
        ("loan_current_state", current_state_mart(enriched)),
    ):
        path = f"{root}/{name}"
        write_snapshot(mart, path)
        counts.append(spark.read.parquet(path).select(F.lit(name).alias("mart"), F.count(F.lit(1)).alias("rows")))
    return counts[0].unionByName(counts[1])


def gold_marts_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the Gold job: the Silver snapshot is written once, then both marts are built from it."""
    root = work_dir(spark, "gold-build")
    write_snapshot(silver_events(spark, tables_dir), f"{root}/silver_events")
    silver = spark.read.parquet(f"{root}/silver_events")
    counts = build_gold_marts(spark, silver, silver_regions(spark, tables_dir), f"{root}/marts")
    path = f"{root}/mart_counts"
    write_snapshot(counts, path)
    return spark.read.parquet(path)


def risk_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total balance at risk per event month (null month included), rolled up from the cohort mart,
    presented by month with the null month last."""
    return ordered(risk_trend(cohort_mart(enriched_events(spark, tables_dir))), "cohort_month")


def cohort_metrics_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort measures at (month, region text, risk segment) grain."""
    return cohort_metrics(enriched_events(spark, tables_dir), ("cohort_month", "region", "risk_segment"))


def current_state_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current book per (macro_region, risk_segment): loans, loans in default, balances."""
    state = current_state_mart(enriched_event_copies(spark, tables_dir))
    real = F.col("loan_id").isNotNull()
    return state.groupBy("macro_region", "risk_segment").agg(
        F.count_if(real).cast("bigint").alias("loans"),
        F.count_if(real & F.col("is_in_default")).cast("bigint").alias("loans_in_default"),
        sum_or_zero(F.when(real, F.col("outstanding_balance"))).alias("balance"),
        sum_or_zero(F.when(real, F.col("balance_at_risk"))).alias("balance_at_risk"),
    )


def region_text_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw region spelling of the events, its dimension region and its event count."""
    from loanlake.plans.common import loan_events, silver_event_copies

    events = loan_events(spark, tables_dir)
    counts = events.groupBy("region").agg(F.count(F.lit(1)).alias("events"))
    mapping = region_resolution(events, region_reference(spark, tables_dir))
    return counts.join(mapping, on=counts["region"].eqNullSafe(mapping["region"]), how="left").select(
        counts["region"], mapping["resolved_region"], counts["events"]
    )


def region_dimension_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per region from its latest load: a join target that cannot fan out."""
    return latest_region_dimension(region_reference(spark, tables_dir))


def region_dimension_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region: loads, first and last ingest date, classification versions, latest classes."""
    regions = region_reference(spark, tables_dir)
    latest = F.max_by(
        F.struct("macro_region", "risk_segment"),
        F.struct("ingest_timestamp", "source_file"),
    )
    return regions.groupBy("region").agg(
        F.count_distinct("source_file").alias("loads"),
        F.min("ingest_date").alias("first_seen"),
        F.max("ingest_date").alias("last_seen"),
        F.count_distinct("macro_region", "risk_segment").alias("versions"),
        latest.alias("__latest"),
    ).select(
        "region", "loads", "first_seen", "last_seen", "versions",
        F.col("__latest.macro_region").alias("latest_macro_region"),
        F.col("__latest.risk_segment").alias("latest_risk_segment"),
    )


def cohort_metrics_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort measures after resolving region spellings against the latest dimension load."""
    enriched = enrich_resolved(silver_events(spark, tables_dir), region_reference(spark, tables_dir))
    return cohort_mart(enriched)


def resolved_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's latest event, all columns, with its region resolved and classified by the latest load."""
    latest = latest_per_key(silver_event_copies(spark, tables_dir), ["loan_id"], latest_event_order)
    return enrich_resolved(latest, region_reference(spark, tables_dir))


def current_state_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's latest event with its region resolved and classified by the latest load."""
    return resolved_state(spark, tables_dir).select(
        "loan_id", "event_id", "event_time", "region", "resolved_region", "macro_region",
        "risk_segment", "outstanding_balance", "days_past_due",
        is_in_default(F.col("days_past_due")).alias("is_in_default"),
    )


def top_regions_by_risk(spark: SparkSession, tables_dir: str, top: int = 3) -> DataFrame:
    """Per event month, the macro regions with the most balance at risk (top three)."""
    mart = cohort_mart(enriched_events(spark, tables_dir))
    sums = (
        mart.where(F.col("cohort_month").isNotNull() & F.col("macro_region").isNotNull())
        .groupBy("cohort_month", "macro_region")
        .agg(sum_or_zero(F.col("balance_at_risk")).alias("balance_at_risk"))
    )
    w = Window.partitionBy("cohort_month").orderBy(F.col("balance_at_risk").desc(), F.col("macro_region").asc())
    ranked = sums.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= top)
    return ranked.select("cohort_month", "rank", "macro_region", "balance_at_risk")


def approx_loans_per_cohort(spark: SparkSession, tables_dir: str, lg_k: int = 12) -> DataFrame:
    """Distinct loans per cohort group estimated with a mergeable HLL sketch, plus exact events.

    The sketch holds exact coupons for small groups and about 1.6% relative
    error (lg_k = 12) for large ones; sketches of partial data can be merged
    with ``hll_union_agg``.
    """
    enriched = enriched_events(spark, tables_dir)
    return enriched.groupBy(*COHORT_KEYS).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("loan_id", lg_k)), F.lit(0)).cast("bigint").alias("loans_approx"),
        F.count(F.lit(1)).alias("events"),
    )


def approx_dpd_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, p90 and p99 of days past due per macro region (values present in the data)."""
    enriched = enriched_events(spark, tables_dir).where(F.col("days_past_due").isNotNull())
    q = F.percentile_approx("days_past_due", [0.5, 0.9, 0.99], accuracy)
    return enriched.groupBy("macro_region").agg(F.count(F.lit(1)).alias("n"), q.alias("__q")).select(
        "macro_region", "n",
        F.col("__q")[0].cast("bigint").alias("p50"),
        F.col("__q")[1].cast("bigint").alias("p90"),
        F.col("__q")[2].cast("bigint").alias("p99"),
    )
