"""Incremental jobs: refine only new Bronze dates; recompute only the cohort months a load touched."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.functions.credit import cohort_month
from loanlake.operators.enrich import enrich_events
from loanlake.plans.common import loan_events, silver_events_of, silver_regions
from loanlake.plans.gold import cohort_mart
from loanlake.session import work_dir
from loanlake.sources.files import exists
from loanlake.sources.sinks import write_partitioned


def processed_dates(spark: SparkSession, state_path: str) -> DataFrame:
    if not exists(spark, state_path):
        return spark.createDataFrame([], "ingest_date date")
    return spark.read.parquet(state_path).select("ingest_date").distinct()


def refine_new_dates(spark: SparkSession, bronze: DataFrame, silver_path: str, state_path: str) -> int:
    """Refine the ingest dates of ``bronze`` not yet recorded in ``state_path`` into Silver.

    Exact copies always share their landing file and therefore their ingest
    date, so each date refines independently.  Refined dates replace their own
    Silver partitions (a repeated run rewrites, never duplicates) and are
    recorded only after the write succeeds.  Returns the number of new dates.
    """
    done = processed_dates(spark, state_path)
    new = bronze.select("ingest_date").distinct().join(done, "ingest_date", "left_anti")
    dates = [r["ingest_date"] for r in new.collect()]
    if not dates:
        return 0
    rows = silver_events_of(bronze.where(F.col("ingest_date").isin(dates)))
    # Few files per date: otherwise each task would write one for every date.
    write_partitioned(rows.hint("rebalance", "ingest_date"), silver_path, "ingest_date")
    record = spark.createDataFrame([(d,) for d in dates], "ingest_date date")
    record.write.mode("append").parquet(f"{state_path}")
    return len(dates)


def silver_incremental_refine(
    spark: SparkSession,
    tables_dir: str,
    cutoffs: tuple[dt.date, ...] = (dt.date(2024, 12, 31), dt.date(2025, 12, 31)),
) -> DataFrame:
    """Refine Bronze into Silver run by run as the table grows past each cutoff, then once more
    with nothing new; return the Silver table."""
    events = loan_events(spark, tables_dir)
    root = work_dir(spark, "silver-incremental")
    silver, state = f"{root}/silver", f"{root}/state"
    for cutoff in cutoffs:
        refine_new_dates(spark, events.where(F.col("ingest_date") <= F.lit(cutoff)), silver, state)
    refine_new_dates(spark, events, silver, state)
    refine_new_dates(spark, events, silver, state)
    return spark.read.parquet(silver).select(*events.columns)


def _months_filter(months: list) -> F.Column:
    known = [m for m in months if m is not None]
    cond = cohort_month(F.col("event_time")).isin(known) if known else F.lit(False)
    if any(m is None for m in months):
        cond = cond | F.col("event_time").isNull()
    return cond


def update_cohort_mart(
    spark: SparkSession, mart_path: str, all_events: DataFrame, new_events: DataFrame, regions: DataFrame
) -> list:
    """Recompute the cohort months present in ``new_events`` from all events so far and replace
    only those month partitions of the stored mart.  Returns the touched months."""
    months = [r["m"] for r in new_events.select(cohort_month(F.col("event_time")).alias("m")).distinct().collect()]
    if not months:
        return []
    touched = silver_events_of(all_events).where(_months_filter(months))
    write_partitioned(cohort_mart(enrich_events(touched, regions)), mart_path, "cohort_month")
    return months


def cohort_metrics_incremental(
    spark: SparkSession, tables_dir: str, cutoff: dt.date = dt.date(2026, 1, 1)
) -> DataFrame:
    """Build the cohort mart from the loads before ``cutoff``, then update it with the later loads."""
    events = loan_events(spark, tables_dir)
    regions = silver_regions(spark, tables_dir)
    path = f"{work_dir(spark, 'cohort-incremental')}/loan_cohort_metrics"
    first = events.where(F.col("ingest_date") < F.lit(cutoff))
    later = events.where(~(F.col("ingest_date") < F.lit(cutoff)))
    write_partitioned(cohort_mart(enrich_events(silver_events_of(first), regions)), path, "cohort_month")
    update_cohort_mart(spark, path, events, later, regions)
    return spark.read.parquet(path).select(
        "cohort_month", "macro_region", "risk_segment", "loans", "total_balance",
        "balance_at_risk", "avg_dpd", "default_rate",
    )
