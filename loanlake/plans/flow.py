"""The whole flow in one call: landing CSV -> Bronze -> Silver -> Gold -> run summary."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators.quality import with_quarantine_reasons
from loanlake.plans import bronze
from loanlake.plans.gold import build_gold_marts
from loanlake.plans.report import summary_rows
from loanlake.plans.silver import refine_to_table
from loanlake.schema import LANDING_EVENT_COLUMNS
from loanlake.session import prepare
from loanlake.sources.sinks import write_snapshot


@dataclass
class FlowPaths:
    """Where every layer of one flow lives."""

    root: str

    def __getattr__(self, name: str) -> str:
        layout = {
            "bronze_events": "bronze/credit_events",
            "bronze_regions": "bronze/region_reference",
            "silver_events": "silver/credit_events",
            "silver_regions": "silver/region_reference",
            "quarantine": "silver/quarantine",
            "marts": "gold/marts",
            "summary": "report/run_summary",
        }
        if name in layout:
            return f"{self.root}/{layout[name]}"
        raise AttributeError(name)


def full_run(
    spark: SparkSession,
    event_landing: str,
    region_landing: str,
    paths: FlowPaths,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Ingest both sources, refine them, build both marts and the run summary; return the summary.

    Silver rows that break a business rule or miss a critical field are also listed, with their
    reasons, in the quarantine table, which the summary counts.
    """
    prepare(spark)
    system, kind = bronze.EVENT_SOURCE
    bronze.ingest_to_bronze(spark, event_landing, paths.bronze_events, system, kind, run_time, LANDING_EVENT_COLUMNS)
    system, kind = bronze.REGION_SOURCE
    bronze.ingest_to_bronze(spark, region_landing, paths.bronze_regions, system, kind, run_time, bronze.REGION_LANDING_COLUMNS)
    bronze_events = bronze.read_bronze(spark, paths.bronze_events, LANDING_EVENT_COLUMNS)
    refined = refine_to_table(spark, bronze_events, paths.silver_events)
    bronze_regions = bronze.read_bronze(spark, paths.bronze_regions, bronze.REGION_LANDING_COLUMNS)
    regions = refine_to_table(spark, bronze_regions, paths.silver_regions)
    # A column with much junk stays text in Silver; the marts and the summary need it typed.
    silver_events = bronze.coerce_event_types(refined)
    write_snapshot(with_quarantine_reasons(silver_events).where("quarantined"), paths.quarantine)
    build_gold_marts(spark, silver_events, regions, paths.marts)
    summary = summary_rows(
        bronze_events, silver_events, spark.read.parquet(f"{paths.marts}/loan_current_state"),
        spark.read.parquet(paths.quarantine),
    )
    write_snapshot(summary, paths.summary)
    return spark.read.parquet(paths.summary)
