"""Gold enrichment: join events to the region dimension and derive risk fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.credit import balance_at_risk, cohort_month, is_in_default
from loanlake.functions.unicode import canonical_text
from loanlake.operators.cleaning import require_columns
from loanlake.session import broadcast_if_small

GOLD_EVENT_COLUMNS = ("loan_id", "event_time", "region", "outstanding_balance", "days_past_due")


def region_classes(regions: DataFrame) -> DataFrame:
    """Distinct (region, macro_region, risk_segment): lineage dropped so loads do not fan out,
    while a region re-segmented between loads keeps both classifications."""
    return regions.select("region", "macro_region", "risk_segment").distinct()


def latest_region_dimension(regions: DataFrame) -> DataFrame:
    """One row per region from its latest load (ties to the greatest source_file)."""
    w = Window.partitionBy("region").orderBy(
        F.col("ingest_timestamp").desc_nulls_last(), F.col("source_file").desc_nulls_last()
    )
    return (
        regions.withColumn("__rn", F.row_number().over(w)).where("__rn = 1")
        .select("region", "macro_region", "risk_segment", "ingest_date")
    )


def derive_risk_fields(df: DataFrame) -> DataFrame:
    """Add cohort_month, is_in_default and balance_at_risk."""
    flag = is_in_default(F.col("days_past_due"))
    return df.withColumns({
        "cohort_month": cohort_month(F.col("event_time")),
        "is_in_default": flag,
        "balance_at_risk": balance_at_risk(flag, F.col("outstanding_balance")),
    })


def enrich_events(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Left-join events to region classes on exactly equal region text, then derive risk fields.

    An unmatched event keeps null classes; a region with two classes gives two
    rows; null keys match each other (null-safe equality, still a hash join).
    The dimension is broadcast only after its size is checked.
    """
    require_columns(events, GOLD_EVENT_COLUMNS, "gold enrichment")
    require_columns(regions, ("region", "macro_region", "risk_segment"), "gold enrichment")
    dim = broadcast_if_small(region_classes(regions).withColumnRenamed("region", "__dim_region"))
    joined = events.join(dim, events["region"].eqNullSafe(dim["__dim_region"]), how="left")
    return derive_risk_fields(joined.select(*events.columns, "macro_region", "risk_segment"))


def region_resolution(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Map each distinct raw region text to the dimension region with the same canonical form.

    The canonical form (strip, NFC, upper case) is computed once per distinct
    spelling, so the Python step sees a few dozen values however many events
    there are.
    """
    raw = events.select("region").where(F.col("region").isNotNull()).distinct()
    keyed_raw = raw.withColumn("__canon", canonical_text(F.col("region")))
    dim = regions.select("region").distinct().withColumn("__canon", canonical_text(F.col("region")))
    dim = dim.groupBy("__canon").agg(F.min("region").alias("resolved_region"))
    return keyed_raw.join(broadcast_if_small(dim), on="__canon", how="left").select("region", "resolved_region")


def resolve_regions(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Add resolved_region to every event via the distinct-spelling mapping."""
    mapping = broadcast_if_small(region_resolution(events, regions))
    return events.join(mapping, on="region", how="left")


def enrich_resolved(events: DataFrame, regions: DataFrame) -> DataFrame:
    """Events with resolved regions classified by the latest dimension load (never fans out)."""
    resolved = resolve_regions(events, regions)
    latest = broadcast_if_small(
        latest_region_dimension(regions).select(
            F.col("region").alias("resolved_region"), "macro_region", "risk_segment"
        )
    )
    return derive_risk_fields(resolved.join(latest, on="resolved_region", how="left"))
