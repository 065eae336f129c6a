"""Input tables and the Silver views most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.operators.cleaning import clean_events, dedup_rows, trim_strings
from loanlake.schema import EVENT_BUSINESS_COLUMNS
from loanlake.session import prepare, read_table


def loan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "loan_events")


def region_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "region_reference")


def collection_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, tables_dir, "collection_sheet")


def silver_events_of(bronze: DataFrame) -> DataFrame:
    """Silver loan events from a typed Bronze event table: trimmed, ``nan`` nulled,
    empty business rows dropped, exact duplicate rows kept once."""
    return clean_events(bronze, business=list(EVENT_BUSINESS_COLUMNS))


def silver_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_events_of(loan_events(spark, tables_dir))


def silver_event_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver loan events with their exact copies, for jobs whose answer copies can't change."""
    return clean_events(loan_events(spark, tables_dir), business=list(EVENT_BUSINESS_COLUMNS), distinct=False)


def silver_regions_of(bronze: DataFrame) -> DataFrame:
    """The Silver region dimension: trimmed text, exact duplicate rows kept once."""
    return dedup_rows(trim_strings(bronze))


def silver_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver_regions_of(region_reference(spark, tables_dir))
