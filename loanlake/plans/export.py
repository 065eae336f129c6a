"""Exporting a table as header-bearing CSV files of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators.lineage import decoded_file_name
from loanlake.plans.common import loan_events
from loanlake.session import work_dir
from loanlake.sources.sinks import export_chunked_csv, read_exported_csv


def exported_file_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """(file_name, rows) for every CSV file in an export folder."""
    back = read_exported_csv(spark, path, schema, with_file_name=True)
    return back.groupBy(decoded_file_name(F.col("file_name")).alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def chunked_csv_export(spark: SparkSession, tables_dir: str, batch_size: int = 500) -> DataFrame:
    """Write the event table as CSV files of at most ``batch_size`` rows; list the files written."""
    events = loan_events(spark, tables_dir)
    path = f"{work_dir(spark, 'csv-export')}/loan_events_csv"
    export_chunked_csv(events, path, batch_size)
    return exported_file_rows(spark, path, events.schema)
