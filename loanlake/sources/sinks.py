"""Table sinks: partition-replacing Bronze writes and whole-snapshot writes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_by: str = "ingest_date") -> None:
    """Write rows into their partitions, replacing only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )


def store_batch(df: DataFrame, path: str, batch_id: int, column: str = "batch") -> DataFrame:
    """Write a micro-batch by ingest date and batch, so a retry replaces its own files; return it read back."""
    rows = df.withColumn(column, F.lit(batch_id).cast("long"))
    write = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    write.partitionBy("ingest_date", column).parquet(path)
    stored = df.sparkSession.read.schema(rows.schema).parquet(path).where(F.col(column) == batch_id)
    return stored.drop(column)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace a whole table (Silver table or Gold mart) with ``df``."""
    df.write.mode("overwrite").parquet(path)


def export_chunked_csv(df: DataFrame, path: str, batch_size: int = 500) -> None:
    """Write ``df`` as CSV files with a header each and at most ``batch_size`` data rows.

    The options make the round trip lossless: nulls are written unquoted-empty
    and empty strings quoted-empty, nothing is trimmed, quotes are doubled, and
    zone-less timestamps keep all six fraction digits.
    """
    (
        df.write.mode("overwrite")
        .options(**CSV_ROUND_TRIP_OPTIONS)
        .option("header", True)
        .option("maxRecordsPerFile", batch_size)
        .csv(path)
    )


# Read-side stand-in for a quoted empty field, so it is told apart from an unquoted empty (null).
EMPTY_TEXT_MARK = "\u0000"


def read_exported_csv(spark, path: str, schema, with_file_name: bool = False) -> DataFrame:
    """Read CSV files written by :func:`export_chunked_csv` back with the given schema.

    Unquoted empty fields are nulls and quoted empty fields are empty strings,
    exactly as they were written.  ``with_file_name`` adds each row's file as ``file_name``.
    """
    from pyspark.sql import types as T

    raw = (
        spark.read.options(**CSV_ROUND_TRIP_OPTIONS)
        .option("header", True)
        .option("enforceSchema", False)
        .option("multiLine", True)
        .option("emptyValue", EMPTY_TEXT_MARK)
        .schema(schema)
        .csv(path)
    )
    return raw.select(*[
        F.when(F.col(f.name) == EMPTY_TEXT_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ], *([F.col("_metadata.file_name").alias("file_name")] if with_file_name else []))


CSV_ROUND_TRIP_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}
