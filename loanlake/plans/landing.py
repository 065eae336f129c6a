"""Landing-file audits over the raw CSV lines: header drift and defective lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.schema import CANONICAL_EVENT_HEADER
from loanlake.session import prepare, read_table

# Quoted CSV fields (with "" escapes); removed before counting field separators.
QUOTED_FIELD = r'"[^"]*(?:""[^"]*)*"'


def csv_field_count(line):
    """Number of fields of a CSV line: commas outside double quotes, plus one."""
    return F.size(F.split(F.regexp_replace(line, QUOTED_FIELD, "q"), ",", -1))


def header_drift(lines: DataFrame) -> DataFrame:
    """Per file: header size, whether it equals the canonical header, missing and extra names."""
    canonical = F.array(*[F.lit(c) for c in CANONICAL_EVENT_HEADER])
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.split("line", ",", -1).alias("h"))
    return headers.select(
        "file_name",
        F.size("h").cast("bigint").alias("header_fields"),
        (F.col("h") == canonical).alias("same_order"),
        F.filter(canonical, lambda c: ~F.array_contains(F.col("h"), c)).alias("missing"),
        F.filter(F.col("h"), lambda c: ~F.array_contains(canonical, c)).alias("extra"),
    )


def line_defects(lines: DataFrame) -> DataFrame:
    """Per file: data lines, blank, short (fewer fields than the header), repeated and foreign lines."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", csv_field_count(F.col("line")).alias("__header_fields")
    )
    data = lines.where(F.col("line_no") > 1)
    per_line = data.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("__n"))
    files_per_line = per_line.where(F.col("line") != "").groupBy("line").agg(
        F.count(F.lit(1)).alias("__files")
    )
    marked = per_line.join(files_per_line, "line", "left").join(headers, "file_name", "left")
    non_blank = F.col("line") != ""
    short = non_blank & (csv_field_count(F.col("line")) < F.col("__header_fields"))
    counts = marked.groupBy("file_name").agg(
        F.sum("__n").cast("bigint").alias("data_lines"),
        F.sum(F.when(~non_blank, F.col("__n")).otherwise(0)).cast("bigint").alias("blank_lines"),
        F.sum(F.when(short, F.col("__n")).otherwise(0)).cast("bigint").alias("short_lines"),
        F.sum(F.when(non_blank, F.col("__n") - 1).otherwise(0)).cast("bigint").alias("repeated_lines"),
        F.sum(F.when(non_blank & (F.col("__files") >= 2), F.col("__n")).otherwise(0)).cast("bigint").alias("foreign_lines"),
    )
    files = lines.select("file_name").distinct()
    measures = ["data_lines", "blank_lines", "short_lines", "repeated_lines", "foreign_lines"]
    return files.join(counts, "file_name", "left").select(
        "file_name", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures]
    )


def landing_header_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return header_drift(read_table(spark, tables_dir, "loan_event_lines"))


def landing_line_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return line_defects(read_table(spark, tables_dir, "loan_event_lines"))
