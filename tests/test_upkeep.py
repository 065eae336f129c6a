"""Streams, compaction, erasure, drifting history and wide statements on small made-up tables."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlake.functions.parse import parse_timestamp
from loanlake.operators.statements import months_to_rows
from loanlake.plans import retention
from loanlake.plans.silver import refine_drifting_bronze
from loanlake.schema import EVENT_SCHEMA_DDL
from loanlake.sources.parquet_tree import optional_scan
from loanlake.streaming.alerts import _first_deliveries


def write_file(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as out:
        out.write(text)


@pytest.mark.parametrize("text, expected", [
    ("2024-01-05T10:00:00.123456", "2024-01-05 10:00:00.123456"), (" 2024-1-5 1:02:03.5 ", "2024-01-05 01:02:03.5"),
    ("2024-01-05 10:00:00.25+02:00", "2024-01-05 08:00:00.25"), ("2024-02-30 10:00:00.1", None), ("2024-01-05 10:00:00.", None),
])
def test_timestamps_keep_fractions(spark, text, expected):
    cells = spark.createDataFrame([(text,)], "t string").select(parse_timestamp(F.col("t")).cast("string"))
    assert cells.first()[0] == expected


def test_optional_scan_of_a_missing_path_is_empty(spark, scratch):
    found = optional_scan(spark, f"{scratch}/nowhere", "a long, b string")
    assert found.count() == 0 and found.dtypes == [("a", "bigint"), ("b", "string")]


def small_files(spark, path, layout):
    for part in range(3):
        rows = spark.range(20).selectExpr("id % 5 AS id", f"{part} AS part", "DATE '2024-01-01' + CAST(id % 2 AS INT) AS ingest_date")
        rows = rows.unionByName(rows.limit(2).withColumn("ingest_date", F.lit(None).cast("date")))
        if layout == "ingest_batch":
            rows = rows.withColumn("ingest_batch", F.lit(part))
        keys = ["ingest_date"] + ([layout] if layout else [])
        rows.repartition(2).write.mode("append").partitionBy(*keys).parquet(path)


def contents(spark, path):
    return sorted(map(str, spark.read.parquet(path).select("id", "part", "ingest_date").collect()))


def test_erasure_leaves_no_trace_of_expired_customers(spark, scratch):
    old, new = dt.datetime(2023, 1, 1), dt.datetime(2025, 1, 1)
    # customer, loan, event time, ingest day: OLD expires, KEEP has a recent event, TIMELESS an event without a time.
    events = [
        ("OLD", "L1", old, 1), ("OLD", "L2", old, 2), ("KEEP", "L2", new, 2), ("KEEP", "L3", old, 3), ("TIMELESS", "L4", old, 3),
        ("TIMELESS", "L4", None, 3), (None, "L1", new, 3), (None, "L2", old, 3), (None, "L9", old, 3), (None, None, old, 3), ("OLD", None, old, 4),
    ]
    columns = [c.split()[0] for c in EVENT_SCHEMA_DDL.split(", ")]
    fixed = {"region": "R", "outstanding_balance": 5.0, "days_past_due": 40, "source_system": "s", "ingest_type": "FACT", "source_file": "f"}
    made = [
        {**dict.fromkeys(columns), **fixed, "event_id": i, "customer_id": c, "loan_id": loan, "event_time": t,
         "ingest_timestamp": dt.datetime(2025, 2, d), "ingest_date": dt.date(2025, 2, d)}
        for i, (c, loan, t, d) in enumerate(events)
    ]
    paths = retention.Layers(*[f"{scratch}/{n}" for n in ("bronze", "sheet", "silver", "marts", "regions")])
    spark.createDataFrame([tuple(m[c] for c in columns) for m in made], EVENT_SCHEMA_DDL).write.partitionBy("ingest_date").parquet(paths.bronze)
    spark.createDataFrame([(" OLD ", 1), ("KEEP", 2), (None, 3)], "cust_no string, n int").write.parquet(paths.sheet)
    spark.createDataFrame([("R", "M", "S")], "region string, macro_region string, risk_segment string").write.parquet(paths.regions)
    retention.build_silver_and_marts(spark, paths)
    report = {r.layer: (r.rows_before, r.rows_erased, r.rows_after) for r in retention.erase_expired_customers(spark, paths, dt.datetime(2024, 7, 1)).collect()}
    left = {r.event_id for r in spark.read.parquet(paths.bronze).collect()}
    assert left == {2, 3, 4, 5, 7, 8, 9}
    assert {r.event_id for r in spark.read.parquet(paths.silver).collect()} == left
    assert report["bronze"] == report["silver"] == (11, 4, 7) and report["collection_sheet"] == (3, 1, 2)
    assert spark.read.parquet(f"{paths.marts}/loan_current_state").where("customer_id = 'OLD'").count() == 0
    again = retention.erase_expired_customers(spark, paths, dt.datetime(2024, 7, 1)).collect()
    assert all(r.rows_erased == 0 for r in again)


def test_refining_a_history_whose_types_changed(spark, scratch):
    stamp = "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS ingest_timestamp, 's' AS source_system, 'FACT' AS ingest_type, 'f' AS source_file"
    for day, columns in (("2024-01-01", "1L AS id, '7' AS days"), ("2024-01-02", "2L AS id, 8L AS days"), ("2024-01-03", "3L AS id, 9.5D AS days, 'n' AS note")):
        spark.sql(f"SELECT {columns}, {stamp}").write.parquet(f"{scratch}/bronze/ingest_date={day}")
    spark.sql(f"SELECT 4L AS id, {stamp}").write.parquet(f"{scratch}/bronze/ingest_date=2024-01-03/branch")
    silver = refine_drifting_bronze(spark, f"{scratch}/bronze", f"{scratch}/silver")
    assert dict(silver.dtypes)["days"] == "double" and dict(silver.dtypes)["ingest_date"] == "date"
    got = sorted((r.id, r.days, r.note, r.ingest_date.day) for r in silver.collect())
    assert got == [(1, 7.0, None, 1), (2, 8.0, None, 2), (3, 9.5, "n", 3), (4, None, None, 3)]


def test_statement_months_become_rows(spark):
    wide = spark.createDataFrame([("A", "1.5", None, "7", "x"), ("B", None, None, None, "y")], "loan string, `Balance 2024-01` string, `DPD 2024-01` string, `DPD 2024-02` string, Branch string")
    measures = {"Balance": ("balance", "double"), "DPD": ("days", "bigint")}
    assert sorted(map(tuple, months_to_rows(wide, measures, ["loan"]).collect())) == [("A", "2024-01", 1.5, None), ("A", "2024-02", None, 7)]
    with pytest.raises(ValueError):
        months_to_rows(wide.select("loan", "Branch"), measures, ["loan"])


def test_a_loans_only_row_is_its_first_delivery():
    row = pd.DataFrame({"loan_id": ["L1"], "alerted_at": [dt.datetime(2025, 1, 1)], "days_past_due": [40]})
    assert _first_deliveries(row) is row
    more = pd.concat([row.assign(days_past_due=35), row, row.assign(alerted_at=dt.datetime(2025, 1, 2), days_past_due=90)])
    assert _first_deliveries(more).values.tolist() == row.values.tolist()
