"""Landing ingestion, Bronze reruns, streaming restarts, CSV export and drifted Parquet trees."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from loanlake.plans.export import exported_file_rows
from loanlake.plans.silver import refine_to_table
from loanlake.session import prepare
from loanlake.sources.files import has_in_subfolders
from loanlake.sources.parquet_tree import read_parquet_tree
from loanlake.sources.sinks import export_chunked_csv, read_exported_csv
from loanlake.streaming import ingest


def write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_stream_restart_adds_only_new_files(spark, scratch):
    land, out, ckpt = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ckpt"
    os.makedirs(land)
    write(f"{land}/f1.csv", "a,b\n1,2\n")
    write(f"{land}/f2.csv", "b,a\n4,3\n")
    counts = []
    ingest.run_landing_to_bronze(spark, land, out, ckpt, ["a", "b"], "s", "FACT", max_files_per_trigger=1)
    counts.append(spark.read.parquet(out).count())
    ingest.run_landing_to_bronze(spark, land, out, ckpt, ["a", "b"], "s", "FACT", max_files_per_trigger=1)
    counts.append(spark.read.parquet(out).count())
    write(f"{land}/f3.csv", "a,b\n5,6\n")
    ingest.run_landing_to_bronze(spark, land, out, ckpt, ["a", "b"], "s", "FACT", max_files_per_trigger=1)
    rows = spark.read.parquet(out)
    counts.append(rows.count())
    assert counts == [2, 2, 3]
    assert sorted((r["a"], r["b"]) for r in rows.collect()) == [("1", "2"), ("3", "4"), ("5", "6")]


def test_chunked_export_round_trip(spark, scratch):
    # Made-up rows with the characters a lossy CSV round trip would damage.
    rows = [
        (i, f"note {i}" if i % 3 else None, 0.1 * i, dt.datetime(2024, 1, 1, 0, 0, 0, i))
        for i in range(1, 1201)
    ] + [
        (5000, ' padded, "quoted" ', 1e-300, dt.datetime(2024, 2, 29, 23, 59, 59, 999999)),
        (5001, "tab\tand\nnewline", -0.0, None),
        (5002, "Café NFD", float("1.7976931348623157e308"), dt.datetime(1999, 12, 31)),
        (5003, "", None, None),
        (5003, "", None, None),
    ]
    df = spark.createDataFrame(rows, "id bigint, text string, x double, t timestamp_ntz")
    path = f"{scratch}/export"
    export_chunked_csv(df, path, 500)
    back = read_exported_csv(spark, path, df.schema)
    per_file = exported_file_rows(spark, path, df.schema).collect()
    assert all(1 <= r["rows"] <= 500 for r in per_file)
    assert sum(r["rows"] for r in per_file) == df.count()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_parquet_tree_widens_types(spark, scratch):
    root = f"{scratch}/tree"
    spark.createDataFrame([(1, 2, "a")], "id bigint, dpd bigint, notes string").write.parquet(f"{root}/d=2024-01-01")
    spark.createDataFrame([(2, 2.5, "b")], "id bigint, dpd double, notes string").write.parquet(f"{root}/d=2025-01-01")
    spark.createDataFrame([(3, 3.0)], "id bigint, dpd double").write.parquet(f"{root}/d=2026-01-01")
    tree = read_parquet_tree(spark, root)
    assert dict(tree.dtypes)["dpd"] == "double"
    got = sorted((r["id"], r["dpd"], r["notes"], str(r["d"])) for r in tree.collect())
    assert got == [(1, 2.0, "a", "2024-01-01"), (2, 2.5, "b", "2025-01-01"), (3, 3.0, None, "2026-01-01")]
    with pytest.raises(FileNotFoundError):
        os.makedirs(f"{scratch}/none")
        read_parquet_tree(spark, f"{scratch}/none")


def write_landing(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w") as out:
        out.write(text)


def test_parquet_tree_reads_plain_subfolders_and_mixed_partitions(spark, scratch):
    root = f"{scratch}/tree"
    spark.sql("SELECT 1L AS id").write.parquet(f"{root}/old/january")
    spark.sql("SELECT 2L AS id").write.parquet(f"{root}/d=2024-01-01")
    spark.sql("SELECT 3L AS id, 'x' AS note").write.mode("append").parquet(f"{root}/d=2024-01-01")
    spark.sql("SELECT 'four' AS id").write.parquet(f"{root}/d=2024-01-02")
    spark.sql("SELECT 5L AS id").write.mode("append").parquet(f"{root}/d=2024-01-02")
    spark.sql("SELECT 6L AS id").write.mode("append").parquet(root)
    got = sorted((r["id"], r["note"], str(r["d"])) for r in read_parquet_tree(spark, root).collect())
    assert got == [
        ("1", None, "None"), ("2", None, "2024-01-01"), ("3", "x", "2024-01-01"),
        ("5", None, "2024-01-02"), ("6", None, "None"), ("four", None, "2024-01-02"),
    ]


def test_refinement_stores_row_counts(spark, scratch):
    refine_to_table(spark, spark.sql("SELECT * FROM VALUES (1, 'a'), (1, 'a'), (2, 'b') AS t(id, name)"), f"{scratch}/silver")
    assert tuple(spark.read.parquet(f"{scratch}/silver_row_counts").first()) == (3, 2)


def test_small_files_share_a_micro_batch(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    for i in range(20):
        with open(f"{scratch}/landing/{i}.csv", "w") as f:
            f.write(f"a\n{i}\n")
    ingest.run_landing_to_bronze(spark, f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/checkpoint", None, "s", "FACT")
    rows = spark.read.parquet(f"{scratch}/bronze")
    assert rows.count() == 20 and rows.select("ingest_batch").distinct().count() == 1


def test_many_files_are_listed_in_few_tasks(spark, scratch):
    prepare(spark)
    for n in range(150):
        with open(f"{scratch}/{n}.csv", "w") as out:
            out.write(f"id\n{n}\n")
    context = spark.sparkContext
    context.setJobGroup("listing", "many single files")
    try:
        read = spark.read.text([f"{scratch}/{n}.csv" for n in range(150)])
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) < 100
    assert read.where("value != 'id'").count() == 150


def test_subfolders_are_searched_at_once(spark, scratch):
    for folder in ("day=1/batch=0", "day=2", "other/late=1"):
        os.makedirs(f"{scratch}/{folder}")
    assert has_in_subfolders(spark, scratch, "day=*", "batch=*")
    assert not has_in_subfolders(spark, scratch, "day=*", "late=*")
    assert not has_in_subfolders(spark, scratch, "month=*", "*")
