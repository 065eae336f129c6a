"""Generic refinement: profiling, type choice, empty data, trimming, deduplication."""

from pyspark.sql import functions as F

from loanlake.operators.cleaning import profile_table, refine, trim_strings


def dirty_table(spark):
    # Made-up rows in the shape of a raw spreadsheet export, with deliberate defects.
    rows = []
    for k in range(1, 41):
        rows.append((
            str(k),
            "unknown" if k % 20 == 0 else f" {1 + k % 9},250.5",
            "X" if k % 5 == 0 else str(k % 97),
            "pending" if k % 10 == 0 else f"2024-01-{1 + k % 28:02d}",
            "pending" if k % 2 == 0 else f"2024-02-{1 + k % 28:02d}",
            f"{k * 10.25:.2f}",
            " nan " if k % 7 == 0 else f"  note {k} ",
            None,
            "true" if k % 2 else "false",
        ))
    rows.append(rows[0])
    rows.append((None,) * 9)
    rows.append(("  ", "nan", "None", "", " ", "\t", "nan", None, " "))
    schema = ", ".join(f"`{c}` string" for c in [
        " Event ID ", "Amt./Due", "Mixed Code", "Opened", "Fecha Pago", "Outstanding Balance", "Note", "Empty Col", "Flag",
    ])
    return spark.createDataFrame(rows, schema)


def test_refine_types_and_rows(spark):
    result = refine(dirty_table(spark))
    types = dict(result.frame.dtypes)
    assert types == {
        "event_id": "bigint", "amt_due": "double", "mixed_code": "string", "opened": "timestamp_ntz",
        "fecha_pago": "timestamp_ntz", "outstanding_balance": "double", "note": "string", "flag": "boolean",
    }
    rows = result.frame.collect()
    assert len(rows) == 40
    by_id = {r["event_id"]: r for r in rows}
    assert by_id[7]["note"] is None and by_id[1]["note"] == "note 1"
    assert by_id[3]["amt_due"] == 4250.5 and by_id[20]["amt_due"] is None
    assert by_id[11]["outstanding_balance"] == 112.75
    assert by_id[10]["opened"] is None and by_id[2]["fecha_pago"] is None


def test_profile_is_one_aggregate(spark):
    profile = profile_table(dirty_table(spark).toDF(*[f"c{i}" for i in range(9)]))
    assert profile.rows == 43 and profile.kept_rows == 41
    empty = [p for p in profile.columns if p.chosen_type == "dropped"]
    assert [p.name for p in empty] == ["c7"]


def test_thresholds(spark):
    nine_of_ten = spark.createDataFrame([(str(i),) for i in range(9)] + [("x",)], "a string")
    eight_of_ten = spark.createDataFrame([(str(i),) for i in range(8)] + [("x",), ("y",)], "a string")
    blanks = spark.createDataFrame([(" ",), ("",), ("nan",)], "a string")
    assert dict(refine(nine_of_ten).frame.dtypes)["a"] == "bigint"
    assert dict(refine(eight_of_ten).frame.dtypes)["a"] == "string"
    assert dict(refine(blanks).frame.dtypes)["a"] == "string"
    dates8 = spark.createDataFrame([(f"2024-01-0{i + 1}",) for i in range(8)] + [("x",), ("y",)], "when_seen string")
    dates7 = spark.createDataFrame([(f"2024-01-0{i + 1}",) for i in range(7)] + [("x",), ("y",), ("z",)], "seen string")
    assert dict(refine(dates8).frame.dtypes)["when_seen"] == "timestamp_ntz"
    assert dict(refine(dates7).frame.dtypes)["seen"] == "string"
    hints = spark.createDataFrame([("UTC-5", "call back"), ("GMT-05:00", "x")], "time_zone string, comments string")
    assert dict(refine(hints).frame.dtypes) == {"time_zone": "string", "comments": "string"}


def test_trim_is_idempotent(spark):
    df = spark.createDataFrame([("\ta\n",), ("nan",), (None,), ("",)], "s string")
    once = trim_strings(df)
    twice = trim_strings(once)
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert [r[0] for r in once.collect()] == ["a", None, None, ""]


def test_dedup_keeps_lineage_copies(spark):
    df = spark.createDataFrame(
        [(1, "a", "f1"), (1, "a", "f1"), (1, "a", "f2")], "id bigint, v string, source_file string"
    )
    out = refine(df, exclude=["source_file"]).frame
    assert out.count() == 2


def test_empty_table_keeps_columns(spark):
    df = spark.createDataFrame([], "a string, b string")
    assert refine(df).frame.columns == ["a", "b"]
