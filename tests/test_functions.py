"""Scalar expressions: NA tokens, stripping, number and timestamp parsing, names."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanlake.functions.parse import parse_bigint, parse_double, parse_timestamp
from loanlake.functions.text import UNICODE_WHITESPACE, clean_column, clean_text, null_na_tokens, strip_text
from loanlake.operators.cleaning import ColumnCollisionError, column_name_map, normalize_name
from loanlake.schema import NA_TOKENS


def one_col(spark, values, ddl="s string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_na_tokens_become_null(spark):
    df = one_col(spark, list(NA_TOKENS) + ["NaNa", "0", " NA"])
    out = [r[0] for r in df.select(null_na_tokens(F.col("s"))).collect()]
    assert out[: len(NA_TOKENS)] == [None] * len(NA_TOKENS)
    assert out[len(NA_TOKENS):] == ["NaNa", "0", " NA"]


def test_strip_matches_python_whitespace(spark):
    assert UNICODE_WHITESPACE == "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
    raw = ["\ta\n", " b c　", "nan", " nan ", None, "", "NaN"]
    df = one_col(spark, raw)
    got = df.select(strip_text(F.col("s")).alias("a"), clean_text(F.col("s")).alias("b")).collect()
    assert [r["a"] for r in got] == ["a", "b c", "nan", "nan", None, "", "NaN"]
    assert [r["b"] for r in got] == ["a", "b c", None, None, None, "", "NaN"]


@pytest.mark.parametrize(
    "text, expected",
    [("1,234.5", 1234.5), ("1,5", 15.0), ("007", 7.0), ("1e3", 1000.0), ("12f", None), ("$5", None),
     (" 42 ", 42.0), ("NaN", None), ("inf", None), (".5", 0.5), ("-3", -3.0)],
)
def test_parse_double(spark, text, expected):
    assert one_col(spark, [text]).select(parse_double(F.col("s"))).first()[0] == expected


def test_parse_double_keeps_commas_when_asked(spark):
    assert one_col(spark, ["12,345.60"]).select(parse_double(F.col("s"), remove_commas=False)).first()[0] is None


def test_parse_bigint_keeps_precision(spark):
    got = one_col(spark, ["9007199254740993", "9223372036854775808", "1.0"]).select(parse_bigint(F.col("s"))).collect()
    assert [r[0] for r in got] == [9007199254740993, None, None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("03/04/2024", dt.datetime(2024, 3, 4)),
        ("2024-03-05T10:00:00+02:00", dt.datetime(2024, 3, 5, 8, 0)),
        ("2024-03-05 10:00:00-05:30", dt.datetime(2024, 3, 5, 15, 30)),
        ("2024-02-30", None),
        ("2024", None),
        ("12345-01-01", None),
        ("2024/2/3 5:07", dt.datetime(2024, 2, 3, 5, 7)),
        ("11/5/2023", dt.datetime(2023, 11, 5)),
        (" 2023-01-03 14:08:43 ", dt.datetime(2023, 1, 3, 14, 8, 43)),
        ("pending", None),
        ("2/29/2023", None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert one_col(spark, [text]).select(parse_timestamp(F.col("s"))).first()[0] == expected


def test_normalize_names_and_collisions():
    assert normalize_name(" Amt./Due ") == "amt_due"
    assert normalize_name(" Event ID ") == "event_id"
    with pytest.raises(ColumnCollisionError) as err:
        column_name_map(["A b", "a/b"])
    assert "A b" in str(err.value) and "a/b" in str(err.value)


def test_a_stored_column_is_cleaned_like_any_text(spark):
    edges = ["", " ", "!", "~", "\x7f", "\x7fa", "a\x7f", "a", "é", "日本", "a b", "nan", "NaN", *UNICODE_WHITESPACE]
    df = one_col(spark, [None, *edges, *[f"{e}x" for e in edges], *[f"x{e}" for e in edges], *[f"{e}nan" for e in edges], *[f"nan{e}" for e in edges]])
    rows = df.select("s", clean_column("s").alias("got"), clean_text(F.col("s")).alias("expected")).collect()
    assert [r.s for r in rows if r.got != r.expected] == []
