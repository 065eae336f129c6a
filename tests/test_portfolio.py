"""Portfolio operators on small made-up histories: ties, borders between days, and laws that always hold."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from loanlake.operators import balances, spells
from loanlake.operators.matching import nearest_event
from loanlake.operators.slices import ranked, running_sums
from loanlake.plans import portfolio
from loanlake.session import checkpoint_root

START = dt.datetime(2024, 1, 30, 22)
SCHEMA = "loan_id string, event_time timestamp_ntz, event_id long, ingest_timestamp timestamp_ntz, source_file string, days_past_due long"


def test_spells_cross_days_and_ties(spark):
    checkpoint_root(spark)
    rng = random.Random(8)
    rows = [("HOT", START + dt.timedelta(hours=rng.randint(0, 200)), rng.choice([None, *range(40)]), START, "f", rng.choice([0, 0, 10, 45, 95])) for _ in range(600)]
    rows += [("ONE", START, 1, START, "f", 0), (None, START, 1, START, "f", 0), ("NEG", START, 1, START, "f", -1), ("NUL", None, 1, START, "f", 5)]
    found = spells.delinquency_spells(spark.createDataFrame(rows, SCHEMA)).orderBy("loan_id", "spell").collect()
    bucket = lambda d: {0: "current", 10: "1-30", 45: "31-60", 95: "91+"}[d]
    expected = []
    for _, time, event_id, _, _, days in sorted((r for r in rows if r[0] == "HOT"), key=lambda r: (r[1], -1 if r[2] is None else r[2], r[5])):
        if expected and expected[-1][0] == bucket(days):
            expected[-1][2] += 1
        else:
            expected.append([bucket(days), time, 1])
    hot = [r for r in found if r.loan_id == "HOT"]
    assert [[r.bucket, r.start_time, r.events] for r in hot] == expected
    assert [r.spell for r in hot] == list(range(1, len(expected) + 1))
    assert [r.end_time for r in hot] == [e[1] for e in expected[1:]] + [None]
    assert [(r.loan_id, r.spell, r.end_time) for r in found if r.loan_id != "HOT"] == [("ONE", 1, None)]


def test_nearest_event_prefers_fewest_days_then_earliest_then_lowest_id(spark):
    day = lambda n, hour=0: dt.datetime(2024, 3, 10, hour) + dt.timedelta(days=n)
    payments = spark.createDataFrame([("A", day(0, 9)), ("A", day(0, 9)), ("B", day(0)), ("C", day(0)), ("D", day(0))], "loan_id string, fecha_pago timestamp_ntz")
    events = spark.createDataFrame(
        [("A", day(-2, 23), 5), ("A", day(2, 1), 4), ("A", day(-3), 1), ("B", day(1), None), ("B", day(1), 9), ("B", day(1), 7), ("C", day(6), 1), (None, day(0), 3)],
        "loan_id string, event_time timestamp_ntz, event_id long",
    )
    got = sorted((r.loan_id, r.event_id, r.days_apart) for r in nearest_event(payments, events).where("event_id > 0").collect())
    assert got == [("A", 5, -2), ("A", 5, -2), ("B", 7, 1)]
    assert nearest_event(payments, events).where("event_time IS NULL AND days_apart IS NULL").count() == 2


def test_roll_forward_adds_up_without_gaps(spark, sf0001):
    months = [r.asDict() for r in portfolio.portfolio_roll_forward(spark, sf0001).orderBy("macro_region", "risk_segment", "cohort_month").collect()]
    before = {}
    for m in months:
        group = (m["macro_region"], m["risk_segment"])
        assert abs(m["opening"] + m["disbursed"] - m["repaid"] - m["written_off"] + m["other"] - m["closing"]) < 0.006
        if group in before:
            year, month = map(int, before[group]["cohort_month"].split("-"))
            assert m["cohort_month"] == f"{year + month // 12}-{month % 12 + 1:02}" and m["opening"] == before[group]["closing"]
        else:
            assert m["opening"] == 0
        before[group] = m
    assert len({m["cohort_month"] for m in before.values()}) == 1


def test_concentration_laws(spark, sf0001):
    rows = portfolio.exposure_concentration(spark, sf0001)
    book = {r.holder_type: r for r in rows.where("scope = 'book'").collect()}
    regions = {r.holder_type: r.b for r in rows.where("scope = 'region'").groupBy("holder_type").agg(F.sum("balance").alias("b")).collect()}
    for kind in ("customer", "component"):
        assert regions[kind] == pytest.approx(book[kind].balance)
    assert book["component"].balance == book["customer"].balance
    assert book["component"].herfindahl >= book["customer"].herfindahl - 1e-12
    empty = spark.createDataFrame([], "holder_type string, holder string, region string, balance double")
    assert balances.concentration(empty).count() == 0


def test_ranks_and_sums_carry_over_from_slice_to_slice(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["A", "A", "A", None]), rng.choice([-5.0, 0.0, 0.001, rng.uniform(-1e6, 1e6), float("inf")]), i) for i in range(300)]
    table = spark.createDataFrame(rows, "region string, value double, id long")
    summed = running_sums(table.withColumn("one", F.lit(1)), ["region"], "value", ["one"]).collect()
    assert len(summed) == len(rows)
    assert all(r.one_so_far == sum(g == r.region and v <= r.value for g, v, _ in rows) for r in summed)
    rows += [("A", None, 1000), ("A", None, 999), (None, None, 998)]
    places = ranked(spark.createDataFrame(rows, table.schema), "region", "value", "id", "place").collect()
    order = lambda r: (r[1] is None, -(r[1] or 0), r[2])
    expected = {r[2]: i + 1 for g in ("A", None) for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=order))}
    assert {r.id: r.place for r in places} == expected
