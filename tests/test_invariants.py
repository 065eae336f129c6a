"""Invariants: refinement is idempotent and results do not depend on partitioning."""

import pytest

from loanlake.operators.enrich import enrich_events
from loanlake.plans.common import silver_events, silver_events_of, silver_regions
from loanlake.plans.gold import cohort_mart, current_state_mart
from tests.oracle import compare


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_silver_refinement_is_idempotent(spark, sf001):
    once = silver_events(spark, sf001)
    twice = silver_events_of(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_marts_do_not_depend_on_partitioning(spark, sf001, partitions):
    def marts():
        enriched = enrich_events(silver_events(spark, sf001), silver_regions(spark, sf001))
        return collect(cohort_mart(enriched)), collect(current_state_mart(enriched))

    base_cohorts, base_current = marts()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        cohorts, current = marts()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert compare(cohorts, base_cohorts)[0]
    assert compare(current, base_current)[0]
