"""State of the streamed marts over many micro-batches, with retries, against the batch computation."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from loanlake.streaming.runs import MergedRuns


def total(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def test_runs_stay_few_and_count_each_batch_once(spark, scratch):
    runs, expected = MergedRuns(f"{scratch}/runs", total), Counter()
    assert runs.read(spark) is None
    for batch_id in range(21):
        rows = [(None if k == 2 else f"k{k}", batch_id + k) for k in range(batch_id % 4)]  # every fourth batch is empty
        frame = spark.createDataFrame(rows, "key string, n long").coalesce(1)
        runs.add(frame, batch_id)
        if batch_id % 3 == 0:
            runs.add(frame, batch_id)
        before = Counter(expected)
        expected.update(dict(rows))
        if batch_id % 5 == 4:
            assert {r.key: r.n for r in total(runs.read(spark)).collect()} == expected
            assert {r.key: r.n for r in total(runs.read(spark, before=batch_id)).collect()} == before
    assert sum(name.startswith("run_level=") for name in os.listdir(f"{scratch}/runs")) <= 5


@pytest.fixture(scope="module")
def events(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/loan_events.parquet").dropDuplicates().persist()


def slices(events, n=5):
    return [events.where(F.pmod(F.xxhash64("event_id", "ingest_timestamp"), F.lit(n)) == i) for i in range(n)]
