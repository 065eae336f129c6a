"""State that grows with every micro-batch, kept in a few merged runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.sources.files import exists
from loanlake.sources.sinks import write_partitioned


class MergedRuns:
    """Rows gathered over micro-batches, merged like the digits of a binary counter.

    The n-th addition joins the runs on all levels below n's lowest set bit and writes the result to
    that bit's level, so n additions leave as many runs as n has set bits, and a row is rewritten
    about log2(n) times.  The level written holds nothing that still counts, so a batch that stopped
    midway finds all it needs when it is retried, and nothing has to be deleted.

    ``merge`` reduces the rows of several runs to one run's; its result must not depend on their order.
    Batches without rows leave the runs as they are.
    """

    def __init__(self, folder: str, merge: Callable[[DataFrame], DataFrame]):
        self.folder = folder
        self.merge = merge

    def _runs(self, spark: SparkSession, before: int | None) -> tuple[int, DataFrame | None]:
        """The number of additions (before a batch), and the rows of the runs they left."""
        if not exists(spark, self.folder):
            return 0, None
        rows = spark.read.parquet(self.folder)
        earlier = rows if before is None else rows.where(F.col("run_batch") < before)
        last = earlier.agg(F.max("run")).first()[0] or 0
        levels = [level for level in range(last.bit_length()) if last >> level & 1]
        return last, rows.where(F.col("run_level").isin(levels))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Adds a batch's rows, merged already; adding the same batch again replaces them."""
        if rows.isEmpty():
            return
        last, stored = self._runs(rows.sparkSession, batch_id)
        run = last + 1
        level = (run & -run).bit_length() - 1
        if level:
            rows = self.merge(rows.unionByName(stored.where(F.col("run_level") < level).select(*rows.columns)))
        numbers = {"run": F.lit(run).cast("long"), "run_batch": F.lit(batch_id).cast("long"), "run_level": F.lit(level)}
        write_partitioned(rows.withColumns(numbers), self.folder, "run_level")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The rows of all runs (before a batch), not merged with each other; None if there are none."""
        last, rows = self._runs(spark, before)
        return rows.drop("run", "run_batch", "run_level") if last else None
