"""Running sums and ranks over large groups, taken slice by slice.

A window over a whole region or month would bring all its rows to one task.  Values are dealt to slices
that keep their order instead; small sums per slice carry over from one slice to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_slice(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises; values about 1 % apart get different ones."""
    return F.round(F.signum(value) * F.log1p(F.abs(value)) * 100, 0)


def running_sums(rows: DataFrame, keys: list[str], value: str, amounts: list[str]) -> DataFrame:
    """Adds ``<amount>_so_far``: each amount summed over all rows of the same keys with at most this ``value``.

    ``value`` is a number and never null.
    """
    sliced = rows.withColumn("slice", value_slice(F.col(value)))
    per_slice = sliced.groupBy(*keys, "slice").agg(*[F.sum(a).alias(f"{a}_before") for a in amounts])
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = per_slice.select(
        *[F.col(k).alias(f"in_{k}") for k in [*keys, "slice"]],
        *[F.coalesce(F.sum(f"{a}_before").over(earlier), F.lit(0)).alias(f"{a}_before") for a in amounts],
    )
    within = Window.partitionBy(*keys, "slice").orderBy(value)
    summed = sliced.select("*", *[F.sum(a).over(within).alias(f"{a}_within") for a in amounts])
    same = F.lit(True)
    for k in [*keys, "slice"]:
        same = same & F.col(k).eqNullSafe(F.col(f"in_{k}"))
    return summed.join(before, same).select(*rows.columns, *[(F.col(f"{a}_before") + F.col(f"{a}_within")).alias(f"{a}_so_far") for a in amounts])


def ranked(rows: DataFrame, key: str, value: str, tie: str, name: str) -> DataFrame:
    """Adds the place of each row within ``key`` by falling ``value``, nulls last, ties by ``tie``."""
    sliced = rows.withColumn("slice", -value_slice(F.col(value)))
    counts = sliced.groupBy(key, "slice").agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.partitionBy(key).orderBy(F.col("slice").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col(key).alias("in_key"), F.col("slice").alias("in_slice"), F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy(key, "slice").orderBy(F.col(value).desc_nulls_last(), tie))
    same = F.col(key).eqNullSafe(F.col("in_key")) & F.col("slice").eqNullSafe(F.col("in_slice"))
    return sliced.withColumn("within", within).join(before, same).select(*rows.columns, (F.col("before") + F.col("within")).alias(name))
