"""Data-quality measures: duplicate ids, business-rule violations and null rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.credit import percent

# Names of the business rules of a loan event, in reporting order.
RULE_NAMES = ("negative_days_past_due", "negative_balance", "interest_rate_out_of_range")


def rules() -> dict[str, Column]:
    """Business rules of a loan event; a null value never breaks a rule."""
    return {
        "negative_days_past_due": F.col("days_past_due") < 0,
        "negative_balance": F.col("outstanding_balance") < 0,
        "interest_rate_out_of_range": (F.col("interest_rate") < 0) | (F.col("interest_rate") > 1),
    }

CRITICAL_COLUMNS = ("loan_id", "customer_id", "event_time")


def rule_flags() -> dict[str, Column]:
    """Each rule as a boolean that is false (not null) for null inputs."""
    return {name: F.coalesce(rule, F.lit(False)) for name, rule in rules().items()}


def distinct_with_nulls(*cols: str) -> Column:
    """Exact distinct count where null is one value of its own."""
    return F.count_distinct(F.struct(*cols))


def silver_quality_row(silver: DataFrame) -> DataFrame:
    """One fused aggregate with every Silver quality figure."""
    flags = rule_flags()
    return silver.agg(
        F.count(F.lit(1)).alias("rows"),
        distinct_with_nulls("event_id").alias("distinct_event_ids"),
        *[F.count_if(flag).alias(name) for name, flag in flags.items()],
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in CRITICAL_COLUMNS],
    ).withColumn("duplicate_ids", F.col("rows") - F.col("distinct_event_ids"))


def unpivot(df: DataFrame, ids: Sequence[str], values: Sequence[str], name: str, value: str) -> DataFrame:
    return df.unpivot(list(ids), list(values), name, value)


def duplicate_event_ids(silver: DataFrame) -> DataFrame:
    """Silver rows, distinct event ids (null as one value) and the surplus."""
    return silver_quality_row(silver).select(
        F.col("rows").cast("bigint"), F.col("distinct_event_ids").cast("bigint"),
        F.col("duplicate_ids").cast("bigint"),
    )


def rule_violation_counts(silver: DataFrame) -> DataFrame:
    """One row per business rule with the number of Silver rows breaking it."""
    row = silver.agg(*[F.count_if(flag).cast("bigint").alias(name) for name, flag in rule_flags().items()])
    return unpivot(row, [], list(RULE_NAMES), "rule", "violations")


def critical_null_rates(silver: DataFrame, columns: Sequence[str] = CRITICAL_COLUMNS) -> DataFrame:
    """Null rows and percentage of nulls per critical column."""
    return null_rates(silver, columns)


def null_rates(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null rows and percentage per column (NaN in a double column counts as null)."""
    columns = list(df.columns) if columns is None else list(columns)
    dtypes = dict(df.dtypes)

    def is_null(c: str) -> Column:
        col = F.col(c)
        if dtypes[c] in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    row = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(is_null(c)).cast("bigint").alias(f"n{i}") for i, c in enumerate(columns)],
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows"))
        for i, c in enumerate(columns)
    ])).alias("__s")
    return row.select("__total", stacked).select(
        F.col("__s.column_name").alias("column_name"),
        F.col("__s.null_rows").alias("null_rows"),
        percent(F.col("__s.null_rows"), F.col("__total")).alias("null_pct"),
    )


def quality_breakdown(silver: DataFrame, quarantined: int | Column = 0) -> DataFrame:
    """Valid, quarantined and duplicate buckets of the Silver rows."""
    q = silver_quality_row(silver)
    quarantined_col = quarantined if isinstance(quarantined, Column) else F.lit(quarantined)
    row = q.select(
        (F.col("rows") - F.col("duplicate_ids")).cast("bigint").alias("valid"),
        quarantined_col.cast("bigint").alias("quarantined"),
        F.col("duplicate_ids").cast("bigint").alias("duplicate"),
    )
    return unpivot(row, [], ["valid", "quarantined", "duplicate"], "bucket", "rows")


def quarantine_checks() -> list[tuple[str, Column]]:
    """The checks a Silver event must pass to stay out of quarantine, in reporting order."""
    return [
        *rules().items(),
        ("missing_loan_id", F.col("loan_id").isNull()),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_event_time", F.col("event_time").isNull()),
    ]


def with_quarantine_reasons(silver: DataFrame) -> DataFrame:
    """Add the ordered list of broken checks and the quarantined flag to every row."""
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(check, F.lit(False)), F.lit(name)) for name, check in quarantine_checks()]),
        lambda x: x.isNotNull(),
    )
    return silver.withColumn("reasons", reasons).withColumn("quarantined", F.size("reasons") > 0)
