"""Portfolio balances over time and their concentration on holders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.credit import month_index
from loanlake.operators.spells import EVENT_ORDER, with_previous

# Movements by event type; all others, and events without a type, are "other".
MOVEMENTS = {"disbursed": ("DISBURSEMENT", "DRAWDOWN"), "repaid": ("PAYMENT",), "written_off": ("WRITE_OFF",)}
# Amounts are added as decimals, so totals don't depend on the order of rows.
AMOUNT = "decimal(30,6)"


def roll_forward(events: DataFrame, classes: DataFrame) -> DataFrame:
    """Opening, movements and closing balance per calendar month and class of loans.

    ``classes`` gives each ``loan_id`` its ``macro_region`` and ``risk_segment``; nulls are classes too.
    An event moves its loan's balance by the difference to the event before.  Every class has a row for
    each month from its first event to the last event of all, so opening + disbursed - repaid -
    written_off + other = closing holds throughout.  Events without loan, time or balance are left out.
    """
    known = events.where(F.col("loan_id").isNotNull() & F.col("event_time").isNotNull() & F.col("outstanding_balance").isNotNull())
    order = [*EVENT_ORDER, "outstanding_balance", "event_type"]
    moved = with_previous(known.select("loan_id", *order), "outstanding_balance", order, "earlier")
    by = F.col("outstanding_balance").cast(AMOUNT) - F.coalesce(F.col("earlier"), F.lit(0.0)).cast(AMOUNT)
    kind = F.lit("other")
    for name, types in MOVEMENTS.items():
        kind = F.when(F.col("event_type").isin(*types), F.lit(name)).otherwise(kind)
    moved = moved.select("loan_id", month_index(F.col("event_time")).alias("month"), kind.alias("kind"), by.alias("by"))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("by"))), F.lit(0)).cast(AMOUNT).alias(name)

    names = [*MOVEMENTS, "other"]
    per_loan = moved.groupBy("loan_id", "month").agg(*map(total, names))
    keys = ["macro_region", "risk_segment"]
    per_class = per_loan.join(classes.select("loan_id", *keys), "loan_id", "left").groupBy(*keys, "month").agg(
        *[F.sum(n).cast(AMOUNT).alias(n) for n in names]
    )
    # A row per month and class from here on.
    last = per_class.agg(F.max("month").alias("last"))
    later = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    spans = per_class.withColumn("later", later).join(F.broadcast(last))
    until = F.coalesce(F.col("later") - 1, F.col("last"))
    filled = spans.withColumn("at", F.explode(F.sequence("month", until)))
    amounts = {n: F.when(F.col("at") == F.col("month"), F.col(n)).otherwise(F.lit(0).cast(AMOUNT)) for n in names}
    filled = filled.select(*keys, "at", *[amounts[n].alias(n) for n in names])
    change = F.col("disbursed") + F.col("repaid") + F.col("written_off") + F.col("other")
    closing = F.sum(change).over(Window.partitionBy(*keys).orderBy("at"))
    cents = lambda c: F.round(c, 2).cast("double")
    return filled.withColumn("closing", closing).select(
        F.format_string("%04d-%02d", F.floor(F.col("at") / 12), F.col("at") % 12 + 1).alias("cohort_month"), *keys,
        cents(F.col("closing") - change).alias("opening"), cents(F.col("disbursed")).alias("disbursed"),
        cents(-F.col("repaid")).alias("repaid"), cents(-F.col("written_off")).alias("written_off"),
        cents(F.col("other")).alias("other"), cents(F.col("closing")).alias("closing"),
    )


def concentration(holdings: DataFrame, top: int = 10) -> DataFrame:
    """How much of the balance the largest holders have, over the whole book and per region.

    ``holdings`` has ``holder_type``, ``holder``, ``region`` and ``balance``, one row per loan and type.
    Holders are summed before they are ranked, and each task keeps only its ``top`` largest, so no
    scope's holders come together in one place.
    """
    scopes = F.array(
        F.struct(F.lit("book").alias("scope"), F.lit(None).cast("string").alias("region")),
        F.struct(F.lit("region").alias("scope"), F.col("region").alias("region")),
    )
    keys = ["holder_type", "scope", "region"]
    held = holdings.select("holder_type", "holder", F.col("balance").cast(AMOUNT).alias("balance"), F.explode(scopes).alias("in"))
    held = held.groupBy("holder_type", "in.scope", "in.region", "holder").agg(F.sum("balance").cast("double").alias("balance"))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("balance").desc(), "holder"))
    largest = held.withColumn("rank", rank).where(F.col("rank") <= top).groupBy(*keys).agg(F.sum("balance").alias("largest"))
    totals = held.groupBy(*keys).agg(
        F.count("balance").alias("holders"), F.sum("balance").alias("balance"), F.sum(F.col("balance") * F.col("balance")).alias("squares")
    )
    same = [totals[k].eqNullSafe(largest[k]) for k in keys]
    return totals.join(largest, same[0] & same[1] & same[2]).select(
        *[totals[k] for k in keys], "holders", F.round(totals["balance"], 2).alias("balance"),
        (F.col("largest") / totals["balance"]).alias("top10_share"), (F.col("squares") / totals["balance"] / totals["balance"]).alias("herfindahl"),
    )
