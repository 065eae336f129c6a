"""Portfolio jobs over whole loan histories: reconciliation, spells, roll-forward, concentration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.functions.credit import is_in_default
from loanlake.operators import balances, spells
from loanlake.operators.matching import nearest_event
from loanlake.operators.slices import ranked
from loanlake.plans.analytics import customer_loan_components
from loanlake.plans.common import silver_event_copies, silver_events
from loanlake.plans.gold import resolved_state
from loanlake.plans.history import customer_exposure
from loanlake.plans.silver import refined_sheet
from loanlake.session import checkpoint_root, work_dir


def payment_reconciliation(spark: SparkSession, tables_dir: str, days: int = 5) -> DataFrame:
    """Each payment of the collections sheet with the nearest payment event of its loan.

    Payments without an event within ``days`` are collections that the event history lacks.
    """
    sheet = refined_sheet(spark, tables_dir)
    paid = sheet.where((F.col("loan_id") != "") & F.col("fecha_pago").isNotNull() & (F.col("paid_amount") > 0))
    events = silver_event_copies(spark, tables_dir).where(F.col("event_type") == "PAYMENT")
    return nearest_event(paid.select("loan_id", "due_date", "fecha_pago", "paid_amount"), events, days)


def delinquency_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loan's history as spells within one delinquency bucket: how long arrears last, how often they return."""
    checkpoint_root(spark)
    return spells.delinquency_spells(silver_events(spark, tables_dir))


def portfolio_roll_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly opening balance, movements by event type and closing balance per macro region and risk segment."""
    classes = resolved_state(spark, tables_dir).select("loan_id", "macro_region", "risk_segment")
    return balances.roll_forward(silver_events(spark, tables_dir), classes)


def exposure_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the ten largest holders and Herfindahl index of the current balance, over the book and per region.

    A holder is a customer (a loan without one stands for itself) or a connected group of loans and customers.
    """
    path = f"{work_dir(spark, 'concentration')}/loans"
    state = resolved_state(spark, tables_dir).where(F.col("loan_id").isNotNull() & (F.col("outstanding_balance") > 0))
    state.select("loan_id", "customer_id", "resolved_region", "outstanding_balance").write.parquet(path)
    loans = spark.read.parquet(path)
    groups = customer_loan_components(spark, tables_dir).select("loan_id", "component")

    def holdings(rows: DataFrame, kind: str, holder) -> DataFrame:
        return rows.select(
            F.lit(kind).alias("holder_type"), holder.alias("holder"),
            F.col("resolved_region").alias("region"), F.col("outstanding_balance").alias("balance"),
        )

    itself = F.concat(F.lit("loan "), "loan_id")
    customers = holdings(loans, "customer", F.coalesce(F.concat(F.lit("customer "), "customer_id"), itself))
    components = holdings(loans.join(groups, "loan_id", "left"), "component", F.coalesce("component", itself))
    return balances.concentration(customers.unionByName(components))


def collections_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loans now in default, ranked per region by balance, with the customer's exposure and open collections.

    The sheet is reduced to one row per loan before it is joined.
    """
    state = resolved_state(spark, tables_dir).where(F.col("loan_id").isNotNull() & is_in_default(F.col("days_past_due")))
    path = f"{work_dir(spark, 'worklist')}/loans"
    state.select("loan_id", "resolved_region", "customer_id", "outstanding_balance", "days_past_due").write.parquet(path)
    loans = ranked(spark.read.parquet(path), "resolved_region", "outstanding_balance", "loan_id", "priority")

    sheet = refined_sheet(spark, tables_dir).where("loan_id IS NOT NULL").withColumn("status", F.upper("status"))
    opened = F.col("amt_due").cast(balances.AMOUNT) - F.coalesce(F.col("paid_amount"), F.lit(0.0)).cast(balances.AMOUNT)
    sums = sheet.groupBy("loan_id").agg(
        F.count(F.lit(1)).alias("sheet_rows"), F.round(F.sum(opened), 2).cast("double").alias("amount_open"), F.max("fecha_pago").alias("last_payment")
    )
    latest = Window.partitionBy("loan_id").orderBy(F.col("due_date").desc_nulls_last(), F.col("opened").desc_nulls_last(), F.col("status").asc_nulls_last())
    status = sheet.withColumn("place", F.row_number().over(latest)).where("place = 1").select("loan_id", F.col("status").alias("last_status"))
    exposure = customer_exposure(spark, tables_dir).select("customer_id", F.col("balance").alias("customer_balance"))
    return loans.join(exposure, "customer_id", "left").join(sums, "loan_id", "left").join(status, "loan_id", "left").select(
        "loan_id", "resolved_region", "priority", "customer_id", "outstanding_balance", "days_past_due", "customer_balance",
        F.coalesce("sheet_rows", F.lit(0)).alias("sheet_rows"), "amount_open", "last_payment", "last_status",
    )
