"""Connected components of the loan-customer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.operators.components import link_components


def loan_customer_components(events: DataFrame) -> DataFrame:
    """Per non-null loan_id: the smallest loan_id of its component, and the component's sizes.

    Each loan is linked to the smallest loan of each of its customers, so a customer of many loans
    adds one link per loan.
    """
    loans = events.select("loan_id").where(F.col("loan_id").isNotNull()).distinct()
    edges = events.select("loan_id", "customer_id").where(
        F.col("loan_id").isNotNull() & F.col("customer_id").isNotNull()
    ).distinct().checkpoint()
    smallest = edges.groupBy("customer_id").agg(F.min("loan_id").alias("first_loan"))
    linked = link_components(events.sparkSession, edges.join(smallest, "customer_id"), "loan_id", "first_loan")
    labels = loans.join(linked.withColumnRenamed("node", "loan_id"), "loan_id", "left").select(
        "loan_id", F.coalesce("component", "loan_id").alias("component")
    )
    customers = edges.join(labels, "loan_id").groupBy("component").agg(
        F.count_distinct("customer_id").alias("component_customers")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_loans"))
    return labels.join(sizes, "component").join(customers, "component", "left").select(
        "loan_id", "component", "component_loans",
        F.coalesce(F.col("component_customers"), F.lit(0)).cast("bigint").alias("component_customers"),
    )
