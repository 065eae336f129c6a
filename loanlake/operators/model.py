"""Probability that a loan is more than 30 days past due next month, learned from its history.

The training panel is the month-end state of every loan with features from
its own history up to that month; the label is whether the next calendar
month's state is in default.  A logistic regression is fitted with Spark ML
(distributed gradient steps over the panel), evaluated on later months held
out by time, and applied to each loan's latest month.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.functions.credit import month_text_index

FEATURES = (
    "dpd", "dpd_missing", "in_default", "balance_log", "months_on_book",
    "max_dpd_to_date", "defaults_to_date", "dpd_change", "events_in_month",
)


def monthly_panel(month_end: DataFrame, silver: DataFrame) -> DataFrame:
    """Loan-month rows with history features and the next month's default label (null when unknown)."""
    counts = silver.where(F.col("loan_id").isNotNull() & F.col("event_time").isNotNull()).groupBy(
        "loan_id", F.date_format("event_time", "yyyy-MM").alias("month")
    ).agg(F.count(F.lit(1)).alias("events_in_month"))
    panel = month_end.join(counts, ["loan_id", "month"]).withColumn("m", month_text_index(F.col("month")))
    by_loan = Window.partitionBy("loan_id").orderBy("m")
    to_date = by_loan.rowsBetween(Window.unboundedPreceding, 0)
    dpd = F.col("days_past_due")
    in_default = F.coalesce(dpd > 30, F.lit(False)).cast("double")
    featured = panel.select(
        "loan_id", "month", "m", "days_past_due", "outstanding_balance",
        F.coalesce(dpd, F.lit(0)).cast("double").alias("dpd"),
        dpd.isNull().cast("double").alias("dpd_missing"),
        in_default.alias("in_default"),
        F.log1p(F.greatest(F.coalesce(F.col("outstanding_balance"), F.lit(0.0)), F.lit(0.0))).alias("balance_log"),
        (F.col("m") - F.min("m").over(by_loan)).cast("double").alias("months_on_book"),
        F.coalesce(F.max(dpd).over(to_date), F.lit(0)).cast("double").alias("max_dpd_to_date"),
        F.sum(in_default).over(to_date).alias("defaults_to_date"),
        F.coalesce(dpd - F.lag(dpd).over(by_loan), F.lit(0)).cast("double").alias("dpd_change"),
        F.col("events_in_month").cast("double").alias("events_in_month"),
        F.lead("m").over(by_loan).alias("next_m"),
        F.lead(in_default).over(by_loan).alias("next_default"),
    )
    return featured.withColumn(
        "label", F.when(F.col("next_m") == F.col("m") + 1, F.col("next_default"))
    )


def _estimator() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


@dataclass
class FittedRiskModel:
    model: PipelineModel
    holdout_auc: float | None
    train_rows: int
    holdout_rows: int


def fit_default_model(panel: DataFrame, holdout_months: int = 6) -> FittedRiskModel:
    """Fit on labelled months before the last ``holdout_months`` labelled months; report held-out AUC."""
    labelled = panel.where(F.col("label").isNotNull())
    last = labelled.agg(F.max("m")).first()[0]
    if last is None:
        raise ValueError("no loan has two consecutive months of history to learn from")
    train = labelled.where(F.col("m") <= last - holdout_months)
    holdout = labelled.where(F.col("m") > last - holdout_months)
    train_rows = train.count()
    model = _estimator().fit(train if train_rows > 0 else labelled)
    holdout_rows = holdout.count()
    auc = None
    if holdout_rows > 0 and holdout.select("label").distinct().count() == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(holdout))
    return FittedRiskModel(model, auc, train_rows, holdout_rows)


def score_current_book(fitted: FittedRiskModel, panel: DataFrame) -> DataFrame:
    """Each loan's latest month scored with its probability of default next month."""
    latest = panel.withColumn(
        "__rn", F.row_number().over(Window.partitionBy("loan_id").orderBy(F.col("m").desc()))
    ).where("__rn = 1").drop("__rn")
    scored = fitted.model.transform(latest)
    return scored.select(
        "loan_id", F.col("month").alias("as_of_month"), "days_past_due", "outstanding_balance",
        vector_to_array(F.col("probability"))[1].alias("pd_next_month"),
    )
