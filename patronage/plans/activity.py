"""Whether customers come back: retention of monthly cohorts, risk of losing a customer."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.config import RunClock
from patronage.operators.filters import filter_positive
from patronage.plans.silver import qualifying_orders


def known_ids(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id").distinct()


def cohort_retention(customers: DataFrame, clean: DataFrame, clock: RunClock) -> DataFrame:
    """For customers who first ordered in one month, how many ordered in each month since, up to the clock's.

    Orders are reduced to the months in which each customer ordered before
    anything is joined, so repeated orders and customer rows don't matter.
    """
    month = F.trunc("order_date", "month")
    months = qualifying_orders(clean, clock).groupBy("customer_id").agg(F.collect_set(month).alias("months"))
    first = F.array_min("months")
    since = F.months_between(F.trunc(clock.as_of_col(), "month"), first).cast("int")
    cohorts = months.join(known_ids(customers), "customer_id", "left_semi").select(
        first.alias("cohort_month"), "months", F.explode(F.sequence(F.lit(0), since)).alias("months_since")
    )
    active = F.array_contains("months", F.add_months("cohort_month", F.col("months_since")))
    return (
        cohorts.groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("cohort_size"), F.count_if(active).alias("active_customers"))
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )


def churn_risk(customers: DataFrame, clean: DataFrame, cut: dt.date, quarters: int = 4) -> DataFrame:
    """Each customer's chance to place no order in the three months after ``cut``.

    Customers with more orders are lost less often. How much less is learned
    from all customers at the starts of the ``quarters`` quarters before the
    cut: the share without an order in the quarter, for each number of orders
    until then, made to fall steadily. Later orders are never read. Without
    earlier quarters to learn from, the chance is one half.
    """
    after = F.lit((cut + dt.timedelta(days=1)).isoformat()).cast("date")
    starts = [F.add_months(after, -3 * k) for k in range(quarters + 1)]
    orders = filter_positive(clean, "total_amount").where(F.col("order_date") < after)
    seen = orders.groupBy("customer_id").agg(*(F.count_if(F.col("order_date") < s).alias(f"_{k}") for k, s in enumerate(starts)))
    seen = seen.join(known_ids(customers), "customer_id", "left_semi")
    past = F.explode(F.array(*(
        F.struct(F.col(f"_{k}").cast("double").alias("orders"), (F.col(f"_{k}") == F.col(f"_{k - 1}")).cast("double").alias("lost"))
        for k in range(1, quarters + 1)
    ))).alias("p")
    shares = seen.select(past).select("p.*").where("orders > 0").groupBy("orders").agg(
        F.avg("lost").alias("lost"), F.count("*").cast("double").alias("customers")
    )
    now = seen.select("customer_id", F.col("_0").cast("double").alias("orders"))
    if shares.isEmpty():
        return now.select("customer_id", F.lit(0.5).alias("churn_probability"))
    model = IsotonicRegression(
        featuresCol="orders", labelCol="lost", weightCol="customers", predictionCol="churn_probability", isotonic=False
    ).fit(shares)
    return model.transform(now).select("customer_id", "churn_probability")


def churn_ranking_quality(scores: DataFrame, clean: DataFrame, cut: dt.date) -> float:
    """Area under the ROC curve of the scores against what happened in the three months after ``cut``."""
    after = F.lit((cut + dt.timedelta(days=1)).isoformat()).cast("date")
    later = filter_positive(clean, "total_amount").where(F.col("order_date").between(after, F.add_months(after, 3) - F.expr("INTERVAL 1 DAY")))
    stayed = later.select("customer_id", F.lit(0.0).alias("lost")).distinct()
    judged = scores.join(stayed, "customer_id", "left").withColumn("lost", F.coalesce("lost", F.lit(1.0)))
    return BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="lost").evaluate(judged)
