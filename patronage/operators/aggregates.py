"""Aggregates over orders per customer.

Per-customer totals are computed before any join: Spark aggregates each map
partition first (partial aggregation), so a customer holding a large share of
all orders is reduced to one row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import COPIES, KEY

# Keys of a customer profile; address is deliberately not one of them, so
# customer rows that differ only in address merge into one profile.
PROFILE_KEYS = [
    "customer_id",
    "customer_sk",
    "first_name",
    "last_name",
    "email",
    "phone",
    "city",
    "state",
    "zip_code",
    "country",
    "source_system",
]


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates; NULLs compare equal."""
    return df.distinct()


def order_totals(orders: DataFrame, key: str = KEY) -> DataFrame:
    """One row per customer: counted orders, amount sum and mean, first and last date.

    n_orders counts non-NULL order ids; n_amounts counts non-NULL amounts.
    """
    return orders.groupBy(key).agg(
        F.count("order_id").alias("n_orders"),
        F.sum("total_amount").alias("spend"),
        F.avg("total_amount").alias("mean_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def scale_totals(totals: DataFrame, copies: DataFrame, key: str = KEY) -> DataFrame:
    """Totals as if each order were repeated once per customer row of its id.

    Inner join with the per-id row counts: customers without rows drop out, as
    in an inner join of orders with customers. Counts and sums are multiplied;
    the mean and the dates do not change.
    """
    spend_type = totals.schema["spend"].dataType.simpleString()
    return totals.join(copies, key, "inner").select(
        key,
        (F.col("n_orders") * F.col(COPIES)).alias("n_orders"),
        (F.col("spend") * F.col(COPIES)).cast(spend_type).alias("spend"),
        "mean_amount",
        "first_order_date",
        "last_order_date",
    )


def group_by_profile(customers: DataFrame, keys: list[str] = PROFILE_KEYS) -> DataFrame:
    """One row per distinct profile key, with how many customer rows share it."""
    return customers.groupBy(*keys).agg(F.count(F.lit(1)).alias("profile_rows"))
