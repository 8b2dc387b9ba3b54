"""Gold zone: the order fact table and customer profiles.

Profiles are computed from per-customer order totals rather than from the
row-level join of customers and orders: orders are aggregated per customer
first (partially on the map side, so a customer holding a large share of the
orders never lands whole in one task), and only the small totals are joined
to the profile groups. The counting rules of the row-level join are kept
exactly: a profile shared by m customer rows counts each of its customer's
silver order rows m times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.config import CleaningRules, RunClock
from patronage.functions import days_since, full_name, recency_segment, zero_if_null
from patronage.operators.aggregates import group_by_profile, order_totals, scale_totals
from patronage.operators.filters import add_audit_columns
from patronage.operators.joins import (
    COPIES,
    customer_row_counts,
    join_customer_attributes,
    join_customer_orders,
    replicate,
    skew_join,
)
from patronage.plans.silver import qualifying_orders

FACT_COLUMNS = [
    "order_id",
    "customer_id",
    "customer_sk",
    "first_name",
    "last_name",
    "email",
    "country",
    "order_date",
    "status",
    "total_amount",
    "ingestion_date",
]
PROFILE_COLUMNS = [
    "customer_id",
    "customer_sk",
    "full_name",
    "email",
    "phone",
    "city",
    "state",
    "zip_code",
    "country",
    "source_system",
    "total_orders",
    "total_spend",
    "avg_order_value",
    "first_order_date",
    "last_order_date",
    "days_since_last_order",
    "customer_segment",
    "ingestion_date",
]


def order_fact(orders: DataFrame, customers: DataFrame, clock: RunClock) -> DataFrame:
    """Every silver order paired with every silver customer row of its id."""
    attrs = ["customer_sk", "first_name", "last_name", "email", "country"]
    joined = join_customer_attributes(orders, customers, attrs)
    return add_audit_columns(joined, clock).select(*FACT_COLUMNS)


def profiles_from_totals(
    customers: DataFrame, totals: DataFrame, clock: RunClock, rules: CleaningRules | None = None
) -> DataFrame:
    """Profiles from customer rows and per-customer totals of their silver orders."""
    return profiles_from_groups(group_by_profile(customers), totals, clock, rules)


def profiles_from_groups(
    groups: DataFrame, totals: DataFrame, clock: RunClock, rules: CleaningRules | None = None
) -> DataFrame:
    """Profiles from profile groups (with their row counts) and per-customer totals."""
    rules = rules or CleaningRules()
    as_of = clock.as_of_col()
    sum_type = totals.schema["spend"].dataType.simpleString()
    joined = join_customer_orders(groups, totals)
    m = F.col("profile_rows")
    return joined.select(
        "customer_id",
        "customer_sk",
        full_name("first_name", "last_name").alias("full_name"),
        "email",
        "phone",
        "city",
        "state",
        "zip_code",
        "country",
        "source_system",
        zero_if_null(F.col("n_orders") * m).cast("bigint").alias("total_orders"),
        zero_if_null((F.col("spend") * m).cast(sum_type)).cast(sum_type).alias("total_spend"),
        zero_if_null(F.col("mean_amount")).cast(totals.schema["mean_amount"].dataType).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        days_since("last_order_date", as_of).alias("days_since_last_order"),
        recency_segment("last_order_date", as_of, rules.active_days, rules.churned_days).alias("customer_segment"),
        clock.run_ts_col().alias("ingestion_date"),
    ).select(*PROFILE_COLUMNS)


def customer_profile(
    customers: DataFrame, orders: DataFrame, clock: RunClock, rules: CleaningRules | None = None
) -> DataFrame:
    """Gold profiles from silver customers and silver orders.

    One row per distinct profile key (address excluded); count, sum and mean of
    the paired orders, first and last order date, days since the last order
    and the recency segment. Customers without orders get 0, 0, 0, NULL dates
    and 'Inactive'.
    """
    return profiles_from_totals(customers, order_totals(orders), clock, rules)


def order_fact_from_clean(orders: DataFrame, customers: DataFrame, clock: RunClock) -> DataFrame:
    """The order fact table computed from clean orders in a single join.

    Silver orders hold each qualifying order once per customer row of its id
    (n copies) and the fact table pairs each copy with each of those n rows.
    Joining qualifying orders once to the customer rows, each carrying n, and
    repeating every joined row n times gives the same n*n rows, with only one
    join touching the (large, possibly skewed) orders, which spreads hot
    customers over salted tasks.
    """
    attrs = ["customer_sk", "first_name", "last_name", "email", "country"]
    with_copies = skew_join(customers.select("customer_id", *attrs), customer_row_counts(customers), "customer_id")
    joined = skew_join(qualifying_orders(orders, clock), with_copies, "customer_id", "inner")
    return add_audit_columns(replicate(joined), clock).select(*FACT_COLUMNS)


def customer_profile_from_clean(
    customers: DataFrame, clean: DataFrame, clock: RunClock, rules: CleaningRules | None = None
) -> DataFrame:
    """The same profiles, computed from clean orders without building silver orders.

    Silver orders repeat a qualifying order once per customer row of its id,
    so their per-customer totals are the qualifying orders' totals scaled by
    that row count.
    """
    groups = group_by_profile(customers)
    copies = groups.groupBy("customer_id").agg(F.sum("profile_rows").alias(COPIES))
    totals = scale_totals(order_totals(qualifying_orders(clean, clock)), copies)
    return profiles_from_groups(groups, totals, clock, rules)
