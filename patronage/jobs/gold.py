"""Gold jobs computed straight from the raw dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.config import DUMP_CLOCK, RunClock
from patronage.jobs import raw
from patronage.operators.aggregates import order_totals
from patronage.plans import gold, silver


def silver_inputs(spark: SparkSession, source_dir: str, clock: RunClock) -> tuple[DataFrame, DataFrame]:
    """(clean customers, clean orders) over the raw dumps."""
    customers = silver.clean_customers(raw.customers(spark, source_dir), clock)
    return customers, silver.clean_orders(raw.orders(spark, source_dir))


def order_fact(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Every valid order paired with every clean customer row of its id."""
    customers, clean = silver_inputs(spark, source_dir, clock)
    return gold.order_fact_from_clean(clean, customers, clock)


def customer_profile(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Per-profile spend, order dates and recency segment."""
    customers, clean = silver_inputs(spark, source_dir, clock)
    return gold.customer_profile_from_clean(customers, clean, clock)


def customer_profile_unique(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Profiles with one row per customer id and every qualifying order counted once."""
    customers, clean = silver_inputs(spark, source_dir, clock)
    unique = silver.unique_customers(customers)
    totals = order_totals(silver.qualifying_orders(clean, clock))
    return gold.profiles_from_totals(unique, totals, clock)
