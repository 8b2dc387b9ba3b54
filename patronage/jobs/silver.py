"""Silver jobs: clean customers, clean orders, valid orders and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.config import DUMP_CLOCK, CleaningRules, RunClock
from patronage.jobs import raw
from patronage.plans import silver


def clean_customers(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Validated, cleaned, distinct customer rows with surrogate key and record hash."""
    return silver.clean_customers(raw.customers(spark, source_dir), clock)


def clean_customers_strict_email(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Clean customers, requiring a literal dot after the '@' of the email."""
    return silver.clean_customers(raw.customers(spark, source_dir), clock, CleaningRules.strict())


def unique_clean_customers(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """One clean customer row per id, chosen by value only."""
    return silver.unique_customers(silver.clean_customers(raw.customers(spark, source_dir), clock))


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with both ids, status trimmed; repeats and versions all kept."""
    return silver.clean_orders(raw.orders(spark, source_dir))


def valid_orders(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Positive, not-future clean orders, once per clean row of their customer."""
    customers = silver.clean_customers(raw.customers(spark, source_dir), clock)
    return silver.valid_orders(silver.clean_orders(raw.orders(spark, source_dir)), customers, clock)
