"""Report jobs over the raw dumps: segments, duplicates, months, statuses, reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import DUMP_CLOCK, RunClock
from patronage.jobs import gold as gold_jobs
from patronage.jobs import raw
from patronage.plans import gold, reports, silver


def segment_counts(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Profiles, customers and spend per recency segment."""
    return reports.segment_counts(gold_jobs.customer_profile(spark, source_dir, clock))


def segment_country_summary(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Profiles, profiles with orders, orders and spend per country code and segment."""
    return reports.segment_country_summary(gold_jobs.customer_profile(spark, source_dir, clock))


def customers_without_orders(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Profiles without a single valid order."""
    return reports.customers_without_orders(gold_jobs.customer_profile(spark, source_dir, clock))


def duplicate_customer_ids(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Ids keeping several clean rows, with the order multiplication they cause."""
    customers, clean = gold_jobs.silver_inputs(spark, source_dir, clock)
    return reports.duplicate_customer_ids(customers, clean, clock)


def monthly_order_totals(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Silver order rows, orders, customers and spend per month of order date."""
    return reports.monthly_order_totals(*gold_jobs.silver_inputs(spark, source_dir, clock), clock)


def status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean orders and amounts per stored status value."""
    return reports.status_summary(silver.clean_orders(raw.orders(spark, source_dir)))


def spend_reconciliation(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Each customer's spend across base orders, silver orders, order fact and profiles."""
    customers, clean = gold_jobs.silver_inputs(spark, source_dir, clock)
    orders = silver.valid_orders(clean, customers, clock)
    fact = gold.order_fact(orders, customers, clock)
    profiles = gold.customer_profile_from_clean(customers, clean, clock)
    return reports.spend_reconciliation(customers, clean, orders, fact, profiles, clock)


def monthly_segment_history(
    spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK, months: int = 12
) -> DataFrame:
    """Profiles and spend per segment at each of the last month ends up to as_of."""
    customers, clean = gold_jobs.silver_inputs(spark, source_dir, clock)
    return reports.segment_history(customers, clean, reports.month_ends(clock.as_of, months))


# Customers changed on or after this instant are left out of the earlier snapshot.
EARLIER_SNAPSHOT_CUTOFF = dt.datetime(2025, 7, 1)


def customer_changes_between_runs(
    spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK, cutoff: dt.datetime = EARLIER_SNAPSHOT_CUTOFF
) -> DataFrame:
    """Added, removed and unchanged customer records between an earlier and the current snapshot."""
    rows = raw.customers(spark, source_dir)
    earlier_rows = rows.where(F.col("updated_at") < F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    return reports.record_changes(silver.clean_customers(earlier_rows, clock), silver.clean_customers(rows, clock))
