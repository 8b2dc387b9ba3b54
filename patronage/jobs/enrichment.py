"""Jobs joining the landed support tickets and campaigns to the customer tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.config import DUMP_CLOCK, RunClock
from patronage.jobs import gold as gold_jobs
from patronage.jobs import ingest, raw
from patronage.plans import campaigns, enrichment, silver


def support_tickets_per_customer(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Tickets, open and escalated tickets, satisfaction and last contact per customer id."""
    tickets = ingest.flatten_support_items(spark, source_dir)
    customers = silver.clean_customers(raw.customers(spark, source_dir), clock)
    return enrichment.tickets_per_customer(tickets, customers)


def customer_profile_with_support(
    spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK
) -> DataFrame:
    """Customer profiles with tickets, open and escalated tickets, satisfaction and last contact."""
    tickets = support_tickets_per_customer(spark, source_dir, clock)
    return enrichment.profiles_with_support(gold_jobs.customer_profile(spark, source_dir, clock), tickets)


def campaign_audience(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Per campaign, the customers its target countries and segment reach, with their spend."""
    campaigns = ingest.flatten_campaign_items(spark, source_dir)
    return enrichment.campaign_audience(campaigns, gold_jobs.customer_profile_unique(spark, source_dir, clock))


def campaign_response(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Per campaign: the customers it targeted, and how many of them ordered while it ran and what they spent."""
    customers = silver.clean_customers(raw.customers(spark, source_dir), clock)
    orders = silver.clean_orders(raw.orders(spark, source_dir))
    return campaigns.campaign_response(ingest.flatten_campaign_items(spark, source_dir), customers, orders, clock)
