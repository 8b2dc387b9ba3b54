"""Customer views built from the landed support tickets and campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import customer_row_counts, skew_join
from patronage.plans.quality import latest_rows

OPEN_STATUSES = ("open", "pending")
ALL_SEGMENTS = "all"

# Campaigns target countries by code. These stored spellings, which cleaning leaves as they are, mean the same.
TARGET_CODES = {
    "GB": "UK",
    "BRASIL": "BR",
    "SPAIN": "ES",
    "ESPAÑA": "ES",
    "MEXICO": "MX",
    "MÉXICO": "MX",
    "NETHERLANDS": "NL",
    "NEDERLAND": "NL",
}


def target_code(country: Column) -> Column:
    """The code that campaigns use for a stored country."""
    codes = F.create_map(*(F.lit(x) for pair in TARGET_CODES.items() for x in pair))
    return F.coalesce(F.try_element_at(codes, country), country)


def current_tickets(tickets: DataFrame) -> DataFrame:
    """One row per ticket_id: its closing version if it has one, else its only version.

    A ticket is exported again when it closes; the version with the latest
    closed_at wins, and remaining ties are settled by the rows' values.
    """
    ranked = tickets.where(F.col("ticket_id").isNotNull()).withColumn(
        "_version", F.struct(F.col("closed_at").isNotNull(), F.col("closed_at"))
    )
    return latest_rows(ranked, "ticket_id", "_version").drop("_version")


def tickets_per_customer(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer id: tickets, open and escalated tickets, mean satisfaction, last contact.

    Customer ids arrive as digits in text (or as numbers); other values have
    no customer. known_customer tells whether the id has a clean customer row.
    """
    current = current_tickets(tickets).withColumn("customer_id", F.col("customer_id").try_cast("bigint"))
    status = F.lower(F.trim(F.col("status")))
    per_customer = (
        current.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("tickets"),
            F.count_if(status.isin(*OPEN_STATUSES)).alias("open_tickets"),
            F.count_if(F.col("escalation").isNotNull()).alias("escalated_tickets"),
            F.avg("csat").alias("avg_csat"),
            F.max(F.col("opened_at").try_cast("timestamp")).alias("last_opened_at"),
        )
    )
    known = customer_row_counts(customers).select("customer_id", F.lit(True).alias("_known"))
    return per_customer.join(known, "customer_id", "left").select(
        "customer_id",
        "tickets",
        "open_tickets",
        "escalated_tickets",
        "avg_csat",
        "last_opened_at",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known_customer"),
    )


def campaign_audience(campaigns: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per campaign: the profiles whose country and segment its target names, and their spend.

    ``profiles`` should hold one row per customer, so that none counts twice.

    Profiles are first reduced to one row per (country, segment), so the
    campaigns' target pairs join a table bounded by the number of country
    codes times three segments. A target segment of 'all' takes every segment.
    """
    spend_type = "decimal(38,2)"
    summary = profiles.groupBy(target_code(F.col("country")).alias("country"), "customer_segment").agg(
        F.count(F.lit(1)).alias("profiles"), F.sum("total_spend").alias("spend")
    )
    unique = campaigns.where(F.col("campaign_id").isNotNull()).groupBy("campaign_id").agg(
        F.min(F.struct(*[c for c in campaigns.columns if c != "campaign_id"])).alias("_c")
    )
    targets = unique.select(
        "campaign_id",
        F.col("_c.account").alias("account"),
        F.col("_c.status").alias("status"),
        F.col("_c.target.segment").alias("segment"),
        F.explode_outer(F.array_distinct(F.transform("_c.target.countries", target_code))).alias("country"),
    )
    segment_matches = (F.col("segment") == ALL_SEGMENTS) | (F.col("segment") == F.col("customer_segment"))
    matched = targets.join(summary, "country", "left").withColumn(
        "_hit", F.coalesce(segment_matches, F.lit(False))
    )
    return matched.groupBy("campaign_id", "account", "status", "segment").agg(
        F.sort_array(F.collect_set("country")).alias("countries"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("profiles"))), F.lit(0)).cast("bigint").alias("audience_profiles"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("spend"))), F.lit(0)).cast(spend_type).alias("audience_spend"),
    )


def profiles_with_support(profiles: DataFrame, tickets: DataFrame) -> DataFrame:
    """Customer profiles with their support-ticket summary; 0 tickets where there are none.

    The summary is one row per customer id, so every profile row keeps its
    place and gains the same figures as the other profiles of its id.
    """
    summary = tickets.select(
        "customer_id", "tickets", "open_tickets", "escalated_tickets", "avg_csat", "last_opened_at"
    )
    joined = skew_join(profiles, summary, "customer_id", "left")
    return joined.select(
        *profiles.columns,
        F.coalesce(F.col("tickets"), F.lit(0)).alias("tickets"),
        F.coalesce(F.col("open_tickets"), F.lit(0)).alias("open_tickets"),
        F.coalesce(F.col("escalated_tickets"), F.lit(0)).alias("escalated_tickets"),
        "avg_csat",
        "last_opened_at",
    )
