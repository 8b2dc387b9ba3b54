"""Customer jobs over the raw dumps: versions, linked accounts, retention, churn and support."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from patronage.config import DUMP_CLOCK, RunClock
from patronage.jobs import gold as gold_jobs
from patronage.jobs import raw
from patronage.plans import activity, customers, silver, support, timeline
from patronage.sources.files import stored
from patronage.sources.items import items_to_table

log = logging.getLogger("patronage")


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer's cleaned details with its period."""
    return customers.customer_history(raw.customers(spark, source_dir))


def linked_customer_accounts(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Groups of customer ids linked by a shared email or phone."""
    return customers.linked_accounts(silver.clean_customers(raw.customers(spark, source_dir), clock))


def cohort_retention(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """How many customers of each first-order month ordered again in each later month."""
    return activity.cohort_retention(*gold_jobs.silver_inputs(spark, source_dir, clock), clock)


# The last day whose orders the churn scores know.
CHURN_CUT = dt.date(2026, 3, 31)


def churn_risk(spark: SparkSession, source_dir: str, cut: dt.date = CHURN_CUT) -> DataFrame:
    """Each customer's estimated chance to place no order in the quarter after the cut.

    How well the scores rank the customers, by what happened in that quarter, goes to the log.
    """
    known, clean = gold_jobs.silver_inputs(spark, source_dir, DUMP_CLOCK)
    scores = stored(activity.churn_risk(known, clean, cut), "churn-risk")
    log.info("churn risk: area under the ROC curve %.4f", activity.churn_ranking_quality(scores, clean, cut))
    return scores


def support_response_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Waits for the first agent reply to a support ticket, per month and channel."""
    return support.response_times(items_to_table(raw.support_items(spark, source_dir), support.TICKETS))


def customer_timeline(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Each customer's registration, valid orders and support tickets, in order."""
    registered = silver.cleaned_customer_values(raw.customers(spark, source_dir), carried=["created_at"])
    known, clean = gold_jobs.silver_inputs(spark, source_dir, clock)
    tickets = items_to_table(raw.support_items(spark, source_dir), timeline.TICKETS)
    return timeline.customer_timeline(registered, silver.valid_orders(clean, known, clock), tickets)
