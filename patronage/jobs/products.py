"""Product jobs over the raw dumps: spend by category, products bought together, recommendations."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from patronage.config import DUMP_CLOCK, RunClock
from patronage.jobs import gold, raw, silver
from patronage.plans import products, recommendations
from patronage.sources.files import stored

log = logging.getLogger("patronage")


def customer_category_spend(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """What each customer spends on each product category."""
    customers, clean = gold.silver_inputs(spark, source_dir, clock)
    return products.category_spend(customers, clean, raw.order_lines(spark, source_dir), raw.products(spark, source_dir), clock)


def products_bought_together(spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK) -> DataFrame:
    """Pairs of products that customers buy in the same order."""
    return products.bought_together(silver.valid_orders(spark, source_dir, clock), raw.order_lines(spark, source_dir))


# The last day whose orders the recommendations know.
RECOMMENDATION_CUT = dt.date(2026, 3, 31)


def product_recommendations(spark: SparkSession, source_dir: str, cut: dt.date = RECOMMENDATION_CUT) -> DataFrame:
    """Ten products for each customer that they haven't bought yet.

    How many of them the customers bought after the cut goes to the log.
    """
    valid, lines = silver.valid_orders(spark, source_dir), raw.order_lines(spark, source_dir)
    found = stored(recommendations.recommend_products(valid, lines, raw.products(spark, source_dir), cut), "recommendations")
    log.info("recommendations bought after %s: %d", cut, recommendations.recommendation_hits(found, valid, lines, cut))
    return found
