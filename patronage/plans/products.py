"""What customers buy: spend by product category, and products that go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.config import CleaningRules, RunClock
from patronage.functions import recency_segment
from patronage.operators.joins import skew_join
from patronage.plans.activity import known_ids
from patronage.plans.silver import qualifying_orders
from patronage.sources.files import stored


def category_spend(
    customers: DataFrame, clean: DataFrame, lines: DataFrame, products: DataFrame, clock: RunClock, rules: CleaningRules | None = None
) -> DataFrame:
    """Orders, pieces and spend per customer and product category, with the customer's recency segment.

    Repeated lines, repeated orders and later versions of an order count once.
    Lines whose product is unknown or has no category make up the category null.
    A line without quantity or price adds no spend. ``share`` is the category's
    part of all that the customer spent, null if that is 0.
    """
    rules = rules or CleaningRules()
    orders = qualifying_orders(clean, clock).join(known_ids(customers), "customer_id", "left_semi")
    last = orders.groupBy("customer_id").agg(F.max("order_date").alias("_last"))
    category = F.lower(F.trim("category")).alias("category")
    sold = lines.distinct().join(products.select("product_id", category), "product_id", "left")
    # An order's lines come down to a row per category before customers are looked at.
    per_order = sold.groupBy("order_id", "category").agg(
        F.sum(F.coalesce("quantity", F.lit(0))).alias("pieces"), F.sum(F.col("quantity") * F.col("price")).alias("spend")
    )
    spent = (
        orders.select("order_id", "customer_id").distinct().join(per_order, "order_id")
        .groupBy("customer_id", "category")
        .agg(
            F.count("*").alias("orders"), F.sum("pieces").alias("pieces"),
            F.coalesce(F.sum("spend"), F.lit(0)).cast("decimal(33,2)").alias("spend"),
        )
    )
    total = spent.groupBy("customer_id").agg(F.sum("spend").cast("double").alias("_total"))
    segment = recency_segment("_last", clock.as_of_col(), rules.active_days, rules.churned_days)
    return spent.join(total, "customer_id").join(last, "customer_id").select(
        "customer_id", "category", segment.alias("customer_segment"), "orders", "pieces", "spend",
        (F.col("spend").cast("double") / F.nullif("_total", F.lit(0.0))).alias("share"),
    )


def baskets(valid: DataFrame, lines: DataFrame) -> DataFrame:
    """The different products of each valid order that has any: order_id and the array ``products``."""
    bought = lines.where(F.col("product_id").isNotNull()).groupBy("order_id").agg(F.collect_set("product_id").alias("products"))
    return bought.join(valid.select("order_id").distinct(), "order_id", "left_semi")


def bought_together(valid: DataFrame, lines: DataFrame) -> DataFrame:
    """Every two products that share an order, and how much more often they do than by chance.

    ``lift`` is the number of orders with both, over what it would be if each
    product were bought without regard to the other. Pairs are made within an
    order, whose products are few, and counted where they are made before any
    are sent on.
    """
    orders = stored(baskets(valid, lines), "baskets")
    n = F.lit(float(orders.count()))
    singles = orders.select(F.explode("products").alias("product")).groupBy("product").count()
    pairs = (
        orders.select("products", F.explode("products").alias("product_a"))
        .select("product_a", F.explode(F.filter("products", lambda p: p > F.col("product_a"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("orders_together"))
    )
    first = singles.select(F.col("product").alias("product_a"), F.col("count").alias("orders_a"))
    second = singles.select(F.col("product").alias("product_b"), F.col("count").alias("orders_b"))
    lift = F.col("orders_together") * n / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return skew_join(skew_join(pairs, first, "product_a"), second, "product_b").select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift")
    )
