"""Products to recommend to each customer, learned from what is bought together."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.operators.joins import skew_join
from patronage.plans.products import bought_together
from patronage.sources.files import stored


def purchases(valid: DataFrame, lines: DataFrame) -> DataFrame:
    """Customer, day and product of everything bought in the valid orders, each once."""
    bought = lines.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    orders = valid.select("order_id", "customer_id", "order_date").distinct()
    return orders.join(bought, "order_id").select("customer_id", "order_date", "product_id").distinct()


def affinities(valid: DataFrame, lines: DataFrame, neighbours: int) -> DataFrame:
    """For each product, the ``neighbours`` products that its buyers most often add to the same order.

    The weight, in millionths, is the share of the product's orders that hold the
    other one too, less what chance alone would give.
    """
    pairs = bought_together(valid, lines).where("lift > 1")
    beyond = F.col("orders_together") * (1 - 1 / F.col("lift")) * 1_000_000
    both = F.explode(F.array(
        F.struct(F.col("product_a").alias("product_id"), F.col("product_b").alias("other"), (beyond / F.col("orders_a")).cast("long").alias("weight")),
        F.struct(F.col("product_b").alias("product_id"), F.col("product_a").alias("other"), (beyond / F.col("orders_b")).cast("long").alias("weight")),
    )).alias("p")
    best = Window.partitionBy("product_id").orderBy(F.desc("weight"), "other")
    return pairs.select(both).select("p.*").withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= neighbours).drop("_n")


# Order lines for each block of customers that one task scores at a time.
BLOCK_LINES = 500_000


def best_places(had: pa.Table, lists: pa.Table, sold: int, count: int, step: int = 50_000) -> pa.Table:
    """The ``count`` best catalogue places for each customer of a block, by ``rank``.

    ``had`` holds the customers' products, and ``lists`` for each of these its own
    place (0 if it isn't sold) and the places and weights of its neighbours. About
    ``step`` purchases are scored at a time, which bounds the memory.
    """
    product, place = lists["product_id"].to_numpy(), lists["place"].to_numpy().astype("int64")
    others, weights = lists["others"].combine_chunks(), lists["weights"].combine_chunks().flatten().to_numpy()
    length, others = others.value_lengths().to_numpy().astype("int64"), others.flatten().to_numpy()
    start, width = np.cumsum(length) - length, sold + 1

    def spread(first: np.ndarray, n: np.ndarray) -> np.ndarray:
        """For each i the n[i] numbers that follow from first[i] on."""
        return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())

    customers, who = np.unique(had["customer_id"].to_numpy(), return_inverse=True)
    order, by_product = np.argsort(who, kind="stable"), np.argsort(product)
    who = who[order]
    item = by_product[np.searchsorted(product, had["product_id"].to_numpy()[order], sorter=by_product)]
    # Steps end where a customer does.
    ends = np.searchsorted(who, who[np.arange(step, len(who), step)], side="right")
    found = []
    for rows in np.split(np.arange(len(who)), np.unique(ends)):
        if not len(rows):
            continue
        c, i = who[rows], item[rows]
        owned = c * width + place[i]
        pairs = spread(start[i], length[i])
        key, at = np.unique(np.repeat(c, length[i]) * width + others[pairs], return_inverse=True)
        score = np.bincount(at, weights[pairs], len(key)).astype("int64")
        new = ~np.isin(key, owned)
        key, score = key[new], score[new]
        # Among the first n + count places, a customer who has n products lacks at least ``count``.
        ids, n = np.unique(c, return_counts=True)
        few = np.bincount(key // width - ids[0], minlength=ids[-1] - ids[0] + 1)[ids - ids[0]] < count
        reach = np.minimum(n[few] + count, sold)
        popular = spread(ids[few] * width + 1, reach)
        popular = popular[~np.isin(popular, np.concatenate([owned, key]))]
        key, score = np.concatenate([key, popular]), np.concatenate([score, np.zeros(len(popular), "int64")])
        best = key[np.lexsort((key, -score, key // width))]
        c = best // width
        rank = np.arange(len(c)) - np.searchsorted(c, c) + 1
        found.append(np.stack([c, rank, best % width])[:, rank <= count])
    c, rank, best = np.concatenate(found, axis=1)
    return pa.table({"customer_id": customers[c], "rank": rank.astype("int32"), "place": best.astype("int32")})


def recommend_products(
    valid: DataFrame, lines: DataFrame, products: DataFrame, cut: dt.date, count: int = 10, neighbours: int = 50
) -> DataFrame:
    """The ``count`` best products for each customer who bought anything up to ``cut``, by ``rank``.

    A product scores by how much more often than by chance it shares orders with
    what the customer has. Products without a score follow by the number of their
    buyers. Only products still sold that the customer doesn't have are
    recommended, and nothing after the cut is read.

    Customers are scored in blocks. A product's neighbours are sent once to each
    block that has the product, not once for each of its buyers.
    """
    known = valid.where(F.col("order_date") <= F.lit(cut))
    blocks = 1 + lines.count() // BLOCK_LINES
    had = purchases(known, lines).select(F.col("customer_id").cast("long"), F.col("product_id").cast("long")).distinct()
    had = stored(had.repartitionByRange(blocks, "customer_id").withColumn("block", F.spark_partition_id()), "purchases")
    sold = products.where("is_active").select("product_id").distinct()
    buyers = had.groupBy("product_id").agg(F.count("*").alias("_buyers"))
    # One task ranks the catalogue, which doesn't grow with the orders.
    places = F.row_number().over(Window.orderBy(F.desc_nulls_last("_buyers"), "product_id"))
    ranked = stored(sold.join(buyers, "product_id", "left").select("product_id", places.alias("place")), "catalogue")

    near = affinities(known, lines, neighbours).where("weight > 0").join(ranked.withColumnRenamed("product_id", "other"), "other")
    near = near.groupBy("product_id").agg(F.collect_list(F.struct("place", F.col("weight").cast("int").alias("weight"))).alias("_near"))
    lists = buyers.join(ranked, "product_id", "left").join(near, "product_id", "left").select(
        "product_id", F.coalesce("place", F.lit(0)).alias("place"),
        *(F.coalesce(F.col("_near")[i], F.array().cast("array<int>")).alias(c) for i, c in (("place", "others"), ("weight", "weights"))),
    )
    needed = skew_join(had.select(F.col("block").alias("for_block"), "product_id").distinct(), lists, "product_id")
    needed = needed.select("for_block", F.col("product_id").alias("product_id"), "place", "others", "weights")
    size = ranked.count()

    def best(had: pa.Table, lists: pa.Table) -> pa.Table:
        return best_places(had, lists, size, count)

    picked = had.groupBy("block").cogroup(needed.groupBy("for_block")).applyInArrow(best, "customer_id long, rank int, place int")
    return skew_join(picked, ranked, "place").select("customer_id", "rank", "product_id")


def recommendation_hits(recommended: DataFrame, valid: DataFrame, lines: DataFrame, cut: dt.date) -> int:
    """How many recommended products their customers bought after the cut."""
    later = purchases(valid.where(F.col("order_date") > F.lit(cut)), lines)
    return recommended.join(later, ["customer_id", "product_id"], "left_semi").count()
