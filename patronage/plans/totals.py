"""Customer order totals that follow changed and withdrawn orders without being rebuilt.

Each batch of changes adds three small tables to the store: the orders as they
are now, what that adds to and takes from each customer's days, and new totals
of the customers it touches. Totals are read as the latest of each customer. Days
are kept because a first or last order date can't be taken back from totals
alone. A record commits a batch as a whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import CleaningRules, RunClock
from patronage.functions.recency import recency_segment
from patronage.sources.records import add_record, read_records

BATCHES = "_batches"


def _folders(spark: SparkSession, path: str) -> list[str]:
    return [f"{path}/{record['folder']}" for _, record in read_records(spark, f"{path}/{BATCHES}")]


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """The row of each key from the last batch that has one."""
    columns = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(F.struct(*columns), "batch").alias("r")).select(key, "r.*")


def _per_day(orders: DataFrame, sign: int) -> DataFrame:
    """Orders that count, with what each adds to (or takes from) its customer's day."""
    counted = orders.where("NOT withdrawn AND total_amount > 0 AND order_date IS NOT NULL AND customer_id IS NOT NULL")
    return counted.select("customer_id", "order_date", F.lit(sign).alias("orders"), (F.col("total_amount") * sign).alias("spend"))


def _sum(days: DataFrame, *keys: str) -> DataFrame:
    spend = F.sum("spend").cast("decimal(22,2)").alias("spend")
    return days.groupBy(*keys).agg(F.sum("orders").alias("orders"), spend)


def update_totals(spark: SparkSession, path: str, changes: DataFrame, clock: RunClock) -> None:
    """Apply new, changed and withdrawn orders to the totals stored at ``path``, which the first batch creates.

    ``changes`` has order_id, customer_id, order_date, total_amount and the
    boolean withdrawn, and one row for each order. Only customers whose orders
    change are added up anew. Applying a batch again changes nothing. Orders
    dated after the clock's date are kept, but not counted; one store serves one date.
    """
    done, folder = _folders(spark, path), f"{path}/{uuid.uuid4().hex}"
    columns = ["order_id", "customer_id", "order_date", "total_amount", "withdrawn"]
    changes.select(*columns, F.lit(len(done) + 1).alias("batch")).write.parquet(f"{folder}/orders")
    new = spark.read.parquet(f"{folder}/orders")
    difference = _per_day(new, 1)
    if done:
        stored = spark.read.parquet(*(f"{f}/orders" for f in done)).join(new.select("order_id"), "order_id", "left_semi")
        difference = difference.union(_per_day(_latest(stored, "order_id"), -1))
    _sum(difference, "customer_id", "order_date").where("orders <> 0 OR spend <> 0").write.parquet(f"{folder}/days")

    touched = spark.read.parquet(f"{folder}/days").select("customer_id").distinct()
    days = spark.read.parquet(*(f"{f}/days" for f in [*done, folder])).where(F.col("order_date") <= clock.as_of_col())
    left = _sum(days.join(touched, "customer_id", "left_semi"), "customer_id", "order_date").where("orders > 0")
    totals = left.groupBy("customer_id").agg(
        F.sum("orders").alias("total_orders"),
        F.sum("spend").cast("decimal(22,2)").alias("total_spend"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    totals = touched.join(totals, "customer_id", "left").withColumn("batch", F.lit(len(done) + 1))
    totals.write.parquet(f"{folder}/totals")
    add_record(spark, f"{path}/{BATCHES}", {"folder": folder.rsplit("/", 1)[-1]})


def read_totals(
    spark: SparkSession, path: str, customers: DataFrame, clock: RunClock, rules: CleaningRules | None = None
) -> DataFrame:
    """Order totals and recency segment of every customer id, from the stored totals."""
    rules = rules or CleaningRules()
    totals = _latest(spark.read.parquet(*(f"{f}/totals" for f in _folders(spark, path))), "customer_id")
    ids = customers.select("customer_id").where("customer_id IS NOT NULL").distinct()
    return ids.join(totals, "customer_id", "left").select(
        "customer_id",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_spend", F.lit(0)).cast("decimal(22,2)").alias("total_spend"),
        "first_order_date",
        "last_order_date",
        recency_segment("last_order_date", clock.as_of_col(), rules.active_days, rules.churned_days).alias("customer_segment"),
    )
