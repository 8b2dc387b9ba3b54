"""Streaming silver orders, order fact and per-customer running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import RunClock
from patronage.operators.aggregates import order_totals
from patronage.operators.joins import customer_row_counts, join_row_counts
from patronage.plans import gold, silver
from patronage.plans.quality import latest_rows
from patronage.streaming.runner import append_to_files, for_each_batch, run_until_done
from patronage.streaming.waiting import WaitingOrders

BATCH = "batch_id"


def clean_order_stream(raw_orders: DataFrame) -> DataFrame:
    """Clean orders as they arrive (no state: every row is handled on its own)."""
    return silver.clean_orders(raw_orders)


def fixed_customers(customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize the fixed customer side of the stream-static joins once.

    The static side of a stream-static join is evaluated again for every
    micro-batch; checkpointing the customers and their per-id row counts into
    the shared checkpoint folder makes each batch read the stored rows instead
    of repeating the cleaning and deduplication.
    """
    stored = customers.checkpoint(eager=True)
    return stored, customer_row_counts(stored).checkpoint(eager=True)


def valid_order_stream(
    raw_orders: DataFrame, customers: DataFrame, clock: RunClock, counts: DataFrame | None = None
) -> DataFrame:
    """Validate arriving orders against a fixed silver customer table (stream-static join).

    ``counts`` are the customers' per-id row counts, if already materialized.
    """
    counts = counts if counts is not None else customer_row_counts(customers)
    qualifying = silver.qualifying_orders(silver.clean_orders(raw_orders), clock)
    return join_row_counts(qualifying, counts).select(*silver.ORDER_COLUMNS)


def orders_awaiting_customers(raw_orders: DataFrame, raw_customers: DataFrame, clock: RunClock) -> WaitingOrders:
    """Validate arriving orders while customers arrive too, in any order; ``append_stream`` runs it.

    Orders wait until their customer comes, and stay for further rows of that
    customer; customer rows that clean to the same values count once. As no time
    bounds the wait, both inputs are kept for good, in files beside the stream's
    progress. A batch that brings customers reads the orders kept so far, so
    few large batches cost less than many small ones.
    """
    orders = silver.qualifying_orders(silver.clean_orders(raw_orders), clock)
    return WaitingOrders(orders, silver.cleaned_customer_values(raw_customers))


def order_fact_stream(silver_orders: DataFrame, customers: DataFrame, clock: RunClock) -> DataFrame:
    """Extend the order fact table as silver orders arrive."""
    return gold.order_fact(silver_orders, customers, clock)


def append_stream(df: DataFrame | WaitingOrders, path: str, checkpoint: str) -> None:
    """Append a stream to a folder until all available input is processed."""
    if isinstance(df, WaitingOrders):
        run_until_done(for_each_batch(df.arrivals(), lambda b, i: df.match_batch(b, i, path, checkpoint), checkpoint))
    else:
        run_until_done(append_to_files(df, path, checkpoint))


def running_totals(silver_orders: DataFrame) -> DataFrame:
    """Per-customer order count, spend and first/last order date, kept in the state store."""
    totals = order_totals(silver_orders)
    return totals.select(
        "customer_id",
        F.col("n_orders").alias("total_orders"),
        F.col("spend").alias("total_spend"),
        "first_order_date",
        "last_order_date",
    )


def upsert_totals_stream(silver_orders: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep per-customer totals current: each batch's updated rows go to an update log.

    The aggregation emits only the customers a batch changed (update mode);
    they are written to ``<table>/batch_id=<id>``, replacing that folder if
    the batch is replayed. The current table is the latest update per
    customer (see ``current_totals``).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/{BATCH}={batch_id}")

    run_until_done(for_each_batch(running_totals(silver_orders), write, checkpoint, output_mode="update"))


def current_totals(spark: SparkSession, table_path: str) -> DataFrame:
    """The current per-customer totals: each customer's row from its latest batch."""
    log = spark.read.parquet(table_path)
    cols = [c for c in log.columns if c != BATCH]
    return latest_rows(log, "customer_id", BATCH).select(*cols)
