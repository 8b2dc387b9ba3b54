"""Joins between orders and customers on customer_id.

Customers are not unique by id: one id may keep several cleaned rows. Orders
are therefore joined to a one-row-per-id count of those rows and replicated
locally, which gives exactly the inner join's multiplicity while keeping the
join's build side unique per key. Spark's adaptive execution picks a
broadcast only when that side's measured size is under the broadcast
threshold.

One customer may hold a large share of all orders. Order joins are written so
that Spark's adaptive execution can split such a customer's rows over several
tasks (``skew_join``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "customer_id"
COPIES = "customer_rows"


def customer_row_counts(customers: DataFrame, key: str = KEY) -> DataFrame:
    """One row per non-null id with the number of customer rows it keeps."""
    return customers.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(COPIES))


def replicate(df: DataFrame, copies_col: str = COPIES) -> DataFrame:
    """Repeat every row copies_col times and drop the count column."""
    return (
        df.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies_col).cast("int"))))
        .drop("_copy", copies_col)
    )


def join_known_customers(orders: DataFrame, customers: DataFrame, key: str = KEY) -> DataFrame:
    """Inner join of orders with customers on the key, keeping only order columns.

    An order appears once per matching customer row, and orders of unknown
    customers vanish, exactly as an inner join (not a semi join) behaves.
    """
    return join_row_counts(orders, customer_row_counts(customers, key), key)


def join_row_counts(orders: DataFrame, counts: DataFrame, key: str = KEY) -> DataFrame:
    """Orders repeated once per customer row, given per-id row counts (``customer_row_counts``)."""
    cols = orders.columns
    return replicate(skew_join(orders, counts, key, "inner")).select(*cols)


def join_customer_attributes(orders: DataFrame, customers: DataFrame, attrs: list[str], key: str = KEY) -> DataFrame:
    """Attach customer attributes to each order: one row per (order, customer row) pair."""
    return skew_join(orders, customers.select(key, *attrs), key, "inner")


def join_customer_orders(customers: DataFrame, order_totals: DataFrame, key: str = KEY) -> DataFrame:
    """Left join customers to per-customer order totals, keeping customers with none.

    One id may hold many customer rows (a shared guest account, say), so the
    customer side is the one whose hot keys are spread.
    """
    return skew_join(customers, order_totals, key, "left")


# A join column that is 0 in every row; see ``skew_join``.
SPREAD = "_spread"


def skew_join(big: DataFrame, small: DataFrame, key: str = KEY, how: str = "inner") -> DataFrame:
    """Join big to small on key, so that adaptive execution can split a hot key of big.

    It splits a partition only if both sides were shuffled for this very join,
    which a side already grouped by the key is not. The second join column,
    always 0, makes such a side take part in a shuffle of its own. Rows with a
    NULL key in a left join are split like those of any other hot key.
    """

    def spread(df: DataFrame) -> DataFrame:
        return df.withColumn(SPREAD, F.pmod(F.xxhash64(key), F.lit(1)))

    return spread(big).join(spread(small), [key, SPREAD], how).drop(SPREAD)
