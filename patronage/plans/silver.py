"""Silver zone: cleaned customers and validated orders.

Customers are validated on their raw values, cleaned, and reduced to distinct
rows. The distinct runs on the ten cleaned columns before the surrogate key,
audit columns and record hash are added: those are functions of the distinct
columns and constants, so the result is the same as deduplicating afterwards,
while hashing only the surviving rows and letting Catalyst prune the digests
from plans that need just the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.config import CleaningRules, RunClock
from patronage.functions import (
    as_text,
    digits_only,
    normalize_email,
    record_hash,
    standardize_country,
    surrogate_key,
    trim_text,
)
from patronage.operators.aggregates import distinct_rows
from patronage.operators.filters import (
    add_audit_columns,
    filter_not_future,
    filter_positive,
    filter_valid_email,
    require_keys,
)
from patronage.operators.joins import join_known_customers

CUSTOMER_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
    "country",
    "customer_sk",
    "ingestion_date",
    "source_system",
    "record_hash",
]
ORDER_COLUMNS = ["order_id", "customer_id", "order_date", "status", "total_amount"]


def cleaned_customer_values(
    raw: DataFrame, rules: CleaningRules | None = None, carried: Sequence[str] = ()
) -> DataFrame:
    """Valid raw customers with their ten cleaned values, before deduplication, and the ``carried`` columns as they are."""
    rules = rules or CleaningRules()
    valid = filter_valid_email(require_keys(raw, ["customer_id"]), "email", rules.email_pattern)
    return valid.select(
        F.col("customer_id"),
        trim_text("first_name").alias("first_name"),
        trim_text("last_name").alias("last_name"),
        normalize_email("email").alias("email"),
        digits_only("phone").alias("phone"),
        trim_text("address").alias("address"),
        trim_text("city").alias("city"),
        trim_text("state").alias("state"),
        as_text("zip_code").alias("zip_code"),
        standardize_country("country", rules.country_aliases).alias("country"),
        *carried,
    )


def clean_customers(raw: DataFrame, clock: RunClock, rules: CleaningRules | None = None) -> DataFrame:
    """Distinct cleaned customer rows with surrogate key, audit columns and record hash.

    Rows need a customer_id and a raw email matching the rules' pattern. Rows
    that differ only in what cleaning removes collapse; rows differing in any
    cleaned value all survive, so one id may keep several rows.
    """
    rules = rules or CleaningRules()
    distinct = distinct_rows(cleaned_customer_values(raw, rules))
    keyed = distinct.withColumn("customer_sk", surrogate_key("customer_id"))
    audited = add_audit_columns(keyed, clock, rules.source_system)
    hashed = audited.withColumn("record_hash", record_hash("customer_id", "first_name", "last_name", "email"))
    return hashed.select(*CUSTOMER_COLUMNS)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Orders with both ids present and status trimmed; nothing is deduplicated."""
    return require_keys(raw, ["order_id", "customer_id"]).select(
        "order_id", "customer_id", "order_date", trim_text("status").alias("status"), "total_amount"
    )


def qualifying_orders(orders: DataFrame, clock: RunClock) -> DataFrame:
    """Clean orders with a positive amount and a date not after as_of."""
    return filter_not_future(filter_positive(orders, "total_amount"), "order_date", clock.as_of_col())


def valid_orders(orders: DataFrame, customers: DataFrame, clock: RunClock) -> DataFrame:
    """Qualifying clean orders, each once per clean customer row of its id.

    Status never filters. Orders of unknown or rejected customers vanish.
    """
    return join_known_customers(qualifying_orders(orders, clock), customers).select(*ORDER_COLUMNS)


def unique_customers(customers: DataFrame) -> DataFrame:
    """Exactly one clean row per customer id.

    The row kept is the smallest by a total ordering of all other columns, so
    the choice depends only on the values: not on row order, partitioning or
    the run. ``min`` of a struct is a combinable aggregate, so the map side
    reduces each id before the shuffle.
    """
    others = [c for c in customers.columns if c != "customer_id"]
    picked = customers.groupBy("customer_id").agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select("customer_id", *[F.col("_row")[c].alias(c) for c in others])
