"""Data-quality jobs over the raw dumps: validity, spellings, rejects, profiles, merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.config import DUMP_CLOCK, RunClock
from patronage.jobs import raw
from patronage.plans import quality, silver
from patronage.sources import current
from patronage.sources.catalog import preview, publish_table, read_table
from patronage.sources.files import new_work_dir, source_table

QUARANTINE_DB = "quarantine"


def standardize_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw country spelling, how often it occurs and the code it maps to."""
    return quality.country_spellings(raw.customers(spark, source_dir))


def email_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw customer row's email, normalized form and whether it passes the check."""
    return quality.email_validity(raw.customers(spark, source_dir))


def normalize_phone(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw customer row's phone reduced to ASCII digits."""
    return quality.phone_digits(raw.customers(spark, source_dir))


def _quarantine(spark: SparkSession, df: DataFrame, table: str, root: str | None) -> DataFrame:
    root = root or new_work_dir(spark, "quarantine")
    published = publish_table(df, root, QUARANTINE_DB, table)
    return read_table(spark, published.database, published.table)


def rejected_customers(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Raw customer rows that cleaning drops, with the reason, written to a quarantine table."""
    return _quarantine(spark, quality.rejected_customers(raw.customers(spark, source_dir)), "rejected_customers", root)


def rejected_orders(
    spark: SparkSession, source_dir: str, clock: RunClock = DUMP_CLOCK, root: str | None = None
) -> DataFrame:
    """Raw order rows that never reach silver orders, with the first failed rule, quarantined."""
    customers = silver.clean_customers(raw.customers(spark, source_dir), clock)
    rejected = quality.rejected_orders(raw.orders(spark, source_dir), customers, clock)
    return _quarantine(spark, rejected, "rejected_orders", root)


def bronze_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and empty strings of every raw customer and order column."""
    tables = {raw.CUSTOMERS: raw.customers(spark, source_dir), raw.ORDERS: raw.orders(spark, source_dir)}
    return quality.column_profile(tables)


def bronze_column_profile_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same profile with distinct values estimated by HyperLogLog++ (about 1.2% standard error)."""
    tables = {raw.CUSTOMERS: raw.customers(spark, source_dir), raw.ORDERS: raw.orders(spark, source_dir)}
    return quality.column_profile(tables, approximate=True)


def source_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every raw source table, repeats and malformed lines included."""
    names = [raw.CUSTOMERS, raw.ORDERS, raw.PRODUCTS, raw.SUPPORT_ITEMS, raw.CAMPAIGN_ITEMS, raw.SOURCE_TABLES]
    parts = [
        getattr(raw, fn)(spark, source_dir).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for fn, name in zip(
            ["customers", "orders", "products", "support_items", "campaign_items", "source_tables"], names
        )
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_table(spark: SparkSession, source_dir: str, table: str = raw.CUSTOMERS, n: int = 5) -> DataFrame:
    """A few rows of a raw table for a person to check."""
    return preview(source_table(spark, source_dir, table), n)


def _merged(spark: SparkSession, changes: DataFrame, key: str, table: str, root: str | None) -> DataFrame:
    """Upsert the change rows into a current-state table and read its current version."""
    path = f"{root or new_work_dir(spark, 'current')}/{table}"
    current.merge_changes(spark, path, changes, key)
    return current.read_current(spark, path)


def merge_order_changes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current-state orders: the latest version of each order id."""
    return _merged(spark, raw.orders(spark, source_dir), "order_id", "orders", root)


def merge_customer_changes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Current-state customers: the latest row of each customer id."""
    return _merged(spark, raw.customers(spark, source_dir), "customer_id", "customers", root)


# DuckDB statements stating what the jobs above return.


EMAIL_VALIDITY_SQL = """
SELECT customer_id, email AS email_raw, lower(trim(email, ' ')) AS email,
       coalesce(regexp_matches(email, '^[^@]+@[^@]+.[^@]+$'), false) AS is_valid
FROM crm_customers
"""

NORMALIZE_PHONE_SQL = """
SELECT customer_id, phone AS phone_raw, regexp_replace(phone, '[^0-9]', '', 'g') AS phone FROM crm_customers
"""

REJECTED_CUSTOMERS_SQL = """
SELECT *, CASE WHEN customer_id IS NULL THEN 'missing_customer_id' ELSE 'invalid_email' END AS reason
FROM crm_customers
WHERE customer_id IS NULL OR NOT coalesce(regexp_matches(email, '^[^@]+@[^@]+.[^@]+$'), false)
"""


SOURCE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in [raw.CUSTOMERS, raw.ORDERS, raw.PRODUCTS, raw.SUPPORT_ITEMS, raw.CAMPAIGN_ITEMS, raw.SOURCE_TABLES]
)


def _column_profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    parts = []
    for name, is_string in columns:
        empty = f"count(*) FILTER (WHERE {name} = '')" if is_string else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, count(DISTINCT {name}) AS distinct_values, "
            f"CAST({empty} AS BIGINT) AS empty_strings FROM {table}"
        )
    return " UNION ALL ".join(parts)


_CUSTOMER_COLUMNS = [
    ("customer_id", False), ("first_name", True), ("last_name", True), ("email", True), ("phone", True),
    ("address", True), ("city", True), ("state", True), ("zip_code", False), ("country", True),
    ("created_at", False), ("updated_at", False),
]
_ORDER_COLUMNS = [
    ("order_id", False), ("customer_id", False), ("order_date", False), ("status", True),
    ("total_amount", False), ("updated_at", False),
]
BRONZE_COLUMN_PROFILE_SQL = (
    _column_profile_sql(raw.CUSTOMERS, _CUSTOMER_COLUMNS) + " UNION ALL " + _column_profile_sql(raw.ORDERS, _ORDER_COLUMNS)
)


# The kept row per key is the greatest by change time, then by the other
# columns in table order, NULL lowest, as Spark orders structs.
MERGE_ORDER_CHANGES_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY updated_at DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
                 status DESC NULLS LAST, total_amount DESC NULLS LAST) AS rn
    FROM crm_orders WHERE order_id IS NOT NULL
) WHERE rn = 1
"""

MERGE_CUSTOMER_CHANGES_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_at DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 email DESC NULLS LAST, phone DESC NULLS LAST, address DESC NULLS LAST, city DESC NULLS LAST,
                 state DESC NULLS LAST, zip_code DESC NULLS LAST, country DESC NULLS LAST,
                 created_at DESC NULLS LAST) AS rn
    FROM crm_customers WHERE customer_id IS NOT NULL
) WHERE rn = 1
"""
