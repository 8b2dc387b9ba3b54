"""Names of the raw dump tables and readers for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.sources.files import source_table

CUSTOMERS = "crm_customers"
ORDERS = "crm_orders"
ORDER_LINES = "crm_order_lines"
PRODUCTS = "crm_products"
SUPPORT_ITEMS = "support_items"
CAMPAIGN_ITEMS = "campaign_items"
SOURCE_TABLES = "source_tables"


def customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, CUSTOMERS)


def orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, ORDERS)


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, ORDER_LINES)


def products(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, PRODUCTS)


def support_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, SUPPORT_ITEMS)


def campaign_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, CAMPAIGN_ITEMS)


def source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    return source_table(spark, source_dir, SOURCE_TABLES)
