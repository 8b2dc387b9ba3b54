"""Ingestion jobs: relational snapshots, item collections, incremental copies, publishing.

The raw dumps stand in for the live sources: ``source_tables`` for the
server's table listing, ``crm_customers``, ``crm_orders`` and ``crm_products``
for the service databases' tables, and ``support_items`` / ``campaign_items``
for the key-value exports. Production runs pass a JDBC reader instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from patronage.jobs import raw
from patronage.plans import silver
from patronage.sources import incremental, items, ranges, relational
from patronage.sources.catalog import publish_table as publish
from patronage.sources.catalog import read_table
from patronage.sources.files import new_work_dir, source_table

DATABASES = ["UserService", "OrderService", "ProductService"]
COLLECTIONS = {"CustomerSupport": raw.SUPPORT_ITEMS, "EnterpriseCampaigns": raw.CAMPAIGN_ITEMS}

# Attributes known to arrive both as numbers and as strings in each export;
# they are always read as strings.
ITEM_HINTS = {
    "CustomerSupport": {"customer_id": "string", "priority": "string"},
    "EnterpriseCampaigns": {"budget": "string"},
}

# Which raw dump stands in for each source table.
STAND_INS = {
    ("UserService", "customers"): raw.CUSTOMERS,
    ("OrderService", "orders"): raw.ORDERS,
    ("ProductService", "products"): raw.PRODUCTS,
}


def dump_reader(spark: SparkSession, source_dir: str) -> relational.TableReader:
    """A table reader that serves source tables from their raw dumps."""
    def read(database: str, table: str) -> DataFrame:
        name = STAND_INS.get((database, table))
        if name is None:
            raise LookupError(f"no source for {database}.{table}")
        return source_table(spark, source_dir, name)

    return read


def list_source_tables(spark: SparkSession, source_dir: str, database: str = "UserService") -> DataFrame:
    """Tables of one source database from the server's table listing."""
    return relational.list_tables(raw.source_tables(spark, source_dir), database)


def snapshot_source_table(
    spark: SparkSession, source_dir: str, root: str | None = None, database: str = "OrderService", table: str = "orders"
) -> DataFrame:
    """Copy one source table whole into <root>/<database>/<table> and read the folder back."""
    root = root or new_work_dir(spark, "bronze")
    snap = relational.snapshot_table(dump_reader(spark, source_dir)(database, table), root, database, table)
    return spark.read.parquet(snap.path)


def parallel_source_snapshot(
    spark: SparkSession, source_dir: str, root: str | None = None, key: str = "order_id", most: int = 16
) -> DataFrame:
    """Copy the orders into bronze in up to ``most`` ranges of their id, each read on its own; list the ranges."""
    root = root or new_work_dir(spark, "bronze")
    orders = dump_reader(spark, source_dir)("OrderService", "orders")
    planned = ranges.plan_ranges(orders, key, most)
    ranges.snapshot_ranges(orders.where, planned, key, f"{root.rstrip('/')}/OrderService/orders")
    return ranges.ranges_frame(spark, planned)


def ingest_relational_sources(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Snapshot every listed table of the three service databases, then commit the run."""
    root = root or new_work_dir(spark, "bronze")
    snaps = relational.ingest_databases(
        raw.source_tables(spark, source_dir), DATABASES, dump_reader(spark, source_dir), root, preview_rows=5
    )
    summary = relational.snapshots_frame(spark, snaps)
    relational.commit_run(spark, root, summary)
    return summary


def item_collections(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: source_table(spark, source_dir, table) for name, table in COLLECTIONS.items()}


def ingest_item_collections(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Snapshot the support and campaign exports as flat tables, reporting bad lines."""
    root = root or new_work_dir(spark, "bronze")
    snaps = items.ingest_items(item_collections(spark, source_dir), root, preview_rows=5, hints=ITEM_HINTS)
    summary = items.item_snapshots_frame(spark, snaps)
    relational.commit_run(spark, root, summary)
    return summary


def flatten_support_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support tickets as one table whose columns are the union of all attributes."""
    return items.items_to_table(raw.support_items(spark, source_dir), hints=ITEM_HINTS["CustomerSupport"])


def flatten_campaign_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns as one table whose columns are the union of all attributes."""
    return items.items_to_table(raw.campaign_items(spark, source_dir), hints=ITEM_HINTS["EnterpriseCampaigns"])


def incremental_order_ingest(
    spark: SparkSession, source_dir: str, bookmark: dt.datetime | None = None, target: str | None = None
) -> DataFrame:
    """Append the order rows changed since the bookmark to bronze orders and return them.

    Without a bookmark, a run goes on from the latest change that the target holds.
    """
    target = target or f"{new_work_dir(spark, 'bronze')}/OrderService/orders"
    orders = raw.orders(spark, source_dir)
    bookmark = bookmark or incremental.read_bookmark(spark, target)
    incremental.append_changes(orders, target, bookmark)
    return incremental.changed_since(orders, bookmark)


def publish_table(
    spark: SparkSession,
    source_dir: str,
    root: str | None = None,
    database: str = "published",
    table: str = "clean_orders",
    fmt: str = "parquet",
    mode: str = "overwrite",
) -> DataFrame:
    """Publish the clean orders as a catalog table and read them back through the catalog."""
    root = root or new_work_dir(spark, "published")
    done = publish(silver.clean_orders(raw.orders(spark, source_dir)), root, database, table, fmt, mode)
    return read_table(spark, done.database, done.table)


# DuckDB statements stating what the flattening jobs return: each well-formed
# object line read with the collection's attribute types.

_OBJECT_LINES = "trim(item) <> '' AND ltrim(item) LIKE '{%' AND json_valid(item)"

FLATTEN_SUPPORT_ITEMS_SQL = f"""
SELECT t.channel, t.closed_at, t.csat, t.customer_id, t.escalation, t.messages, t.opened_at,
       t.priority, t.status, t.subject, t.tags, t.ticket_id
FROM (
    SELECT json_transform(item, '{{"channel": "VARCHAR", "closed_at": "VARCHAR", "csat": "DOUBLE",
        "customer_id": "VARCHAR", "escalation": {{"level": "BIGINT", "reason": "VARCHAR", "team": "VARCHAR"}},
        "messages": [{{"at": "VARCHAR", "from": "VARCHAR", "text": "VARCHAR"}}], "opened_at": "VARCHAR",
        "priority": "VARCHAR", "status": "VARCHAR", "subject": "VARCHAR", "tags": ["VARCHAR"],
        "ticket_id": "VARCHAR"}}') AS t
    FROM support_items WHERE {_OBJECT_LINES}
) x
"""

FLATTEN_CAMPAIGN_ITEMS_SQL = f"""
SELECT t.account, t.budget, t.campaign_id, t.channels, t.currency, t.ends, t.starts, t.status, t.target
FROM (
    SELECT json_transform(item, '{{"account": "VARCHAR", "budget": "VARCHAR", "campaign_id": "VARCHAR",
        "channels": ["VARCHAR"], "currency": "VARCHAR", "ends": "VARCHAR", "starts": "VARCHAR",
        "status": "VARCHAR", "target": {{"countries": ["VARCHAR"], "segment": "VARCHAR"}}}}') AS t
    FROM campaign_items WHERE {_OBJECT_LINES}
) x
"""

LIST_SOURCE_TABLES_SQL = "SELECT table_name FROM source_tables WHERE table_schema = 'UserService'"

SNAPSHOT_SOURCE_TABLE_SQL = "SELECT * FROM crm_orders"

INCREMENTAL_ORDER_INGEST_SQL = "SELECT * FROM crm_orders"


INGEST_ITEM_COLLECTIONS_COUNTS_SQL = f"""
SELECT collection, count(*) FILTER (WHERE good) AS row_count,
       count(*) FILTER (WHERE NOT good AND trim(item) <> '') AS bad_lines
FROM (
    SELECT 'CustomerSupport' AS collection, item, {_OBJECT_LINES} AS good FROM support_items
    UNION ALL
    SELECT 'EnterpriseCampaigns', item, {_OBJECT_LINES} FROM campaign_items
) x GROUP BY collection
"""
