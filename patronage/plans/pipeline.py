"""The zone-to-zone pipeline: bronze snapshots, catalog, silver and gold.

Each stage reads the previous zone through the catalog and replaces its own
tables: it writes new versions of them and points their catalog entries there, so rerunning a stopped chain with the same inputs and clock gives the
same tables as one clean run. Stages run strictly one after another; an
exception stops the chain at the failing stage.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from patronage.config import CleaningRules, Environment, RunClock
from patronage.plans import gold, silver
from patronage.sources import crawler, items, relational, runs
from patronage.sources.catalog import Published, publish_table, read_table, reopen_tables

log = logging.getLogger("patronage")

RELATIONAL_DATABASES = ["UserService", "OrderService", "ProductService"]
ITEM_COLLECTIONS = ["CustomerSupport", "EnterpriseCampaigns"]


class StageError(RuntimeError):
    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def check_catalog(spark: SparkSession, database: str, tables: list[str]) -> None:
    """Fail early when the input zone does not answer for the tables a stage reads."""
    for t in tables:
        if not spark.catalog.tableExists(f"{database}.{t}"):
            raise LookupError(f"table {database}.{t} is not in the catalog")


def publish_silver(
    spark: SparkSession,
    bronze_db: str,
    silver_db: str,
    root: str,
    clock: RunClock,
    rules: CleaningRules | None = None,
    preview_rows: int = 5,
) -> list[Published]:
    """Publish silver customers, then silver orders validated against them.

    Customers are written first and orders are joined to the written table, so
    the customer cleaning runs once and both tables share one clock.
    """
    check_catalog(spark, bronze_db, ["customers", "orders"])
    customers = silver.clean_customers(read_table(spark, bronze_db, "customers"), clock, rules)
    c = publish_table(customers, root, silver_db, "customers", preview_rows=preview_rows)
    orders = silver.valid_orders(
        silver.clean_orders(read_table(spark, bronze_db, "orders")), read_table(spark, silver_db, "customers"), clock
    )
    o = publish_table(orders, root, silver_db, "orders", preview_rows=preview_rows)
    return [c, o]


def publish_gold(
    spark: SparkSession,
    silver_db: str,
    gold_db: str,
    root: str,
    clock: RunClock,
    rules: CleaningRules | None = None,
    preview_rows: int = 5,
) -> list[Published]:
    """Publish the order fact table and the customer profiles from the silver tables."""
    check_catalog(spark, silver_db, ["customers", "orders"])
    customers = read_table(spark, silver_db, "customers")
    orders = read_table(spark, silver_db, "orders")
    fact = publish_table(gold.order_fact(orders, customers, clock), root, gold_db, "order_fact", preview_rows=preview_rows)
    profiles = publish_table(
        gold.customer_profile(customers, orders, clock, rules), root, gold_db, "customer_profile", preview_rows=preview_rows
    )
    return [fact, profiles]


# The column of each gold table whose sum is recorded with a run.
GOLD_TOTALS = {"order_fact": "total_amount", "customer_profile": "total_spend"}


def publish_gold_run(
    spark: SparkSession, silver_db: str, gold_db: str, root: str, clock: RunClock, rules: CleaningRules | None = None, keep: int = 3
) -> str:
    """Publish both gold tables as one run, labelled with its day, so that they change at once.

    ``sources.runs.restore_run`` goes back to one of the latest ``keep`` runs. ``gold_db`` and ``root``
    must not hold gold tables of ``publish_gold``.
    """
    check_catalog(spark, silver_db, ["customers", "orders"])
    customers, orders = read_table(spark, silver_db, "customers"), read_table(spark, silver_db, "orders")
    tables = {
        "order_fact": gold.order_fact(orders, customers, clock),
        "customer_profile": gold.customer_profile(customers, orders, clock, rules),
    }
    return runs.publish_run(spark, root, gold_db, tables, GOLD_TOTALS, str(clock.as_of), keep)


def bronze_roots(bronze_root: str) -> list[crawler.CrawlRoot]:
    """The crawl roots of a bronze zone: one folder per database, one dataset per collection."""
    base = bronze_root.rstrip("/")
    return [crawler.CrawlRoot(f"{base}/{d}") for d in RELATIONAL_DATABASES] + [
        crawler.CrawlRoot(f"{base}/{c}", is_dataset=True) for c in ITEM_COLLECTIONS
    ]


@dataclass(frozen=True)
class Sources:
    """Where a run's inputs come from."""

    listing: DataFrame
    reader: relational.TableReader
    collections: dict[str, DataFrame]
    item_hints: dict[str, dict[str, str]] | None = None


def reopen(spark: SparkSession, env: Environment) -> list[tuple[str, str]]:
    """Make every published table of an environment readable by name, from its files and their records alone.

    For a process whose catalog does not know them. Returns (zone, table) of each.
    """
    report = crawler.crawl(spark, env.database("bronze"), bronze_roots(env.zone_root("bronze")))
    tables = [("bronze", t) for t in sorted([*report.registered, *report.updated, *report.unchanged])]
    for zone in ("silver", "gold"):
        tables += [(zone, t) for t in reopen_tables(spark, env.zone_root(zone), env.database(zone))]
    return tables


def run_customer_analytics(
    spark: SparkSession,
    env: Environment,
    sources: Sources,
    clock: RunClock,
    rules: CleaningRules | None = None,
    on_stage=None,
) -> DataFrame:
    """Ingest, catalogue, clean and publish one environment; one row per published table.

    ``on_stage(name)`` is called as each stage starts, for monitoring.
    """
    bronze_root, bronze_db = env.zone_root("bronze"), env.database("bronze")
    silver_db, gold_db = env.database("silver"), env.database("gold")
    rows: list[tuple[str, str, int]] = []

    def stage(name, fn):
        log.info("stage %s: start", name)
        if on_stage is not None:
            on_stage(name)
        try:
            out = fn()
        except Exception as exc:
            raise StageError(name, exc) from exc
        log.info("stage %s: done", name)
        return out

    snaps = stage(
        "ingest_relational",
        lambda: relational.ingest_databases(sources.listing, RELATIONAL_DATABASES, sources.reader, bronze_root),
    )
    item_snaps = stage(
        "ingest_items", lambda: items.ingest_items(sources.collections, bronze_root, hints=sources.item_hints)
    )
    summary = relational.snapshots_frame(spark, snaps)
    relational.commit_run(spark, bronze_root, summary)
    report = stage("crawl_bronze", lambda: crawler.crawl(spark, bronze_db, bronze_roots(bronze_root)))
    if report.collisions or report.conflicts:
        raise StageError("crawl_bronze", RuntimeError(f"collisions {report.collisions}, conflicts {report.conflicts}"))
    rows += [("bronze", s.table_name.lower(), s.row_count) for s in snaps]
    rows += [("bronze", s.collection.lower(), s.row_count) for s in item_snaps]
    silver_done = stage("publish_silver", lambda: publish_silver(spark, bronze_db, silver_db, env.zone_root("silver"), clock, rules))
    rows += [("silver", p.table, p.row_count) for p in silver_done]
    gold_done = stage("publish_gold", lambda: publish_gold(spark, silver_db, gold_db, env.zone_root("gold"), clock, rules))
    rows += [("gold", p.table, p.row_count) for p in gold_done]
    return spark.createDataFrame(rows, "zone string, table_name string, row_count bigint")
