"""Reports over the hand-worked rows of test_golden, stored as raw dumps."""

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from patronage import plans
from patronage.config import DUMP_CLOCK
from patronage.jobs import gold, quality, reports, silver
from patronage.plans import enrichment
from test_golden import CLOCK, CUSTOMER_SCHEMA, CUSTOMERS, ORDER_SCHEMA, ORDERS


@pytest.fixture(scope="module")
def dumps(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("dumps"))
    for name, rows, schema in (("crm_customers", CUSTOMERS, CUSTOMER_SCHEMA), ("crm_orders", ORDERS, ORDER_SCHEMA)):
        changed = F.lit("2024-02-01").cast("timestamp_ntz")
        df = spark.createDataFrame(rows, schema).withColumn("updated_at", changed)
        df.write.parquet(f"{folder}/{name}.parquet")
    return folder


def plain(row):
    return tuple(v if v is None or isinstance(v, int) else str(v) for v in row)


def test_rejected_orders_have_their_first_reason(spark, dumps):
    rows = quality.rejected_orders(spark, dumps, CLOCK).select("order_id", "reason").collect()
    assert {tuple(r) for r in rows} == {
        (None, "missing_order_id"), (103, "future_order_date"), (108, "non_positive_amount"), (109, "non_positive_amount"),
        (110, "missing_amount"), (111, "missing_order_date"), (112, "unknown_customer"), (113, "unknown_customer"),
        (114, "missing_customer_id"),
    }


def test_one_profile_per_id_counts_each_order_once(spark, dumps):
    rows = gold.customer_profile_unique(spark, dumps, CLOCK).select("customer_id", "city", "total_orders", "total_spend")
    assert {plain(r) for r in rows.collect()} == {
        (1, "Austin", 2, "150.00"), (2, "Leeds", 2, "40.00"), (3, "Bonn", 1, "10.00"), (4, "Leon", 1, "5.00"),
        (5, None, 1, "7.50"), (6, None, 0, "0.00"),
    }
    assert [r.customer_id for r in reports.customers_without_orders(spark, dumps, CLOCK).collect()] == [6]


def test_strict_email_needs_a_dot(spark, dumps):
    ids = {r.customer_id for r in silver.clean_customers_strict_email(spark, dumps, CLOCK).collect()}
    assert ids == {1, 3, 4, 6}


def test_campaigns_reach_every_spelling_of_a_country(spark, dumps):
    profiles = gold.customer_profile_unique(spark, dumps, CLOCK)
    target = "target struct<countries: array<string>, segment: string>"
    rows = [(1, "a", "on", (["MX", "MX"], "all")), (2, "a", "on", (["UK", "DE"], "Churned")), (3, "a", "on", (["UK"], "all")), (4, "a", "on", None)]
    campaigns = spark.createDataFrame(rows, f"campaign_id long, account string, status string, {target}")
    reached = enrichment.campaign_audience(campaigns, profiles).select("campaign_id", "audience_profiles", "audience_spend")
    assert {plain(r) for r in reached.collect()} == {(1, 1, "5.00"), (2, 2, "50.00"), (3, 2, "47.50"), (4, 0, "0.00")}


def test_reconciliation_shows_a_wrong_table(spark):
    folder = data_dir("sf0.001")
    customers, clean = gold.silver_inputs(spark, folder, DUMP_CLOCK)
    orders = plans.silver.valid_orders(clean, customers, DUMP_CLOCK)
    fact = plans.gold.order_fact(orders, customers, DUMP_CLOCK)
    profiles = plans.gold.customer_profile(customers, orders, DUMP_CLOCK)
    off = "fact_spend <> base_spend * silver_rows * silver_rows OR silver_spend <> base_spend * silver_rows OR profile_spend <> fact_spend"
    right = plans.reports.spend_reconciliation(customers, clean, orders, fact, profiles, DUMP_CLOCK)
    assert right.where("base_spend > 0").count() > 0 and right.where(off).count() == 0
    wrong = fact.where("order_id % 50 <> 0")
    missing = fact.where("order_id % 50 = 0").select("customer_id").distinct().count()
    found = plans.reports.spend_reconciliation(customers, clean, orders, wrong, profiles, DUMP_CLOCK)
    assert found.where(off).count() == missing > 0
