"""Properties that hold whatever the data: partitioning, reruns, uniqueness, merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir, spark_rows
from patronage.config import RunClock
from patronage.jobs import gold as gold_jobs
from patronage.jobs import quality as quality_jobs
from patronage.jobs import raw, reports
from patronage.operators.aggregates import order_totals, scale_totals
from patronage.operators.joins import customer_row_counts, skew_join
from patronage.plans import gold, quality, silver

CLOCK = RunClock(dt.date(2026, 6, 30), dt.datetime(2026, 6, 30, 12))


@pytest.fixture(scope="module")
def folder():
    return data_dir("odd")


def test_profiles_do_not_depend_on_partitioning(spark, folder):
    cust = raw.customers(spark, folder)
    orders = raw.orders(spark, folder)
    a = gold.customer_profile_from_clean(silver.clean_customers(cust, CLOCK), silver.clean_orders(orders), CLOCK)
    c2 = silver.clean_customers(cust.repartition(13, "email"), CLOCK)
    o2 = silver.clean_orders(orders.repartition(5).sortWithinPartitions(F.rand(7)))
    b = gold.customer_profile(c2, silver.valid_orders(o2, c2, CLOCK), CLOCK)
    assert spark_rows(a) == spark_rows(b)


def test_rerun_with_fixed_clock_is_identical(spark, folder):
    assert spark_rows(gold_jobs.customer_profile(spark, folder)) == spark_rows(gold_jobs.customer_profile(spark, folder))


def test_unique_customers_one_row_per_id_and_stable(spark, folder):
    customers = silver.clean_customers(raw.customers(spark, folder), CLOCK)
    one = silver.unique_customers(customers)
    two = silver.unique_customers(customers.repartition(11).sortWithinPartitions(F.rand(3)))
    assert one.count() == customers.select("customer_id").distinct().count()
    assert one.groupBy("customer_id").count().where("count > 1").count() == 0
    assert spark_rows(one) == spark_rows(two)
    # Every kept row is one of the id's clean rows.
    assert one.exceptAll(customers).count() == 0


def test_unique_profiles_count_each_order_once(spark, folder):
    profiles = gold_jobs.customer_profile_unique(spark, folder)
    clean = silver.clean_orders(raw.orders(spark, folder))
    customers = silver.clean_customers(raw.customers(spark, folder), CLOCK)
    qualifying = silver.qualifying_orders(clean, CLOCK).join(
        customers.select("customer_id").distinct(), "customer_id", "left_semi"
    )
    want = qualifying.agg(F.sum("total_amount")).first()[0]
    assert profiles.agg(F.sum("total_spend")).first()[0] == want
    assert profiles.groupBy("customer_id").count().where("count > 1").count() == 0


def test_spend_multiplies_with_silver_rows(spark, folder):
    rec = reports.spend_reconciliation(spark, folder)
    bad = rec.where(
        (F.col("silver_spend") != F.col("base_spend") * F.col("silver_rows"))
        | (F.col("fact_spend") != F.col("base_spend") * F.col("silver_rows") * F.col("silver_rows"))
        | (F.col("profile_spend") != F.col("fact_spend"))
    )
    assert bad.count() == 0


def test_latest_rows_is_order_and_batch_independent(spark, folder):
    changes = raw.orders(spark, folder)
    whole = quality.latest_rows(changes, "order_id")
    first, second = changes.randomSplit([0.5, 0.5], seed=5)
    empty = spark.createDataFrame([], changes.schema)
    stepwise = quality.upsert_latest(quality.upsert_latest(empty, second, "order_id"), first, "order_id")
    again = quality.upsert_latest(stepwise, changes, "order_id")
    assert spark_rows(whole) == spark_rows(stepwise) == spark_rows(again)
    keys = changes.where("order_id is not null").select("order_id").distinct().count()
    assert whole.count() == keys
    # The kept row carries the greatest change time of its id.
    latest = changes.groupBy("order_id").agg(F.max("updated_at").alias("m"))
    joined = whole.join(latest, "order_id")
    assert joined.where(~F.col("updated_at").eqNullSafe(F.col("m"))).count() == 0


def test_approximate_profile_within_five_percent(spark, folder):
    exact = {(r.table_name, r.column_name): r for r in quality_jobs.bronze_column_profile(spark, folder).collect()}
    approx = quality_jobs.bronze_column_profile_approx(spark, folder).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.table_name, r.column_name)]
        assert (r.rows, r.nulls, r.empty_strings) == (e.rows, e.nulls, e.empty_strings)
        tolerance = 1 if e.distinct_values <= 20 else 0.05 * e.distinct_values
        assert abs(r.distinct_values - e.distinct_values) <= tolerance


def test_preview_rows_come_from_the_table(spark, folder):
    table = raw.customers(spark, folder)
    for n in (2, 5, 20):
        rows = quality_jobs.preview_table(spark, folder, n=n)
        assert rows.count() == n
        assert rows.exceptAll(table).count() == 0


def test_totals_scaled_match_row_level_join(spark, folder):
    customers = silver.clean_customers(raw.customers(spark, folder), CLOCK)
    clean = silver.clean_orders(raw.orders(spark, folder))
    row_level = order_totals(silver.valid_orders(clean, customers, CLOCK))
    scaled = scale_totals(order_totals(silver.qualifying_orders(clean, CLOCK)), customer_row_counts(customers))
    assert spark_rows(row_level) == spark_rows(scaled.select(*row_level.columns))


def test_single_join_fact_equals_two_join_fact(spark, folder):
    customers = silver.clean_customers(raw.customers(spark, folder), CLOCK)
    clean = silver.clean_orders(raw.orders(spark, folder))
    two = gold.order_fact(silver.valid_orders(clean, customers, CLOCK), customers, CLOCK)
    one = gold.order_fact_from_clean(clean, customers, CLOCK)
    assert spark_rows(one) == spark_rows(two)


def test_spread_joins_equal_plain_joins(spark, folder):
    orders = raw.orders(spark, folder)
    small = silver.clean_customers(raw.customers(spark, folder), CLOCK).select("customer_id", "email")
    for how in ("inner", "left"):
        plain = orders.join(small, "customer_id", how)
        assert spark_rows(skew_join(orders, small, "customer_id", how).select(*plain.columns)) == spark_rows(plain)
