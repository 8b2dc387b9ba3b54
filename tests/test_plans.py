"""Plan shape: pushed filters, pruned scans, no Python evaluation, no cartesian products."""

import re

from compare import data_dir
from patronage.jobs import gold, quality, reports, silver


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_order_filters_reach_the_scan(spark):
    plan = physical(silver.valid_orders(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(total_amount), IsNotNull(order_date)" in plan or (
        "GreaterThan(total_amount" in plan and "LessThanOrEqual(order_date" in plan
    )


def test_profile_scans_are_pruned_and_aggregated_before_join(spark):
    df = gold.customer_profile(spark, data_dir("sf0.01"))
    plan = physical(df)
    assert "updated_at" not in plan and "created_at" not in plan
    assert "partial_sum" in plan and "partial_count" in plan


def test_no_python_or_cartesian_work(spark):
    folder = data_dir("sf0.01")
    for df in (
        gold.customer_profile(spark, folder),
        gold.order_fact(spark, folder),
        reports.monthly_segment_history(spark, folder),
        reports.spend_reconciliation(spark, folder),
    ):
        plan = physical(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_both_sides_of_order_joins_are_shuffled_for_the_join(spark):
    """Which is what adaptive execution needs to split a hot customer, at every size."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical(silver.valid_orders(spark, data_dir("sf0.01")))
        assert len(re.findall(r"hashpartitioning\(customer_id#\d+L?, _spread#\d+L?", plan)) == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_exact_profiles_hold_one_column_at_a_time(spark):
    """Counting distinct values of several columns at once keeps all their values in one task."""
    plan = physical(quality.bronze_column_profile(spark, data_dir("sf0.01")))
    assert "Expand" not in plan and "partial_count(distinct" in plan
