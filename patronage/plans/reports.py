"""Reports over the silver and gold tables.

Every report aggregates with combinable aggregates (count, sum, min, max),
so Spark reduces each map partition before shuffling and a hot customer or
status value never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.config import CleaningRules, RunClock
from patronage.functions import recency_segment, zero_if_null
from patronage.operators.aggregates import group_by_profile
from patronage.operators.joins import COPIES, customer_row_counts, skew_join
from patronage.plans.silver import qualifying_orders


def _sum_type(df: DataFrame, column: str) -> str:
    """Type of Spark's sum over the column: decimals gain ten digits of precision."""
    t = df.schema[column].dataType
    if t.typeName() == "decimal":
        return f"decimal({min(t.precision + 10, 38)},{t.scale})"
    return t.simpleString()


def segment_counts(profiles: DataFrame) -> DataFrame:
    """Profiles, distinct customers and spend per recency segment."""
    spend = _sum_type(profiles, "total_spend")
    return profiles.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count_distinct("customer_id").alias("customers"),
        zero_if_null(F.sum("total_spend")).cast(spend).alias("total_spend"),
    )


def segment_country_summary(profiles: DataFrame) -> DataFrame:
    """Profiles, profiles with orders, orders and spend per (country, segment)."""
    spend = _sum_type(profiles, "total_spend")
    return profiles.groupBy("country", "customer_segment").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.count(F.when(F.col("total_orders") > 0, True)).alias("profiles_with_orders"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("total_spend").cast(spend).alias("total_spend"),
    )


def customers_without_orders(profiles: DataFrame) -> DataFrame:
    """Profiles that have no valid order at all."""
    return profiles.where(F.col("total_orders") == 0).select(
        "customer_id", "customer_sk", "full_name", "email", "country"
    )


def duplicate_customer_ids(customers: DataFrame, clean: DataFrame, clock: RunClock) -> DataFrame:
    """Ids keeping several clean rows, and how much that multiplies their orders.

    silver order rows are n times and fact rows n*n times the qualifying orders.
    """
    attrs = ["first_name", "last_name", "email", "phone", "city", "state", "zip_code", "country"]
    dups = (
        customers.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("silver_rows"),
            # A struct is never NULL itself, so tuples with NULL parts are counted too.
            F.count_distinct(F.struct(*attrs)).alias("distinct_profiles"),
        )
        .where(F.col("silver_rows") >= 2)
    )
    q = qualifying_orders(clean, clock).groupBy("customer_id").agg(F.count(F.lit(1)).alias("qualifying_orders"))
    n = F.col("silver_rows")
    qo = zero_if_null(F.col("qualifying_orders")).cast("bigint")
    return dups.join(q, "customer_id", "left").select(
        "customer_id",
        "silver_rows",
        "distinct_profiles",
        qo.alias("qualifying_orders"),
        (n * qo).alias("silver_order_rows"),
        (n * n * qo).alias("fact_rows"),
    )


def monthly_order_totals(customers: DataFrame, clean: DataFrame, clock: RunClock) -> DataFrame:
    """Silver rows, distinct orders and customers, and spend per calendar month of order_date.

    An order has one silver row for each clean row of its customer. These are
    counted, not made: each order meets the number of them once.
    """
    orders = skew_join(qualifying_orders(clean, clock), customer_row_counts(customers), "customer_id")
    return (
        orders.groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.sum(COPIES).alias("order_rows"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum(F.col("total_amount") * F.col(COPIES)).cast(_sum_type(clean, "total_amount")).alias("total_spend"),
        )
    )


def status_summary(clean: DataFrame) -> DataFrame:
    """Orders and amount per stored status value; NULL status is one group."""
    spend = _sum_type(clean, "total_amount")
    return clean.groupBy("status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(spend).alias("total_amount"),
    )


def spend_reconciliation(
    customers: DataFrame, clean: DataFrame, silver_orders: DataFrame, fact: DataFrame, profiles: DataFrame, clock: RunClock
) -> DataFrame:
    """Each clean customer id's spend in base orders, silver orders, the fact table and profiles.

    Each table's own rows are summed by customer before any join, so that a
    table that is wrong shows a difference. A customer with n clean rows is
    right if silver holds n times the base spend, fact and profiles n * n times.
    """

    def spend(table: DataFrame, column: str, name: str) -> DataFrame:
        kind = _sum_type(table, column)
        return table.groupBy("customer_id").agg(F.sum(column).cast(kind).alias(name))

    sums = [
        spend(qualifying_orders(clean, clock), "total_amount", "base_spend"),
        spend(silver_orders, "total_amount", "silver_spend"),
        spend(fact, "total_amount", "fact_spend"),
        spend(profiles, "total_spend", "profile_spend"),
    ]
    found = customer_row_counts(customers).withColumnRenamed(COPIES, "silver_rows")
    for table in sums:
        found = found.join(table, "customer_id", "left")
    return found.select("customer_id", "silver_rows", *(zero_if_null(t.columns[1]).cast(t.dtypes[1][1]).alias(t.columns[1]) for t in sums))


def month_ends(last: dt.date, months: int) -> list[dt.date]:
    """The last `months` month ends on or before `last`, oldest first."""
    out = []
    first_of_next = dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    end = first_of_next - dt.timedelta(days=1)
    if end > last:
        end = dt.date(last.year, last.month, 1) - dt.timedelta(days=1)
    for _ in range(months):
        out.append(end)
        end = dt.date(end.year, end.month, 1) - dt.timedelta(days=1)
    return sorted(out)


def segment_history(
    customers: DataFrame, clean: DataFrame, dates: list[dt.date], rules: CleaningRules | None = None
) -> DataFrame:
    """Profiles and spend per recency segment as they stood at each date.

    For every customer one pass over the orders computes, per date, the spend
    and the last order date counting only orders up to that date. Profiles are
    then expanded to the fixed, small list of dates, classified, and counted;
    no cross join and no row-level join of orders is needed.
    """
    rules = rules or CleaningRules()
    dates = sorted(dates)
    last = dates[-1]
    qual = qualifying_orders(clean, RunClock(last, dt.datetime.combine(last, dt.time(12))))
    aggs = []
    for i, d in enumerate(dates):
        upto = F.col("order_date") <= F.lit(d.isoformat()).cast("date")
        aggs.append(F.sum(F.when(upto, F.col("total_amount"))).alias(f"s{i}"))
        aggs.append(F.max(F.when(upto, F.col("order_date"))).alias(f"l{i}"))
    per_customer = qual.groupBy("customer_id").agg(*aggs)
    copies = customer_row_counts(customers)
    groups = group_by_profile(customers).select("customer_id", "profile_rows")
    profile_spend = _sum_type(clean, "total_amount")
    points = F.array(
        *[
            F.struct(
                F.lit(d.isoformat()).cast("date").alias("as_of"),
                F.col(f"s{i}").alias("spend"),
                F.col(f"l{i}").alias("last_order_date"),
            )
            for i, d in enumerate(dates)
        ]
    )
    expanded = (
        skew_join(skew_join(groups, copies, "customer_id", "inner"), per_customer, "customer_id", "left")
        .select((F.col("profile_rows") * F.col(COPIES)).alias("weight"), F.explode(points).alias("p"))
        .select("weight", "p.*")
    )
    classified = expanded.select(
        "as_of",
        recency_segment("last_order_date", F.col("as_of"), rules.active_days, rules.churned_days).alias(
            "customer_segment"
        ),
        zero_if_null((F.col("spend") * F.col("weight")).cast(profile_spend)).alias("total_spend"),
    )
    return classified.groupBy("as_of", "customer_segment").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.sum("total_spend").cast(_sum_type(classified, "total_spend")).alias("total_spend"),
    )


def record_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Added, removed and unchanged (customer_id, record_hash) pairs between two snapshots."""
    keys = ["customer_id", "record_hash"]
    a = earlier.select(*keys).distinct().withColumn("_in_earlier", F.lit(True))
    b = later.select(*keys).distinct().withColumn("_in_later", F.lit(True))
    joined = a.join(b, keys, "full_outer")
    change = (
        F.when(F.col("_in_earlier") & F.col("_in_later"), "unchanged")
        .when(F.col("_in_later"), "added")
        .otherwise("removed")
    )
    return joined.select(*keys, change.alias("change"))
