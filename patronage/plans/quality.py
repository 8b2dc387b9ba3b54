"""Data-quality views of the raw tables: validity, normalization, rejects, profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from patronage.config import CleaningRules, RunClock
from patronage.functions import digits_only, matches_email, normalize_email, standardize_country
from patronage.operators.joins import customer_row_counts, skew_join


def email_validity(raw: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Every raw customer row with its email, normalized email and check result."""
    rules = rules or CleaningRules()
    return raw.select(
        "customer_id",
        F.col("email").alias("email_raw"),
        normalize_email("email").alias("email"),
        matches_email("email", rules.email_pattern).alias("is_valid"),
    )


def phone_digits(raw: DataFrame) -> DataFrame:
    """Every raw customer row with its phone reduced to ASCII digits."""
    return raw.select("customer_id", F.col("phone").alias("phone_raw"), digits_only("phone").alias("phone"))


def country_spellings(raw: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Each distinct raw country value, how often it occurs and its code."""
    rules = rules or CleaningRules()
    counts = raw.groupBy(F.col("country").alias("country_raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        "country_raw", standardize_country("country_raw", rules.country_aliases).alias("country"), "rows"
    )


def rejected_customers(raw: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Raw customer rows that cleaning drops, each with its reason."""
    rules = rules or CleaningRules()
    reason = F.when(F.col("customer_id").isNull(), "missing_customer_id").when(
        ~matches_email("email", rules.email_pattern), "invalid_email"
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull())


def rejected_orders(raw: DataFrame, customers: DataFrame, clock: RunClock) -> DataFrame:
    """Raw order rows that yield no silver order, each with the first rule it fails.

    Known ids come from a one-row-per-id table; the left join keeps the raw
    orders (the large, possibly skewed side) as the streamed side and spreads
    hot customer ids over several tasks.
    """
    known = customer_row_counts(customers).select("customer_id", F.lit(True).alias("_known"))
    as_of = clock.as_of_col()
    reason = (
        F.when(F.col("order_id").isNull(), "missing_order_id")
        .when(F.col("customer_id").isNull(), "missing_customer_id")
        .when(F.col("total_amount").isNull(), "missing_amount")
        .when(F.col("total_amount") <= 0, "non_positive_amount")
        .when(F.col("order_date").isNull(), "missing_order_date")
        .when(F.col("order_date") > as_of, "future_order_date")
        .when(F.col("_known").isNull(), "unknown_customer")
    )
    cols = raw.columns
    return (
        skew_join(raw, known, "customer_id", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(*cols, "reason")
    )


# Relative standard deviation of the HyperLogLog++ estimates: 2^13 registers,
# about 1.15%, which keeps a 5% error bound beyond four standard deviations.
# Finer sketches (2^14 registers) run several times slower in Spark.
APPROX_RSD = 0.0141


def column_profile(tables: dict[str, DataFrame], approximate: bool = False, rsd: float = APPROX_RSD) -> DataFrame:
    """One row per (table, column): rows, nulls, distinct non-null values, empty strings.

    Exact distinct counts take each column on its own, which reads no more of a
    columnar file and keeps in a task's memory the values of one column, never
    those of all. The approximate variant uses HyperLogLog++ sketches, which
    merge map-side and need no distinct shuffle, for all columns in one scan.
    """
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        for group in [fields] if approximate else [[field] for field in fields]:
            parts.append(_profile(name, df, group, rsd if approximate else None))
    return reduce(DataFrame.unionByName, parts)


def _profile(name: str, df: DataFrame, fields: list[StructField], rsd: float | None) -> DataFrame:
    """The profile of some columns, in one aggregation; distinct values are exact without ``rsd``."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(fields):
        c = field.name
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
        aggs.append((F.count_distinct(c) if rsd is None else F.approx_count_distinct(c, rsd)).alias(f"d{i}"))
        is_string = isinstance(field.dataType, StringType)
        aggs.append((F.count_if(F.col(c) == "") if is_string else F.lit(0).cast("bigint")).alias(f"e{i}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"n{i}").cast("bigint").alias("nulls"),
                F.col(f"d{i}").cast("bigint").alias("distinct_values"),
                F.col(f"e{i}").cast("bigint").alias("empty_strings"),
            )
            for i, field in enumerate(fields)
        ]
    )
    return df.agg(*aggs).select(F.explode(rows).alias("r")).select("r.*")


def latest_rows(changes: DataFrame, key: str, order_by: str = "updated_at") -> DataFrame:
    """One row per non-NULL key: a row with the greatest order_by, NULL ranking lowest.

    ``max`` over a struct led by order_by and followed by every other column is
    associative and commutative, so merging the same changes again, in any
    order or split into any batches, gives the same rows; exact repeats
    collapse and ties between distinct rows are settled by their values.
    """
    others = [c for c in changes.columns if c not in (key, order_by)]
    picked = (
        changes.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(F.struct(order_by, *others)).alias("_row"))
    )
    return picked.select(*[F.col(key) if c == key else F.col("_row")[c].alias(c) for c in changes.columns])


def upsert_latest(current: DataFrame, changes: DataFrame, key: str, order_by: str = "updated_at") -> DataFrame:
    """The current-state table after merging change rows into it."""
    return latest_rows(current.unionByName(changes.select(*current.columns)), key, order_by)
