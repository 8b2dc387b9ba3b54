"""Customers over time and across ids: versions of their details, accounts that belong together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronage.config import CleaningRules
from patronage.functions import surrogate_key
from patronage.operators.components import connected_components
from patronage.operators.joins import skew_join
from patronage.plans.silver import cleaned_customer_values
from patronage.sources.files import stored

DETAILS = ["first_name", "last_name", "email", "phone", "address", "city", "state", "zip_code", "country"]


def customer_history(raw: DataFrame, rules: CleaningRules | None = None) -> DataFrame:
    """Each version of a customer's cleaned details, with the time from which and up to which it held.

    A version begins with the change that brought it; an unknown time comes
    before all others. Of different details at one time the smallest count. A
    change that alters no cleaned detail starts no version, while a return to
    earlier details does. The last version is the current one.
    """
    changes = (
        cleaned_customer_values(raw, rules, carried=["updated_at"])
        .groupBy("customer_id", "updated_at")
        .agg(F.min(F.struct(*DETAILS)).alias("details"))
    )
    in_time = Window.partitionBy("customer_id").orderBy(F.col("updated_at").asc_nulls_first())
    before = F.lag("details").over(in_time)
    versions = changes.withColumn("_same", before.eqNullSafe(F.col("details"))).where(~F.col("_same"))
    following = F.lead(F.struct("updated_at")).over(in_time)
    return versions.withColumn("_next", following).select(
        "customer_id",
        surrogate_key("customer_id").alias("customer_sk"),
        "details.*",
        F.col("updated_at").alias("valid_from"),
        F.col("_next.updated_at").alias("valid_to"),
        F.col("_next").isNull().alias("is_current"),
    )


def linked_accounts(customers: DataFrame) -> DataFrame:
    """Customer ids that share an email or phone, directly or through other ids, as groups.

    Every id is tied to the smallest id with the same email and to the smallest
    with the same phone, so a phone that very many ids share gives one link an
    id, not one a pair.
    """
    contacts = stored(
        customers.select(
            "customer_id", F.explode(F.array(F.concat(F.lit("email "), "email"), F.concat(F.lit("phone "), F.nullif("phone", F.lit(""))))).alias("contact")
        ).distinct(),
        "contacts",
    )
    firsts = contacts.where("contact IS NOT NULL").groupBy("contact").agg(F.min("customer_id").alias("b"), F.count("*").alias("ids"))
    shared = stored(firsts.where("ids > 1").select("contact", "b"), "shared-contacts")
    links = skew_join(contacts, shared, "contact").select(F.col("customer_id").alias("a"), "b")
    components = connected_components(links).withColumnRenamed("node", "customer_id")
    grouped = stored(
        contacts.select("customer_id").distinct().join(components, "customer_id", "left").select(
            "customer_id", F.coalesce("component", "customer_id").alias("group_id")
        ),
        "account-groups",
    )
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return skew_join(grouped, sizes, "group_id").select("customer_id", "group_id", "group_size")
