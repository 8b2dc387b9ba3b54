"""Everything that happened with a customer, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.plans.activity import known_ids
from patronage.plans.enrichment import current_tickets
from patronage.plans.support import instant, utc_date

# In the order in which events of one day are listed.
EVENTS = ["registered", "ordered", "ticket_opened", "ticket_closed"]
TICKETS = StructType().add("ticket_id", "string").add("customer_id", "string").add("opened_at", "string").add("closed_at", "string")


def _events(kind: str, rows: DataFrame, source: str | None, day: str) -> DataFrame:
    source_id = F.col(source) if source else F.lit(None)
    return rows.select(
        "customer_id", F.col(day).cast("date").alias("event_date"), F.lit(EVENTS.index(kind)).alias("_kind"),
        source_id.cast("string").alias("source_id"),
    )


def customer_timeline(registered: DataFrame, valid: DataFrame, tickets: DataFrame) -> DataFrame:
    """Registration, orders and support tickets of each customer, numbered by date.

    ``registered`` holds the accepted customer rows with ``created_at``, ``valid``
    the valid orders, and ``tickets`` has the columns of ``TICKETS``. A ticket that was
    exported again has the earliest opening and the latest closing of its versions,
    and the customer of its closing version. Events without a date are left out.

    Events are numbered within each day, and the days of a customer by what came
    before them, so a customer with a large share of all orders is never sorted
    in one task.
    """
    owners = current_tickets(tickets).select("ticket_id", F.col("customer_id").try_cast("bigint").alias("customer_id"))
    times = tickets.groupBy("ticket_id").agg(
        utc_date(F.min(instant(F.col("opened_at")))).alias("opened"), utc_date(F.max(instant(F.col("closed_at")))).alias("closed")
    )
    dated = owners.join(times, "ticket_id").join(known_ids(registered), "customer_id", "left_semi")
    events = (
        _events("registered", registered.groupBy("customer_id").agg(F.min("created_at").alias("day")), None, "day")
        .union(_events("ordered", valid.select("customer_id", "order_id", "order_date").distinct(), "order_id", "order_date"))
        .union(_events("ticket_opened", dated, "ticket_id", "opened"))
        .union(_events("ticket_closed", dated, "ticket_id", "closed"))
        .where(F.col("event_date").isNotNull())
    )
    by_day = Window.partitionBy("customer_id").orderBy("event_date")
    days = events.groupBy("customer_id", "event_date").agg(F.count("*").alias("_n")).select(
        "customer_id", "event_date",
        (F.sum("_n").over(by_day) - F.col("_n")).alias("_before"),
        F.datediff("event_date", F.lag("event_date").over(by_day)).alias("_gap"),
    )
    within = F.row_number().over(Window.partitionBy("customer_id", "event_date").orderBy("_kind", "source_id"))
    return events.withColumn("_k", within).join(days, ["customer_id", "event_date"]).select(
        "customer_id",
        (F.col("_before") + F.col("_k")).alias("position"),
        "event_date",
        F.element_at(F.array(*map(F.lit, EVENTS)), F.col("_kind") + 1).alias("event"),
        "source_id",
        F.when(F.col("_k") == 1, F.col("_gap")).otherwise(0).alias("days_since_previous"),
    )
