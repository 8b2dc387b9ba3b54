"""How long customers wait for an answer to their support tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from patronage.operators.joins import skew_join

MESSAGE = StructType().add("at", "string").add("from", "string")
TICKETS = (
    StructType().add("ticket_id", "string").add("channel", "string").add("opened_at", "string").add("messages", ArrayType(MESSAGE))
)
AGENT = "agent"


def instant(text: Column) -> Column:
    """The moment a text names: its offset counts, a text without one is in UTC, an unreadable text is NULL."""
    text = F.trim(text)
    zoned = text.rlike(r":[0-9.]+ *[A-Za-z+-]")
    full = (
        F.when(~text.rlike(r"^[0-9]{4}-"), None)
        .when(~text.contains(":"), F.concat(text, F.lit("T00:00:00Z")))
        .when(zoned, text)
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return full.try_cast("timestamp")


def utc_date(moment: Column) -> Column:
    """The date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def response_times(items: DataFrame) -> DataFrame:
    """Tickets, answered tickets and the wait for an agent's first reply, per month and channel.

    ``items`` has the columns of ``TICKETS``. All items of a ticket_id are one
    ticket, so tickets exported again count once. The quantiles are exact.
    """
    items = items.where(F.col("ticket_id").isNotNull())
    tickets = items.groupBy("ticket_id").agg(
        F.min(instant(F.col("opened_at"))).alias("opened"), F.min(F.lower(F.trim("channel"))).alias("channel")
    )
    tickets = tickets.where(F.col("opened").isNotNull())
    messages = items.select("ticket_id", F.explode("messages").alias("m")).where(F.col("m.from") == AGENT)
    messages = messages.select("ticket_id", instant(F.col("m.at")).alias("at")).distinct()
    later = skew_join(messages, tickets.select("ticket_id", "opened"), "ticket_id").where("at >= opened")
    replies = later.groupBy("ticket_id").agg(F.min("at").alias("reply"))
    minutes = (F.unix_micros("reply") - F.unix_micros("opened")) / 60e6
    return (
        tickets.join(replies, "ticket_id", "left")
        .select(F.trunc(utc_date(F.col("opened")), "month").alias("opened_month"), "channel", minutes.alias("minutes"))
        .groupBy("opened_month", "channel")
        .agg(
            F.count("*").alias("tickets"),
            F.count("minutes").alias("answered"),
            F.percentile("minutes", 0.5).alias("median_minutes"),
            F.percentile("minutes", 0.9).alias("p90_minutes"),
        )
    )
