"""How customers respond to the campaigns that target them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.config import CleaningRules, RunClock
from patronage.functions.country import standardize_country
from patronage.functions.recency import recency_segment
from patronage.operators.filters import filter_not_future, filter_positive
from patronage.plans.enrichment import ALL_SEGMENTS, target_code


def _codes(countries: Column) -> Column:
    return F.array_distinct(F.array_compact(F.transform(countries, lambda c: target_code(standardize_country(c)))))


def order_days(orders: DataFrame) -> DataFrame:
    """One row per customer id: its days with orders, oldest first.

    Each day carries the orders and spend of that day and all later ones. Orders
    are added up by customer and day before anything is gathered, so the list of
    a customer grows with the calendar only, however much it orders.
    """
    daily = orders.groupBy("customer_id", "order_date").agg(F.count("*").alias("orders"), F.sum("total_amount").alias("spend"))
    later = Window.partitionBy("customer_id").orderBy(F.desc("order_date"))
    totals = [F.sum("orders").over(later).alias("orders"), F.sum("spend").over(later).cast("decimal(22,2)").alias("spend")]
    left = daily.select("customer_id", F.struct(F.col("order_date").alias("day"), *totals).alias("day"))
    return left.groupBy("customer_id").agg(F.sort_array(F.collect_list("day")).alias("days"))


def _targeted(targets: DataFrame, rows: DataFrame, keys: list[str], fits: Column) -> DataFrame:
    """Campaigns with the fitting rows whose countries they target; rows with several of the countries come once, with the first.

    Whether a row fits is cheap to tell, and so comes before its countries are compared.
    """
    met = targets.withColumn("country", F.explode("targets")).join(rows.withColumn("country", F.explode("countries")), ["country", *keys])
    return met.where(fits & ((F.size("countries") == 1) | (F.col("country") == F.get(F.array_intersect("targets", "countries"), F.lit(0)))))


def segment_sizes(known: DataFrame, starts: DataFrame, rules: CleaningRules) -> DataFrame:
    """How many customers of the same countries are in each segment on the day before each of the ``starts``, and what they order from then on.

    Both change for a customer on a few days only. The changes are added up by
    day, and their running sums are the figures of all customers.
    """
    active, churned = rules.active_days + 1, max(rules.active_days, rules.churned_days) + 1
    first = F.get("days", F.lit(0))

    def stay(segment: str, since: Column, until: Column, following: Column) -> Column:
        return F.struct(F.lit(segment).alias("segment"), since.alias("since"), until.alias("until"), following.alias("following"))

    def stays(d: Column, i: Column) -> Column:
        following = F.get("days", i + 1)
        return F.array(
            stay("Active", F.date_add(d.day, 1), F.least(following.day, F.date_add(d.day, active)), following),
            stay("Churned", F.date_add(d.day, active + 1), F.least(following.day, F.date_add(d.day, churned)), following),
            stay("Inactive", F.date_add(d.day, churned + 1), following.day, following),
        )

    before = F.array(stay("Inactive", F.lit("0001-01-01").cast("date"), first.day, first))
    all_stays = F.when(F.col("days").isNull(), before).otherwise(F.concat(before, F.flatten(F.transform("days", stays))))
    stayed = known.select("countries", F.inline(all_stays)).where("until IS NULL OR since <= until")
    figures = {
        "audience": F.lit(1),
        "responders": F.col("following").isNotNull().cast("int"),
        "orders": F.coalesce("following.orders", F.lit(0)),
        "spend": F.coalesce("following.spend", F.lit(0)).cast("decimal(22,2)"),
    }

    def change(day: Column, sign: int) -> Column:
        return F.struct(day.alias("starts"), *((c * sign).cast("decimal(32,2)").alias(name) for name, c in figures.items()))

    both = F.inline(F.array(change(F.col("since"), 1), change(F.date_add("until", 1), -1)))
    changes = stayed.select("countries", "segment", both).where("starts IS NOT NULL")
    changes = changes.groupBy("countries", "segment", "starts").agg(*(F.sum(c).cast("decimal(38,2)").alias(c) for c in figures))
    asked = changes.select("countries", "segment").distinct().crossJoin(starts).withColumn("asked", F.lit(True))
    so_far = Window.partitionBy("countries", "segment").orderBy("starts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = changes.withColumn("asked", F.lit(False)).unionByName(asked, allowMissingColumns=True)
    sizes = sizes.withColumns({c: F.sum(c).over(so_far) for c in figures}).where("asked")
    return sizes.select("countries", F.col("segment").alias("in_segment"), "starts", *figures)


# Days that are compared at once when campaigns meet the orders that fall into them.
_BLOCK = 32


def _block(day: Column) -> Column:
    return F.floor(F.unix_date(day) / _BLOCK)


def _chosen(segment: Column) -> Column:
    return (F.col("segment") == ALL_SEGMENTS) | (F.col("segment") == segment)


def first_orders(known: DataFrame, targets: DataFrame, rules: CleaningRules) -> DataFrame:
    """Ended campaigns with the targeted customers that ordered while they ran, and the orders and spend of each in that time.

    A customer meets a campaign on its first day with orders; the order before that tells its segment.
    """
    longest = targets.agg(F.coalesce(F.max(F.datediff("ends", "starts")), F.lit(0)).alias("longest"))
    each = known.crossJoin(F.broadcast(longest)).select("countries", "days", "longest", F.posexplode("days").alias("at", "first"))
    # Days differ, so the first one after a campaign's end is among as many as its days.
    ahead = F.slice("days", F.col("at") + 2, F.col("longest") + 1)
    each = each.select("countries", "first", F.when(F.col("at") > 0, F.get("days", F.col("at") - 1).day).alias("last"), ahead.alias("ahead"))
    each = each.withColumn("block", _block(F.col("first.day")))
    running = targets.where("starts <= ends").withColumn("block", F.explode(F.sequence(_block(F.col("starts")), _block(F.col("ends")))))
    fits = F.expr("first.day BETWEEN starts AND ends AND (last IS NULL OR last < starts)")
    segment = recency_segment("last", F.date_sub("starts", 1), rules.active_days, rules.churned_days)
    met = _targeted(running, each, ["block"], fits & _chosen(segment))
    after = F.get(F.filter("ahead", lambda d: d.day > F.col("ends")), F.lit(0))
    return met.withColumn("after", after).select(
        "campaign_id",
        (F.col("first.orders") - F.coalesce("after.orders", F.lit(0))).alias("orders"),
        (F.col("first.spend") - F.coalesce("after.spend", F.lit(0))).alias("spend"),
    )


def campaign_response(
    campaigns: DataFrame, customers: DataFrame, orders: DataFrame, clock: RunClock, rules: CleaningRules | None = None
) -> DataFrame:
    """Per campaign: the customers it targeted, how many of them ordered while it ran, and what they spent.

    A campaign reaches customers of its target countries whose recency segment on
    the day before it started is the targeted one ('all' takes every segment).
    It runs up to and including its last day, or to the clock's date if it has
    none; one without a first day is left out. Orders are clean orders; only those with a
    positive amount up to the clock's date count.

    Audiences, and the orders of campaigns that still run, are added up by country,
    segment and day. Customers meet only the ended campaigns during which they ordered.
    """
    rules = rules or CleaningRules()
    valid = filter_not_future(filter_positive(orders, "total_amount"), "order_date", clock.as_of_col())
    unique = campaigns.where("campaign_id IS NOT NULL").groupBy("campaign_id").agg(
        F.min(F.struct("starts", "ends", "status", "target")).alias("c")
    )
    targets = unique.select(
        "campaign_id",
        "c.status",
        F.col("c.starts").try_cast("date").alias("starts"),
        F.least(F.coalesce(F.col("c.ends").try_cast("date"), clock.as_of_col()), clock.as_of_col()).alias("ends"),
        clock.as_of_col().alias("as_of"),
        F.col("c.target.segment").alias("segment"),
        _codes(F.col("c.target.countries")).alias("targets"),
    ).where("starts IS NOT NULL")

    countries = customers.groupBy("customer_id").agg(F.collect_set("country").alias("countries"))
    known = countries.join(order_days(valid), "customer_id", "left").select(F.sort_array(_codes(F.col("countries"))).alias("countries"), "days")
    sizes = segment_sizes(known, targets.select("starts").distinct(), rules)
    # What a campaign that still runs brought in is all that its audience ordered since it began.
    sums = ["responders", "orders", "spend"]
    reached = _targeted(targets, sizes, ["starts"], _chosen(F.col("in_segment"))).groupBy("campaign_id")
    reached = reached.agg(*(F.sum(c).alias(c) for c in ["audience", *sums]))
    answers = first_orders(known, targets.where("ends < as_of"), rules).withColumn("responders", F.lit(1))
    answers = answers.groupBy("campaign_id").agg(*(F.sum(c).alias(f"ended_{c}") for c in sums))
    found = targets.join(reached, "campaign_id", "left").join(answers, "campaign_id", "left")
    found = found.withColumns({c: F.when(F.col("ends") < F.col("as_of"), F.col(f"ended_{c}")).otherwise(F.col(c)) for c in sums})
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("audience", "responders", "orders")]
    spend = F.coalesce("spend", F.lit(0)).cast("decimal(22,2)").alias("spend")
    return found.select("campaign_id", "status", *counts, spend, F.try_divide(counts[1], counts[0]).alias("response_rate"))
