"""Stored customer totals follow changes as a rebuild would. Orders are made up."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from patronage.config import RunClock
from patronage.plans.totals import read_totals, update_totals

CLOCK = RunClock.at("2026-06-30")
SCHEMA = "order_id long, customer_id long, order_date date, total_amount decimal(12,2), withdrawn boolean"


def made_up(rng, i):
    day = rng.choice([None, dt.date(2026, 7, 1)] + [dt.date(2026, 6, 30) - dt.timedelta(rng.randint(0, 600)) for _ in range(9)])
    amount = rng.choice([None, Decimal(-5), Decimal(0)] + [Decimal(rng.randint(1, 9999)) / 100 for _ in range(9)])
    return (i, rng.choice([None, 1, 1, 1, *range(2, 40)]), day, amount, rng.random() < 0.2)


def plain(current, customers):
    found = {}
    for c in customers:
        mine = [(d, a) for _, who, d, a, gone in current.values() if who == c and not gone and d and d <= CLOCK.as_of and a and a > 0]
        days = [d for d, _ in mine]
        age = (CLOCK.as_of - max(days)).days if days else 999
        segment = "Active" if age <= 90 else "Churned" if age <= 365 else "Inactive"
        found[c] = (len(mine), sum((a for _, a in mine), Decimal(0)), min(days, default=None), max(days, default=None), segment)
    return found


def test_updates_equal_a_rebuild(spark, scratch):
    rng, current = random.Random(3), {}
    customers = spark.createDataFrame([(c,) for c in [None, *range(1, 45), 1]], "customer_id long")

    def apply(batch, path):
        update_totals(spark, path, spark.createDataFrame(batch, SCHEMA), CLOCK)

    batches = [[made_up(rng, i) for i in range(300)], [made_up(rng, i) for i in range(0, 400, 7)], [(5, 1, None, None, True), (900, 44, CLOCK.as_of, Decimal(3), False)]]
    for batch in [*batches, batches[-1]]:
        apply(batch, f"{scratch}/t")
        current |= {row[0]: row for row in batch}
        found = {r.customer_id: tuple(r)[1:] for r in read_totals(spark, f"{scratch}/t", customers, CLOCK).collect()}
        assert found == plain(current, range(1, 45))
    # A batch that stopped before its record is as if it had not been.
    spark.range(5).write.parquet(f"{scratch}/t/stopped/totals")
    assert read_totals(spark, f"{scratch}/t", customers, CLOCK).agg(F.sum("total_orders")).first()[0] == sum(r[0] for r in found.values())
