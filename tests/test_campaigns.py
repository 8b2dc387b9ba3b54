"""Campaign response on hand-worked rows, and on the tables against a plain count. The small rows are made up."""

import datetime as dt
from decimal import Decimal

from compare import data_dir
from patronage.config import DUMP_CLOCK, CleaningRules, RunClock
from patronage.jobs import enrichment, ingest, raw
from patronage.plans import silver
from patronage.plans.campaigns import campaign_response, segment_sizes

CODES = {"MEXICO": "MX", "BRASIL": "BR", "GB": "UK", "SPAIN": "ES", "ESPAÑA": "ES", "NETHERLANDS": "NL", "NEDERLAND": "NL"}


def day(text):
    return dt.date.fromisoformat(text)


def test_hand_worked_campaigns(spark):
    campaigns = spark.createDataFrame(
        [
            ("a", "2026-02-01", "2026-02-10", "live", (["UK", "US"], "Active")),
            ("a", "2026-02-01", "2026-02-10", "live", (["UK", "US"], "Active")),
            ("open", "2026-02-10", None, None, (["US"], "all")),
            ("none", "2026-02-01", "2026-02-10", "draft", (["FR"], "all")),
            ("odd", "2026-02-01", "2026-01-01", "live", (["US", None], "Inactive")),
            ("no start", None, "2026-02-10", "live", (["US"], "all")),
            (None, "2026-02-01", None, "live", (["US"], "all")),
            ("no target", "2026-02-01", None, "live", None),
        ],
        "campaign_id string, starts string, ends string, status string, target struct<countries: array<string>, segment: string>",
    )
    customers = spark.createDataFrame([(1, "GB"), (1, "US"), (1, "US"), (2, "US"), (3, "US"), (4, None)], "customer_id long, country string")
    orders = [
        (1, "2026-01-31", 5), (1, "2026-02-01", 7), (1, "2026-02-01", 7), (1, "2026-02-10", 1), (1, "2026-02-11", 9), (2, "2025-01-01", 3),
        (2, "2026-02-05", 4), (3, "2026-02-20", 8), (3, "2026-03-01", -8), (3, "2026-07-01", 8), (4, "2026-02-02", 8), (9, "2026-02-02", 8),
    ]
    rows = [(i, day(d), Decimal(n)) for i, d, n in orders]
    orders = spark.createDataFrame(rows, "customer_id long, order_date date, total_amount decimal(12,2)")
    found = campaign_response(campaigns, customers, orders, RunClock.at("2026-06-30")).collect()
    assert {tuple(r) for r in found} == {
        ("a", "live", 1, 1, 3, Decimal(15), 1.0),  # customer 1, active since the day before, in both countries
        ("open", None, 3, 2, 3, Decimal(18), 2 / 3),
        ("none", "draft", 0, 0, 0, Decimal(0), None),
        ("odd", "live", 2, 0, 0, Decimal(0), 0.0),
        ("no target", "live", 0, 0, 0, Decimal(0), None),
    }


def test_campaigns_meet_sums_instead_of_customers(spark):
    """However many customers there are, a country has one row for each segment and first day."""
    days = "array(named_struct('day', DATE'2026-01-01', 'orders', 2L, 'spend', 5.00BD))"
    known = spark.range(300).selectExpr("array('US') AS countries", f"if(id % 3 = 0, {days}, NULL) AS days")
    starts = spark.createDataFrame([(day("2025-12-01"),), (day("2026-02-01"),)], "starts date")
    found = segment_sizes(known, starts, CleaningRules()).where("audience > 0").collect()
    assert {(r.in_segment, str(r.starts), int(r.audience), int(r.responders), int(r.orders), int(r.spend)) for r in found} == {
        ("Inactive", "2025-12-01", 300, 100, 200, 500),
        ("Inactive", "2026-02-01", 200, 0, 0, 0),
        ("Active", "2026-02-01", 100, 0, 0, 0),
    }
    assert len(found) == 3


def test_equals_a_plain_count(spark):
    folder, as_of = data_dir("sf0.01"), DUMP_CLOCK.as_of
    countries, orders = {}, {}
    for r in silver.clean_customers(raw.customers(spark, folder), DUMP_CLOCK).select("customer_id", "country").collect():
        countries.setdefault(r.customer_id, set()).add(CODES.get(r.country, r.country))
    for r in silver.clean_orders(raw.orders(spark, folder)).collect():
        if r.total_amount and r.total_amount > 0 and r.order_date and r.order_date <= as_of:
            orders.setdefault(r.customer_id, []).append((r.order_date, r.total_amount))
    want = {}
    for c in ingest.flatten_campaign_items(spark, folder).collect():
        if not c.starts:
            continue
        start, end, reached = day(c.starts), day(c.ends) if c.ends else as_of, []
        for customer, stored in countries.items():
            last = max((d for d, _ in orders.get(customer, ()) if d < start), default=None)
            age = (start - dt.timedelta(1) - last).days if last else 999
            segment = "Active" if age <= 90 else "Churned" if age <= 365 else "Inactive"
            if stored & set(c.target.countries) and c.target.segment in ("all", segment):
                reached.append([n for d, n in orders.get(customer, ()) if start <= d <= end])
        amounts = [n for bought in reached for n in bought]
        answered = sum(map(bool, reached))
        want[c.campaign_id] = (c.status, len(reached), answered, len(amounts), sum(amounts), answered / len(reached) if reached else None)
    found = enrichment.campaign_response(spark, folder).collect()
    assert {r.campaign_id: tuple(r)[1:] for r in found} == want
