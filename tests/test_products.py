"""Spend by category, products bought together and recommendations, on rows made up for the test."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

from patronage.config import RunClock
from patronage.plans import products, recommendations

ORDERS = "order_id long, customer_id long, order_date date, status string, total_amount decimal(12,2)"
LINES = "order_id long, line_no long, product_id long, quantity int, price decimal(12,2)"
PRODUCTS = "product_id long, category string, is_active boolean"


def test_spend_counts_orders_and_lines_once(spark):
    day, old = dt.date(2026, 6, 1), dt.date(2024, 1, 1)
    orders = [
        (1, 7, day, "new", Decimal(9)), (1, 7, day, "sent", Decimal(9)), (2, 7, old, "new", Decimal(9)), (3, 8, old, "new", Decimal(9)),
        (4, 7, day, "new", Decimal(0)), (5, 99, day, "new", Decimal(9)), (6, 7, dt.date(2027, 1, 1), "new", Decimal(9)),
    ]
    lines = [
        (1, 1, 10, 2, Decimal("1.50")), (1, 1, 10, 2, Decimal("1.50")), (1, 2, 11, 1, Decimal(1)), (2, 1, 10, None, Decimal(5)),
        (2, 2, None, 3, Decimal(2)), (2, 3, 77, 1, None), (3, 1, 12, 4, None), (4, 1, 10, 9, Decimal(9)), (5, 1, 10, 9, Decimal(9)), (6, 1, 10, 9, Decimal(9)),
    ]
    known = spark.createDataFrame([(7,), (7,), (8,)], "customer_id long")
    listed = spark.createDataFrame([(10, " Toys ", True), (11, "toys", False), (12, None, True)], PRODUCTS)
    got = products.category_spend(known, spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, LINES), listed, RunClock.at("2026-06-30"))
    assert sorted(map(tuple, got.collect()), key=str) == [
        (7, "toys", "Active", 2, 3, Decimal("4.00"), 0.4),
        (7, None, "Active", 1, 4, Decimal("6.00"), 0.6),
        (8, None, "Inactive", 1, 4, Decimal("0.00"), None),
    ]


def shop(spark, seed=5):
    """Orders of 60 customers who each prefer the products of one half."""
    pick, orders, lines = random.Random(seed), [], []
    for order in range(600):
        customer = pick.randrange(60)
        day = dt.date(2026, 1, 1) + dt.timedelta(pick.randrange(150))
        orders += [(order, customer, day, "new", Decimal(1))] * pick.choice([1, 1, 2])
        for line in range(pick.randrange(4)):
            product = pick.choice([None, *[2 * pick.randrange(20) + customer % 2] * 9])
            lines += [(order, line, product, 1, Decimal(1))] * pick.choice([1, 1, 2])
    return spark.createDataFrame(orders, ORDERS), spark.createDataFrame(lines, LINES), orders, lines


def test_pairs_equal_a_plain_count(spark):
    valid, sold, orders, lines = shop(spark)
    baskets = defaultdict(set)
    for order, _, product, _, _ in lines:
        if product is not None and order in {o[0] for o in orders}:
            baskets[order].add(product)
    one = Counter(p for b in baskets.values() for p in b)
    two = Counter(pair for b in baskets.values() for pair in combinations(sorted(b), 2))
    want = {(a, b, n, one[a], one[b], round(n * len(baskets) / (one[a] * one[b]), 9)) for (a, b), n in two.items()}
    got = products.bought_together(valid, sold.union(spark.createDataFrame([(-1, 1, 1, 1, None), (-1, 2, 2, 1, None)], LINES))).collect()
    assert len(got) == len(want) and {(*r[:5], round(r.lift, 9)) for r in got} == want


def test_recommendations_are_new_sold_and_blind_to_later_orders(spark):
    valid, sold, orders, lines = shop(spark)
    listed = spark.createDataFrame([(p, None, p % 5 != 0) for p in range(45)], PRODUCTS)
    cut = dt.date(2026, 4, 1)
    got = recommendations.recommend_products(valid, sold, listed, cut)
    rows = defaultdict(list)
    for r in got.orderBy("customer_id", "rank").collect():
        rows[r.customer_id].append((r["rank"], r.product_id))
    day = {o[0]: (o[1], o[2]) for o in orders}
    had = defaultdict(set)
    for order, _, product, _, _ in lines:
        if product is not None and day[order][1] <= cut:
            had[day[order][0]].add(product)
    assert set(rows) == set(had)
    for customer, found in rows.items():
        free = {p for p in range(45) if p % 5} - had[customer]
        picked = [p for _, p in found]
        assert [n for n, _ in found] == list(range(1, min(10, len(free)) + 1))
        assert len(set(picked)) == len(picked) and set(picked) <= free
    liked = [p % 2 == c % 2 for c, found in rows.items() for n, p in found if n <= 3]
    assert sum(liked) > 0.9 * len(liked)
    again = recommendations.recommend_products(valid.where(f"order_date <= DATE'{cut}'").repartition(5), sold.repartition(3), listed, cut)
    assert sorted(got.collect()) == sorted(again.collect())


def test_neighbours_are_sent_to_blocks_of_customers_and_not_to_each_buyer(spark, monkeypatch):
    valid, sold, _, _ = shop(spark)
    listed = spark.createDataFrame([(p, None, p % 5 != 0) for p in range(45)], PRODUCTS)
    whole = recommendations.recommend_products(valid, sold, listed, dt.date(2026, 4, 1)).collect()
    seen, plain = [], recommendations.skew_join

    def join(big, small, key, *how):
        if "others" in small.columns:
            seen.append(big.count())
        return plain(big, small, key, *how)

    monkeypatch.setattr(recommendations, "skew_join", join)
    monkeypatch.setattr(recommendations, "BLOCK_LINES", 400)
    split = recommendations.recommend_products(valid, sold, listed, dt.date(2026, 4, 1)).collect()
    blocks = 1 + sold.count() // 400
    assert sorted(whole) == sorted(split) and blocks > 1 and 0 < seen[0] <= 40 * blocks
