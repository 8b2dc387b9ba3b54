"""Customer timelines on hand-worked rows, made up for the test."""

import datetime as dt

from patronage.plans.timeline import TICKETS, customer_timeline


def test_events_are_numbered_by_day_kind_and_id(spark):
    def d(n):
        return dt.date(2024, 1, n)

    registered = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 3, 23)), (1, dt.datetime(2024, 1, 2, 9)), (2, None)], "customer_id long, created_at timestamp_ntz"
    )
    orders = spark.createDataFrame(
        [(1, 9, d(2)), (1, 10, d(2)), (1, 10, d(2)), (1, 10, d(5))], "customer_id long, order_id long, order_date date"
    )
    tickets = spark.createDataFrame(
        [
            ("T1", "1", "2024-01-06T01:00:00+05:30", None), ("T1", "1", "2024-01-06T01:00:00+05:30", "2024-01-08 10:00:00"),
            ("T2", "x", "2024-01-01T00:00:00Z", None), ("T3", "2", "soon", "2024-01-09T00:00:00Z"), (None, "1", "2024-01-01T00:00:00Z", None),
        ],
        TICKETS,
    )
    got = customer_timeline(registered, orders, tickets).orderBy("customer_id", "position").collect()
    assert list(map(tuple, got)) == [
        (1, 1, d(2), "registered", None, None), (1, 2, d(2), "ordered", "10", 0), (1, 3, d(2), "ordered", "9", 0),
        (1, 4, d(5), "ordered", "10", 3), (1, 5, d(5), "ticket_opened", "T1", 0), (1, 6, d(8), "ticket_closed", "T1", 3),
        (2, 1, d(9), "ticket_closed", "T3", None),
    ]
