"""A small hand-worked case through cleaning, validation, fact and profiles.

All names, emails and phone numbers below are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from patronage.config import RunClock
from patronage.plans import gold, silver

CLOCK = RunClock(dt.date(2024, 6, 30), dt.datetime(2024, 6, 30, 12))

CUSTOMER_SCHEMA = (
    "customer_id bigint, first_name string, last_name string, email string, phone string, "
    "address string, city string, state string, zip_code int, country string"
)
CUSTOMERS = [
    (1, " Ada ", "Stone ", " ADA@Example.COM ", "+1 (555) 010-0001", "1 Elm St", "Austin", "TX", 73301, " U.S.A. "),
    (1, "Ada", "Stone", "ada@example.com", "15550100001", "1 Elm St ", "Austin", "TX", 73301, "us"),
    (2, None, "Reed", "reed@localhost", "n/a", "2 Oak St", "Leeds", None, 501, "Great Britain"),
    (3, "Kai", "Lund", "kai@example.com", None, "3 Ash St", "Bonn", "NW", 53111, "Deutschland"),
    (3, "Kai", "Lund", "kai@example.com", None, "3 Ash St", "Essen", "NW", 53111, "de"),
    (4, "Mo", "Diaz", "mo@example.com", None, "4 Fir St", "Leon", "GT", 37000, "mexico"),
    (4, "Mo", "Diaz", "mo@example.com", None, "5 Fir St", "Leon", "GT", 37000, "mexico"),
    (5, "Jo", "Park", "jo@b@c", None, None, None, None, None, "gb"),
    (6, "Sam", "Wu", "sam@example.com", None, None, None, None, None, None),
    (7, "Al", "Ng", "no-at.example.com", None, None, None, None, None, "us"),
    (8, "Bo", "Li", None, None, None, None, None, None, "us"),
    (9, "Cy", "Oh", "cy@yz", None, None, None, None, None, "us"),
    (None, "Di", "Po", "di@example.com", None, None, None, None, None, "us"),
]
ORDER_SCHEMA = "order_id bigint, customer_id bigint, order_date date, status string, total_amount decimal(12,2)"


def d(s):
    return dt.date.fromisoformat(s)


ORDERS = [
    (101, 1, d("2024-04-01"), " shipped ", Decimal("100.00")),
    (102, 1, d("2024-01-15"), "CANCELLED", Decimal("50.00")),
    (103, 1, d("2024-07-01"), "new", Decimal("9.00")),
    (104, 2, d("2024-03-31"), "shipped", Decimal("20.00")),
    (104, 2, d("2024-03-31"), "shipped", Decimal("20.00")),
    (105, 3, d("2023-07-01"), "shipped", Decimal("10.00")),
    (106, 4, d("2024-06-30"), None, Decimal("5.00")),
    (107, 5, d("2023-06-30"), "shipped", Decimal("7.50")),
    (108, 6, d("2024-06-01"), "new", Decimal("0.00")),
    (109, 6, d("2024-06-01"), "new", Decimal("-1.00")),
    (110, 6, d("2024-06-01"), "new", None),
    (111, 6, None, "new", Decimal("9.00")),
    (112, 7, d("2024-06-01"), "new", Decimal("9.00")),
    (113, 99, d("2024-06-01"), "new", Decimal("9.00")),
    (None, 1, d("2024-06-01"), "new", Decimal("9.00")),
    (114, None, d("2024-06-01"), "new", Decimal("9.00")),
]


@pytest.fixture(scope="module")
def tables(spark):
    customers = silver.clean_customers(spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA), CLOCK)
    clean = silver.clean_orders(spark.createDataFrame(ORDERS, ORDER_SCHEMA))
    valid = silver.valid_orders(clean, customers, CLOCK)
    return customers, clean, valid


def test_row_counts(tables):
    customers, clean, valid = tables
    fact = gold.order_fact(valid, customers, CLOCK)
    profiles = gold.customer_profile(customers, valid, CLOCK)
    assert [customers.count(), clean.count(), valid.count(), fact.count(), profiles.count()] == [8, 14, 9, 13, 7]


def test_profiles(tables):
    customers, clean, valid = tables
    expected = {
        (1, "Ada Stone", "Austin", "US", 2, "150.00", "75.000000", "2024-01-15", "2024-04-01", 90, "Active"),
        (2, None, "Leeds", "UK", 2, "40.00", "20.000000", "2024-03-31", "2024-03-31", 91, "Churned"),
        (3, "Kai Lund", "Bonn", "DE", 2, "20.00", "10.000000", "2023-07-01", "2023-07-01", 365, "Churned"),
        (3, "Kai Lund", "Essen", "DE", 2, "20.00", "10.000000", "2023-07-01", "2023-07-01", 365, "Churned"),
        (4, "Mo Diaz", "Leon", "MEXICO", 4, "20.00", "5.000000", "2024-06-30", "2024-06-30", 0, "Active"),
        (5, "Jo Park", None, "GB", 1, "7.50", "7.500000", "2023-06-30", "2023-06-30", 366, "Inactive"),
        (6, "Sam Wu", None, None, 0, "0.00", "0.000000", None, None, None, "Inactive"),
    }
    for profiles in (gold.customer_profile(customers, valid, CLOCK), gold.customer_profile_from_clean(customers, clean, CLOCK)):
        rows = profiles.select(
            "customer_id", "full_name", "city", "country", "total_orders", "total_spend", "avg_order_value",
            "first_order_date", "last_order_date", "days_since_last_order", "customer_segment",
        ).collect()
        got = {
            tuple(str(v) if isinstance(v, (Decimal, dt.date)) else v for v in r)
            for r in rows
        }
        assert got == expected


def test_cleaned_values(tables):
    customers, _, _ = tables
    by_id = {r.customer_id: r for r in customers.where("customer_id in (1, 2)").collect()}
    assert by_id[1].email == "ada@example.com" and by_id[1].phone == "15550100001"
    assert by_id[2].phone == "" and by_id[2].zip_code == "501" and by_id[2].country == "UK"
    assert by_id[1].source_system == "bronze"
    assert by_id[1].ingestion_date == dt.datetime(2024, 6, 30, 12)


@pytest.mark.parametrize(
    "date_type,amount_type,id_type",
    [("timestamp", "double", "bigint"), ("string", "string", "string"), ("date", "decimal(10,2)", "string")],
)
def test_other_input_types(spark, date_type, amount_type, id_type):
    """Orders typed differently give the same silver orders and profile counts."""
    orders = spark.createDataFrame(ORDERS, ORDER_SCHEMA).selectExpr(
        f"CAST(order_id AS {id_type}) AS order_id",
        f"CAST(customer_id AS {id_type}) AS customer_id",
        f"CAST(order_date AS {date_type}) AS order_date",
        "status",
        f"CAST(total_amount AS {amount_type}) AS total_amount",
    )
    raw = spark.createDataFrame(CUSTOMERS, CUSTOMER_SCHEMA).selectExpr(
        f"CAST(customer_id AS {id_type}) AS customer_id", "first_name", "last_name", "email", "phone",
        "address", "city", "state", "zip_code", "country",
    )
    customers = silver.clean_customers(raw, CLOCK)
    valid = silver.valid_orders(silver.clean_orders(orders), customers, CLOCK)
    assert valid.count() == 9
    assert sorted(r[0] for r in valid.select(F.col("order_id").cast("bigint")).collect()) == [
        101, 102, 104, 104, 105, 105, 106, 106, 107,
    ]


def test_timestamp_today_counts_as_future(spark):
    orders = spark.createDataFrame(
        [(1, 1, dt.datetime(2024, 6, 30, 0, 0), Decimal("1.00")), (2, 1, dt.datetime(2024, 6, 30, 10, 0), Decimal("1.00"))],
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, total_amount decimal(12,2)",
    )
    kept = silver.qualifying_orders(orders, CLOCK)
    assert [r.order_id for r in kept.collect()] == [1]
