"""Recency of a customer's last order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.config import ACTIVE_DAYS, CHURNED_DAYS
from patronage.functions.text import ColumnOrName, _col


def days_since(c: ColumnOrName, as_of: Column) -> Column:
    """Calendar days from the date to as_of; NULL when the date is NULL."""
    return F.datediff(as_of, _col(c))


def lookback_date(as_of: Column, days: int) -> Column:
    return F.date_sub(as_of, days)


def recency_segment(
    last_order_date: ColumnOrName,
    as_of: Column,
    active_days: int = ACTIVE_DAYS,
    churned_days: int = CHURNED_DAYS,
) -> Column:
    """'Active' up to active_days, 'Churned' up to churned_days, else 'Inactive'.

    A customer without orders (NULL date) is 'Inactive'.
    """
    last = _col(last_order_date)
    return (
        F.when(last >= lookback_date(as_of, active_days), F.lit("Active"))
        .when(last >= lookback_date(as_of, churned_days), F.lit("Churned"))
        .otherwise(F.lit("Inactive"))
    )
