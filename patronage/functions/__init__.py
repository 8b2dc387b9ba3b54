"""Column functions used by the cleaning and profile stages.

Each maps Columns to a Column and is made of Spark built-ins only, so it is
evaluated inside whole-stage code generation and never leaves the JVM.
"""

from patronage.functions.text import (
    trim_text,
    normalize_email,
    digits_only,
    as_text,
    zero_if_null,
)
from patronage.functions.country import standardize_country
from patronage.functions.keys import surrogate_key, record_hash, full_name
from patronage.functions.recency import days_since, lookback_date, recency_segment
from patronage.functions.validity import matches_email

__all__ = [
    "trim_text",
    "normalize_email",
    "digits_only",
    "as_text",
    "zero_if_null",
    "standardize_country",
    "surrogate_key",
    "record_hash",
    "full_name",
    "days_since",
    "lookback_date",
    "recency_segment",
    "matches_email",
]
