"""Validity checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.config import LENIENT_EMAIL_PATTERN
from patronage.functions.text import ColumnOrName, _col


def matches_email(c: ColumnOrName, pattern: str = LENIENT_EMAIL_PATTERN) -> Column:
    """True when the raw, untrimmed value matches the pattern; NULL gives false."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))
