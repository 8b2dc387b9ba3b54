"""Text clean-up functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: ColumnOrName) -> Column:
    """Strip leading and trailing U+0020 only; tabs, no-break spaces and case stay."""
    return F.trim(_col(c))


def normalize_email(c: ColumnOrName) -> Column:
    """Trim U+0020, then lower-case with Unicode case mapping."""
    return F.lower(F.trim(_col(c)))


def digits_only(c: ColumnOrName) -> Column:
    """Remove every character other than ASCII 0-9; NULL stays NULL."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def as_text(c: ColumnOrName) -> Column:
    """Render a value as text, e.g. an integer postal code 501 as '501'."""
    return _col(c).cast("string")


def zero_if_null(c: ColumnOrName) -> Column:
    """Replace a NULL aggregate with 0, keeping the aggregate's type."""
    return F.coalesce(_col(c), F.lit(0))
