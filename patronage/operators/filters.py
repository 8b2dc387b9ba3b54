"""Row filters and audit columns.

All predicates are native Column expressions, so null checks and range
comparisons reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from patronage.config import LENIENT_EMAIL_PATTERN, RunClock


def all_not_null(keys: Iterable[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def require_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows where any of the key columns is NULL."""
    return df.where(all_not_null(keys))


def filter_valid_email(df: DataFrame, column: str = "email", pattern: str = LENIENT_EMAIL_PATTERN) -> DataFrame:
    """Keep rows whose raw, untrimmed value matches the pattern; NULL is dropped."""
    return df.where(F.col(column).rlike(pattern))


def _is_string(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def filter_positive(df: DataFrame, column: str = "total_amount") -> DataFrame:
    """Keep rows with a value above zero; zero, negative and NULL are dropped.

    Text amounts are read as numbers; text that is not a number is dropped
    rather than failing the query.
    """
    value = F.col(column).try_cast("double") if _is_string(df, column) else F.col(column)
    return df.where(value > 0)


def filter_not_future(df: DataFrame, column: str, as_of: Column) -> DataFrame:
    """Keep rows dated on or before as_of; NULL is dropped.

    A timestamp column is compared with midnight of as_of, so a row stamped
    later on that same day counts as future. Text dates are read as dates;
    text that is not a date is dropped rather than failing the query.
    """
    value = F.col(column).try_cast("date") if _is_string(df, column) else F.col(column)
    return df.where(value <= as_of)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Keep rows whose column equals the literal exactly."""
    return df.where(F.col(column) == F.lit(value))


def add_audit_columns(df: DataFrame, clock: RunClock, source_system: str | None = None) -> DataFrame:
    """Add ingestion_date (the run instant) and, if given, a constant source_system."""
    cols = {"ingestion_date": clock.run_ts_col()}
    if source_system is not None:
        cols["source_system"] = F.lit(source_system)
    return df.withColumns(cols)
