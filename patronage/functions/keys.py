"""Digests and derived keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.functions.text import ColumnOrName, _col

RECORD_HASH_SEPARATOR = "||"


def surrogate_key(customer_id: ColumnOrName) -> Column:
    """Lower-hex MD5 of the id's decimal text."""
    return F.md5(_col(customer_id).cast("string"))


def record_hash(*parts: ColumnOrName) -> Column:
    """MD5 of the parts joined by '||'; a NULL part is skipped with its separator."""
    return F.md5(F.concat_ws(RECORD_HASH_SEPARATOR, *[_col(p).cast("string") for p in parts]))


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name, trimmed and joined by one space; NULL if either is NULL."""
    return F.concat(F.trim(_col(first)), F.lit(" "), F.trim(_col(last)))
