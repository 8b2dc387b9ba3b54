"""Helpers shared by the text operators: small-side joins, word and row keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# A join side of up to this many bytes is sent to every task; a larger one is shuffled.
BROADCAST_BYTES = 16 << 20


def text_hash(text: Column) -> Column:
    """With the id, tells rows apart that share an id but not a text."""
    return F.xxhash64(text)


def with_small(left: DataFrame, right: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join on null-safe keys; ``right`` is broadcast only if its measured size allows it.

    ``right`` should be stored or cheap, as it is measured first. Beyond
    ``BROADCAST_BYTES`` both sides are shuffled, and adaptive execution splits
    the partitions of hot keys.
    """
    # Written out, arrays and structs count with all they hold.
    width = F.octet_length(F.to_json(F.struct(*right.columns))) + 16 * len(right.columns)
    size = right.agg(F.sum(width)).first()[0] or 0
    keys = [f"_right_{c}" for c in on]
    side = right.withColumnsRenamed(dict(zip(on, keys)))
    if size <= BROADCAST_BYTES:
        side = F.broadcast(side)
    match = F.lit(True)
    for c, k in zip(on, keys):
        match = match & left[c].eqNullSafe(side[k])
    return left.join(side, match, how).drop(*keys)  # dropping a column that a semi join lacks does nothing
