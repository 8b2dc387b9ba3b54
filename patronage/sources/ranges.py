"""Copying a large source table in separately read ranges of its key."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources.catalog import write_snapshot


@dataclass(frozen=True)
class KeyRange:
    """Rows whose key lies between two values, both included; without bounds, those that have no key."""

    range_no: int
    lower_id: int | None
    upper_id: int | None
    row_count: int

    def condition(self, key: str) -> str:
        if self.lower_id is None:
            return f"{key} IS NULL"
        return f"{key} BETWEEN {self.lower_id} AND {self.upper_id}"


def merge_pieces(pieces: Iterable[tuple[int, int, int]], most: int) -> list[KeyRange]:
    """Join neighbouring pieces (lowest key, highest key, rows) to at most ``most`` ranges.

    A range grows as long as it holds at most 2 / most of all rows. Two
    neighbours together then hold more than that, so there are fewer than
    ``most`` ranges; only a piece that is larger by itself exceeds the limit.
    """
    pieces = sorted(pieces)
    limit = 2 * sum(rows for _, _, rows in pieces) / most
    merged: list[list[int]] = []
    for lower, upper, rows in pieces:
        if merged and merged[-1][2] + rows <= limit:
            merged[-1][1:] = upper, merged[-1][2] + rows
        else:
            merged.append([lower, upper, rows])
    return [KeyRange(i, *m) for i, m in enumerate(merged, 1)]


def plan_ranges(table: DataFrame, key: str, most: int = 16) -> list[KeyRange]:
    """Up to ``most`` ranges of a whole-number key with similar numbers of rows, and one for rows without a key.

    Gaps and uneven keys don't matter: approximate quantiles cut the keys into
    small pieces, with a piece of its own for each quantile, as a frequent key is
    always one. The pieces are counted exactly and joined to ranges. Only the
    quantiles and the counts, about 8 * most of each, reach the driver.
    """
    steps = 4 * most
    points = table.agg(F.percentile_approx(key, [i / steps for i in range(steps + 1)], 100 * steps)).first()[0] or []
    cuts = F.array(*(F.lit(p).cast("bigint") for p in sorted(set(points)))) if points else F.array().cast("array<bigint>")
    value = F.col(key).cast("bigint")
    piece = F.size(F.filter(cuts, lambda p: p < value)) + F.size(F.filter(cuts, lambda p: p <= value))
    counts = (
        table.select(value.alias("k"), F.when(value.isNotNull(), piece).alias("piece"))
        .groupBy("piece").agg(F.min("k"), F.max("k"), F.count("*"))
        .collect()
    )
    without = [KeyRange(0, None, None, rows) for piece, _, _, rows in counts if piece is None]
    return without + merge_pieces([tuple(c[1:]) for c in counts if c[0] is not None], most)


def snapshot_ranges(read: Callable[[str], DataFrame], ranges: list[KeyRange], key: str, path: str) -> int:
    """Read each range by its condition and replace the folder ``path`` with all of them.

    ``read`` takes an SQL condition on the source's rows. Returns the number of
    rows written; if it differs from the planned one, the source changed in
    between, and the copy has to be made again.
    """
    parts = [read(r.condition(key)) for r in ranges] or [read("1 = 0")]
    rows = write_snapshot(reduce(DataFrame.union, parts), path)
    if rows != sum(r.row_count for r in ranges):
        raise RuntimeError(f"{path}: the source changed while it was copied")
    return rows


def jdbc_range_reader(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> Callable[[str], DataFrame]:
    """A reader for ``snapshot_ranges`` that opens one connection for each range."""
    return lambda condition: spark.read.jdbc(url, table, predicates=[condition], properties=properties)


def ranges_frame(spark: SparkSession, ranges: list[KeyRange]) -> DataFrame:
    rows = [(r.range_no, r.lower_id, r.upper_id, r.row_count) for r in ranges]
    return spark.createDataFrame(rows, "range_no int, lower_id bigint, upper_id bigint, row_count bigint")
