"""Copying a table in ranges of its key, however gapped or uneven the keys are."""

import pytest

from patronage.sources.catalog import current_folder
from patronage.sources.ranges import plan_ranges, snapshot_ranges

KEYS = {
    "even": list(range(1000)),
    "gapped": [i**5 for i in range(500)],
    "one hot key": [7] * 400 + list(range(800)),
    "many hot keys": [k for k in range(12) for _ in range(80)] + list(range(12, 60)),
    "few": [3, 1, 2],
    "one": [5],
    "none": [],
}


@pytest.mark.parametrize("case", KEYS)
def test_ranges_hold_every_row_once(spark, scratch, case):
    keys = KEYS[case] + [None, None]
    table = spark.createDataFrame([(k, str(i)) for i, k in enumerate(keys)], "id long, note string")
    ranges = plan_ranges(table, "id")
    without, ranged = [r for r in ranges if not r.range_no], sorted((r for r in ranges if r.range_no), key=lambda r: r.range_no)
    assert [r.row_count for r in without] == [2] and len(ranged) <= 16
    assert all(a.upper_id < b.lower_id for a, b in zip(ranged, ranged[1:]))
    for r in ranged:
        inside = [k for k in KEYS[case] if r.lower_id <= k <= r.upper_id]
        assert len(inside) == r.row_count and (len(set(inside)) == 1 or len(inside) <= len(KEYS[case]) / 8)
    for _ in range(2):  # a rerun replaces the folder
        assert snapshot_ranges(table.where, ranges, "id", f"{scratch}/copy") == len(keys)
    copy = spark.read.parquet(current_folder(spark, f"{scratch}/copy"))
    assert copy.schema == table.schema and sorted(map(str, copy.collect())) == sorted(map(str, table.collect()))


def test_a_source_that_changed_is_noticed(spark, scratch):
    table = spark.range(100)
    ranges = plan_ranges(table, "id")
    with pytest.raises(RuntimeError, match="changed"):
        snapshot_ranges(table.union(spark.range(5)).where, ranges, "id", f"{scratch}/copy")
