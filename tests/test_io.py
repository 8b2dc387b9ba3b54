"""Sinks, snapshots, item flattening, incremental copies and the crawler, on fresh folders."""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from compare import data_dir, duckdb_rows, spark_rows
from patronage.__main__ import find_job
from patronage.jobs import gold, ingest
from patronage.sources import current, fs, incremental, items
from patronage.sources.catalog import current_folder, preview, publish_table, read_table, sql_over_views, write_snapshot


def test_publish_overwrite_and_append(spark, scratch):
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    first = publish_table(df, scratch, "io_db", "t")
    assert first.row_count == 10 and os.path.dirname(first.path) == f"{scratch}/t"
    second = publish_table(df.where("id < 3"), scratch, "io_db", "t")
    assert second.row_count == 3 and read_table(spark, "io_db", "t").count() == 3
    publish_table(df.where("id < 4"), scratch, "io_db", "t", mode="append")
    assert read_table(spark, "io_db", "t").count() == 7
    publish_table(df, scratch, "io_db", "j", fmt="json")
    assert spark_rows(read_table(spark, "io_db", "j").select("id", "x")) == spark_rows(df)


def test_empty_snapshot_keeps_columns(spark, scratch):
    orders = spark.read.parquet(f"{data_dir('odd')}/crm_orders.parquet").limit(0)
    path = f"{scratch}/empty"
    assert write_snapshot(orders, path) == 0
    back = spark.read.parquet(current_folder(spark, path))
    assert back.count() == 0 and back.schema.simpleString() == orders.schema.simpleString()


# Made-up export lines for the test: mixed types, missing and nested
# attributes, a blank line, a non-object and a truncated object.
ITEM_LINES = [
    json.dumps({"id": 1, "code": 7, "score": 4, "tags": ["a"], "who": {"name": "x"}}),
    json.dumps({"id": 2, "code": "07", "score": 3.5, "who": {"name": "y", "age": 3}}),
    json.dumps({"id": 2, "code": "07", "score": 3.5, "who": {"name": "y", "age": 3}}),
    json.dumps({"id": 3, "note": "café", "code": None}, ensure_ascii=True),
    "",
    "[1, 2]",
    '{"id": 4, "code": "trunc',
]


def test_items_flatten_to_union_of_attributes(spark):
    df = spark.createDataFrame([(line,) for line in ITEM_LINES], "item string")
    table = items.items_to_table(df)
    types = dict((f.name, f.dataType.simpleString()) for f in table.schema.fields)
    assert types["code"] == "string" and types["score"] == "double" and types["id"] == "bigint"
    assert types["who"] == "struct<age:bigint,name:string>"
    rows = sorted(table.collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [1, 2, 2, 3]
    assert rows[0].code == "7" and rows[1].code == "07" and rows[3].code is None
    assert rows[3].note == "café" and rows[0].tags == ["a"] and rows[1].tags is None
    assert rows[0].who.age is None
    bad = items.bad_lines(df, items.infer_item_schema(df)).collect()
    assert sorted(r.item for r in bad) == ['[1, 2]', '{"id": 4, "code": "trunc']


def test_items_are_parsed_once_for_all_attributes(spark, capsys):
    names = [f"a{i}" for i in range(9)]
    lines = spark.createDataFrame([(json.dumps({n: i for i, n in enumerate(names)}),)], "item string")
    table = items.items_to_table(lines, schema=StructType.fromDDL(", ".join(f"{n} {'string' if n > 'a4' else 'bigint'}" for n in names)))
    assert tuple(table.first()) == (0, 1, 2, 3, 4, "5", "6", "7", "8")
    capsys.readouterr()
    table.explain()
    assert 0 < capsys.readouterr().out.count("from_json(") < len(names)


def test_item_snapshot_counts_rows_and_bad_lines(spark, scratch):
    df = spark.createDataFrame([(line,) for line in ITEM_LINES], "item string")
    snap = items.snapshot_items(df, scratch, "Things", hints={"id": "string"})
    assert (snap.row_count, snap.bad_lines) == (4, 2)
    back = spark.read.parquet(snap.path)
    assert dict(back.dtypes)["id"] == "string" and back.count() == 4


def test_incremental_bookmark(spark, scratch):
    rows = [(1, dt.datetime(2026, 1, 1)), (2, dt.datetime(2026, 2, 1)), (3, None), (4, dt.datetime(2026, 3, 1))]
    df = spark.createDataFrame(rows, "id bigint, updated_at timestamp_ntz")
    target = f"{scratch}/orders"
    n, mark = incremental.append_changes(df, target, incremental.read_bookmark(spark, target))
    assert n == 4 and mark == dt.datetime(2026, 3, 1)
    assert incremental.read_bookmark(spark, target) == mark
    n2, mark2 = incremental.append_changes(df, target, incremental.read_bookmark(spark, target))
    assert n2 == 0 and mark2 == mark
    assert incremental.read_copied(spark, target).count() == 4
    taken = incremental.changed_since(df, dt.datetime(2026, 1, 1))
    assert sorted(r.id for r in taken.collect()) == [2, 4]


def _write(spark, path, df, mode="overwrite"):
    df.write.mode(mode).parquet(path)


def test_current_state_merges_are_idempotent(spark, scratch):
    rows = [
        (1, "a", dt.datetime(2026, 1, 1)),
        (1, "b", dt.datetime(2026, 2, 1)),
        (2, "c", None),
        (2, "c", None),
        (None, "x", dt.datetime(2026, 3, 1)),
    ]
    changes = spark.createDataFrame(rows, "id bigint, v string, updated_at timestamp_ntz")
    path = f"{scratch}/current"
    assert current.read_current(spark, path) is None
    first, second = changes.where("v != 'b'"), changes.where("v = 'b'")
    assert current.merge_changes(spark, path, first, "id") == 0
    assert current.merge_changes(spark, path, second, "id") == 1
    state = spark_rows(current.read_current(spark, path))
    assert state == spark_rows(spark.createDataFrame([(1, "b", dt.datetime(2026, 2, 1)), (2, "c", None)], changes.schema))
    current.merge_changes(spark, path, changes, "id")
    assert spark_rows(current.read_current(spark, path)) == state
    # A version that was never committed is ignored.
    os.makedirs(f"{path}/version=9")
    assert current.versions(spark, path) == [0, 1, 2]


def test_sql_over_views_and_preview(spark):
    a = spark.range(5)
    b = spark.range(3).withColumnRenamed("id", "k")
    out = sql_over_views(spark, "SELECT count(*) AS n FROM a JOIN b ON a.id = b.k", a=a, b=b)
    assert out.first().n == 3
    assert preview(a, 2).count() == 2 and preview(a, 20).count() == 5


def test_command_line_finds_jobs():
    assert find_job("customer_profile") is gold.customer_profile
    with pytest.raises(SystemExit):
        find_job("silver_inputs_missing")


def test_item_collection_snapshots(spark, scratch):
    folder = data_dir("odd")
    summary = ingest.ingest_item_collections(spark, folder, scratch).collect()
    got = {(r.collection, r.row_count, r.bad_lines) for r in summary}
    want = set(duckdb_rows(ingest.INGEST_ITEM_COLLECTIONS_COUNTS_SQL, folder, ["support_items", "campaign_items"]))
    assert got == want
    flat = {"CustomerSupport": ingest.flatten_support_items, "EnterpriseCampaigns": ingest.flatten_campaign_items}
    for r in summary:
        assert os.path.dirname(r.path) == f"{scratch}/{r.collection}"
        assert spark_rows(spark.read.parquet(r.path)) == spark_rows(flat[r.collection](spark, folder))


def test_item_inference_through_an_export_matches_the_jvm_path(spark):
    df = spark.createDataFrame([(line,) for line in ITEM_LINES], "item string")
    texts = items.object_lines(df).select(F.col("item").alias("value"))
    assert items.infer_from_export(texts) == items.infer_on_jvm(texts)


def test_incremental_job_with_a_bookmark(spark, scratch):
    folder = data_dir("sf0.01")
    mark = dt.datetime(2026, 1, 1)
    target = f"{scratch}/OrderService/orders"
    got = spark_rows(ingest.incremental_order_ingest(spark, folder, mark, target))
    want = duckdb_rows(
        "SELECT * FROM crm_orders WHERE updated_at > TIMESTAMP '2026-01-01 00:00:00'", folder, ["crm_orders"]
    )
    assert got == want
    assert incremental.read_copied(spark, target).count() == sum(want.values())
    assert incremental.read_bookmark(spark, target) > mark
