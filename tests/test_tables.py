"""Tables that are replaced, appended to, crawled and streamed; all rows are made up for the test."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from compare import data_dir, spark_rows
from patronage.config import Environment, RunClock
from patronage.jobs import ingest, raw
from patronage.sources import catalog, fs, incremental, items
from patronage.sources.catalog import publish_table


def test_a_version_without_a_whole_record_is_not_read(spark, scratch):
    path = f"{scratch}/t"
    catalog.write_snapshot(spark.range(4), path)
    spark.range(9).write.parquet(f"{path}/stopped")
    with open(f"{path}/{catalog.RECORDS}/00000002.json", "w") as half:
        half.write('{"folder": "stop')
    assert spark.read.parquet(catalog.current_folder(spark, path)).count() == 4
    catalog.write_snapshot(spark.range(5), path)
    assert spark.read.parquet(catalog.current_folder(spark, path)).count() == 5


def test_old_versions_expire(spark, scratch):
    path, folders = f"{scratch}/t", []
    for n in range(1, 5):
        catalog.write_snapshot(spark.range(n), path)
        folders.append(catalog.current_folder(spark, path))
    assert [os.path.isdir(f) for f in folders] == [False, False, True, True]
    # A folder that another run made is listed, not deleted.
    spark.range(7).write.parquet(f"{path}/other")
    catalog.record_version(spark, path, f"{path}/other")
    for _ in range(2):
        catalog.write_snapshot(spark.range(1), path)
    assert catalog.expired_folders(spark, path) == [f"{path}/other"]
    with pytest.raises(PermissionError):
        fs.delete(spark, f"{path}/other")


def test_tables_are_reopened_from_their_records(spark, scratch):
    tables = {"t": spark.range(3).withColumn("Wide", F.lit("x")), "j": spark.createDataFrame([(None, 7)], "d date, n int")}
    for fmt, (name, df) in zip(("parquet", "json"), tables.items()):
        publish_table(df, f"{scratch}/zone", "reopened", name, fmt)
    spark.sql("DROP DATABASE reopened CASCADE")
    for _ in range(2):
        assert catalog.reopen_tables(spark, f"{scratch}/zone", "reopened") == ["j", "t"]
        for name, df in tables.items():
            back = spark.table(f"reopened.{name}")
            assert back.dtypes == df.dtypes and spark_rows(back) == spark_rows(df)
    publish_table(spark.range(8), f"{scratch}/zone", "reopened", "t")
    assert spark.table("reopened.t").count() == 8


def test_item_lines(spark):
    lines = [
        '{"id": "1", "csat": 4.5}', '\t{"id": "2", "csat": "n/a"}\r', "\t", "", "\r", None, "   ", '{"id": "4"} junk',
        '{"id": "5"},{"id": "6"}', "[1]", "7", '{"id": "8"',
    ]
    df = spark.createDataFrame([(x,) for x in lines], "item string")
    schema = spark.createDataFrame([], "id string, csat double").schema
    assert [tuple(r) for r in items.items_to_table(df, schema).collect()] == [("1", 4.5), ("2", None)]
    assert [r.item for r in items.bad_lines(df, schema).collect()] == lines[7:]


def test_runs_go_on_from_the_bookmark_of_the_last(spark, scratch):
    folder, target = data_dir("sf0.001"), f"{scratch}/orders"
    first = ingest.incremental_order_ingest(spark, folder, target=target).count()
    assert ingest.incremental_order_ingest(spark, folder, target=target).count() == 0
    assert incremental.read_copied(spark, target).count() == first == raw.orders(spark, folder).count()
    assert incremental.read_bookmark(spark, target) == raw.orders(spark, folder).agg(F.max("updated_at")).first()[0]


def test_a_stopped_run_is_copied_whole_by_the_next(spark, scratch):
    rows = [(i, dt.datetime(2026, 1, i + 1)) for i in range(8)]
    df = spark.createDataFrame(rows, "id int, updated_at timestamp_ntz").repartition(4)
    target = f"{scratch}/t"
    incremental.append_changes(df.where("id < 2"), target, None)
    # Stopped: the newest rows are there, older ones and the record are not.
    df.where("id > 5").write.parquet(f"{target}/stopped")
    incremental.append_changes(df, target, incremental.read_bookmark(spark, target))
    assert sorted(r.id for r in incremental.read_copied(spark, target).collect()) == list(range(8))


def test_rows_without_a_change_time_are_copied_once(spark, scratch):
    df = spark.createDataFrame([(1, None), (2, None)], "id int, updated_at timestamp_ntz")
    for copied in (2, 0):
        assert incremental.append_changes(df, f"{scratch}/t", incremental.read_bookmark(spark, f"{scratch}/t"))[0] == copied
    assert incremental.read_bookmark(spark, f"{scratch}/t") == dt.datetime(1, 1, 1)
    assert incremental.read_copied(spark, f"{scratch}/t").count() == 2
    assert incremental.append_changes(df.limit(0), f"{scratch}/empty", None) == (0, None)


def test_environments_and_clock(spark):
    assert Environment("Dev", "/r") == Environment("dev", "/r")
    with pytest.raises(ValueError, match="eu-west"):
        Environment("eu-west", "/r")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        ahead = RunClock.now(spark).run_ts - dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        assert abs(ahead - dt.timedelta(hours=14)) < dt.timedelta(minutes=2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_numbers_in_text_columns_keep_their_spelling(spark):
    texts = ["18159.70", "12345678.5", "1e3", "-0.10", "7"]
    # Made up: the notes hold digits, quotes and backslashes that are no numbers of their own.
    lines = ['{"note":"a \\"1.50\\" \\\\","budget":%s,"n":2.50,"tags":["3.10"]}' % t for t in texts]
    lines += ['{"budget":"18159.70"}', '{"budget":null}', '{"budget":{"a":1.50}}', '{"budget":"%s 4.50"}' % ("x" * 100_000)]
    schema = StructType.fromDDL("budget string, note string, n double, tags array<string>")
    rows = items.items_to_table(spark.createDataFrame([(x,) for x in lines], "item string"), schema).collect()
    assert [r.budget for r in rows[:7]] == [*texts, "18159.70", None]
    assert json.loads(rows[7].budget) == {"a": 1.5} and len(rows[8].budget) == 100_005
    assert {(r.note, r.n, *r.tags) for r in rows[:5]} == {('a "1.50" \\', 2.5, "3.10")}
