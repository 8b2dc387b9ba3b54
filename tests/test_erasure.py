"""Erasing and handing over customers' rows, also when a run stops half-way. All rows are made up."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from patronage.sources import catalog, erasure, fs


def all_files(spark, path):
    """Every row in any Parquet file below a folder, whether it is current or not."""
    return spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(path)


def mark(df):
    return df.withColumn("_erase", F.coalesce(F.col("id") % 100 == 0, F.lit(False)))


def test_only_files_with_erased_rows_are_rewritten(spark, scratch):
    path = f"{scratch}/t"
    for _ in range(3):
        catalog.write_snapshot(spark.range(0, 400, numPartitions=8).union(spark.createDataFrame([(None,)], "id long")), path)
    folder = catalog.current_folder(spark, path)
    before = {f for f in os.listdir(folder) if f.endswith(".parquet")}
    assert erasure.erase_rows(spark, path, mark) == (401, 4)
    assert len(before & set(os.listdir(folder))) == len(before) - 4
    rows = [r.id for r in all_files(spark, path).collect()]
    assert sorted(rows, key=lambda i: (i is None, i)) == [i for i in range(400) if i % 100] + [None]
    assert erasure.erase_rows(spark, path, mark) == (397, 0)


@pytest.mark.parametrize("steps", range(5))
def test_a_stopped_erasure_is_finished_by_the_next(spark, scratch, monkeypatch, steps):
    path, done = f"{scratch}/t", []
    catalog.write_snapshot(spark.range(0, 400, numPartitions=2), path)

    def stopping(act):
        def step(*args):
            if len(done) == steps:
                raise RuntimeError("stopped")
            done.append(args)
            return act(*args)

        return step

    with monkeypatch.context() as patched:
        patched.setattr(fs, "move_file", stopping(fs.move_file))
        with pytest.raises(RuntimeError, match="stopped"):
            erasure.erase_rows(spark, path, mark, stopping(fs.delete))
    left = {r.id for r in spark.read.parquet(catalog.current_folder(spark, path)).collect()}
    assert left >= {i for i in range(400) if i % 100}
    erasure.erase_rows(spark, path, mark)
    assert sorted(r.id for r in all_files(spark, path).collect()) == [i for i in range(400) if i % 100]


def test_files_of_other_runs_need_a_remover(spark, scratch):
    path = f"{scratch}/t"
    spark.range(300).write.parquet(path)
    with pytest.raises(PermissionError):
        erasure.erase_rows(spark, path, mark)
    remove = lambda _, p: shutil.rmtree(p) if os.path.isdir(p) else os.remove(p)
    assert erasure.erase_rows(spark, path, mark, remove) == (300, 3)
    assert all_files(spark, path).count() == 297
