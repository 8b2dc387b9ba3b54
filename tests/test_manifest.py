"""Crawls that open only new and changed files; all rows are made up."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from patronage.sources.manifest import crawl_changes


def changes(spark, database, path):
    return {r.folder: r.change for r in crawl_changes(spark, database, "t", path).collect()}


def test_only_new_and_changed_files_are_opened(spark, scratch):
    path = f"{scratch}/t"
    rows = spark.range(30).withColumn("v", F.lit("x")).withColumn("year", F.when(F.col("id") < 27, F.col("id") % 3 + 2000))
    rows.write.partitionBy("year").parquet(path)
    null = "year=__HIVE_DEFAULT_PARTITION__"
    assert changes(spark, "manifest_a", path) == {"year=2000": "new", "year=2001": "new", "year=2002": "new", null: "new"}
    assert spark.table("manifest_a.t").count() == 30
    # A file that is listed as before but can't be read any more shows that it is not opened again.
    kept = next(os.path.join(f"{path}/year=2000", f) for f in os.listdir(f"{path}/year=2000") if f.endswith(".parquet"))
    state, size = os.stat(kept), os.path.getsize(kept)
    content = open(kept, "rb").read()
    with open(kept, "wb") as broken:
        broken.write(b"0" * size)
    os.utime(kept, ns=(state.st_atime_ns, state.st_mtime_ns))
    shutil.rmtree(f"{path}/year=2001")
    spark.range(4).select("id", F.lit("y").alias("v"), F.lit(1).alias("w"), F.lit(2003).alias("year")).write.mode("append").partitionBy("year").parquet(path)
    spark.range(2).select("id", F.lit("z").alias("v"), F.lit(2002).alias("year")).write.mode("append").partitionBy("year").parquet(path)
    found = changes(spark, "manifest_a", path)
    assert found == {"year=2000": "same", "year=2001": "removed", "year=2002": "changed", "year=2003": "new", null: "same"}
    with open(kept, "wb") as mended:
        mended.write(content)
    os.utime(kept, ns=(state.st_atime_ns, state.st_mtime_ns))
    table = spark.table("manifest_a.t")
    assert table.columns == ["id", "v", "w", "year"]
    assert {r.year: r["count"] for r in table.groupBy("year").count().collect()} == {2000: 9, 2002: 11, 2003: 4, None: 3}
    assert set(changes(spark, "manifest_a", path).values()) == {"same"}


def test_files_without_partitions_and_with_two_types(spark, scratch):
    path = f"{scratch}/t"
    spark.range(3).write.parquet(path)
    assert changes(spark, "manifest_b", path) == {"": "new"}
    spark.range(2).write.mode("append").parquet(path)
    assert changes(spark, "manifest_b", path) == {"": "changed"} and spark.table("manifest_b.t").count() == 5
    spark.createDataFrame([("a",)], "id string").write.mode("append").parquet(path)
    with pytest.raises(TypeError, match="column id"):
        changes(spark, "manifest_b", path)
