"""Crawling a large dataset by opening only the files that are new or changed.

Each crawl keeps a list of the dataset's files and the columns of those that it
opened. The next one compares listings, which Spark makes in parallel without
reading a file, and opens what differs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from patronage.sources.catalog import ensure_database, literal, qualified, quote
from patronage.sources.records import add_record, read_records

CRAWLS = "_crawls"


def list_dataset(spark: SparkSession, path: str) -> DataFrame:
    """(file, folder, length, modified) of each data file; folder is its place in the dataset, such as ``year=2026``."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    inside = F.substring_index("path", f"/{path.rsplit('/', 1)[-1]}/", -1)
    folder = F.regexp_replace(inside, "/?[^/]*$", "")
    return found.select(F.col("path").alias("file"), folder.alias("folder"), "length", F.col("modificationTime").alias("modified"))


def merge_columns(known: StructType, found: StructType) -> StructType:
    """Known columns, then new ones; raises if one has two types."""
    types = {f.name: f.dataType for f in known}
    for f in found:
        if types.setdefault(f.name, f.dataType) != f.dataType:
            raise TypeError(f"column {f.name} is {types[f.name].simpleString()} in some files and {f.dataType.simpleString()} in others")
    return StructType([*known, *(f for f in found if f.name not in known.names)])


def _register(spark: SparkSession, database: str, table: str, path: str, columns: StructType, partitions: list[str]) -> None:
    """Bring the catalog table's columns and partitions in line with the files."""
    name = qualified(database, table)
    stated = {f.name: f"{quote(f.name)} {f.dataType.simpleString()}" for f in columns}
    if spark.catalog.tableExists(f"{database}.{table}"):
        have = spark.table(name).schema
        if all(f.name in columns.names and columns[f.name].dataType == f.dataType for f in have):
            added = [text for column, text in stated.items() if column not in have.names]
            if added:
                spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(added)})")
        else:
            spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(f"{database}.{table}"):
        by = f"PARTITIONED BY ({', '.join(map(quote, partitions))})" if partitions else ""
        spark.sql(f"CREATE TABLE {name} ({', '.join(stated.values())}) USING parquet {by} LOCATION {literal(path)}")
    if partitions:
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(f"{database}.{table}")


def crawl_changes(spark: SparkSession, database: str, table: str, path: str) -> DataFrame:
    """Follow the Parquet dataset at ``path`` with a catalog table; what became of each folder since the last crawl.

    Returns (folder, change), change being new, removed, changed or same. A
    column stays in the table until all files are gone that were opened with it.
    """
    path = path.rstrip("/")
    done = read_records(spark, f"{path}/{CRAWLS}")
    listing = f"{path}/{CRAWLS}/files-{uuid.uuid4().hex}"
    now = list_dataset(spark, path)
    listed = StructType([*now.schema, StructField("crawl", IntegerType())])
    before = spark.read.parquet(f"{path}/{CRAWLS}/{done[-1][1]['files']}") if done else spark.createDataFrame([], listed)
    same = before.select("file", "length", "modified", "crawl")
    number = len(done) + 1
    now.join(same, ["file", "length", "modified"], "left").select(
        *now.columns, F.coalesce("crawl", F.lit(number)).alias("crawl")
    ).write.parquet(listing)
    now = spark.read.parquet(listing)

    opened = [r.file for r in now.where(F.col("crawl") == number).select("file").collect()] if done else [path]
    reader = spark.read.option("basePath", path).option("mergeSchema", "true")
    columns = {n: StructType.fromJson(record["columns"]) for n, (_, record) in enumerate(done, 1) if record["columns"]}
    if opened:
        columns[number] = reader.parquet(*opened).schema
    in_use = sorted(r.crawl for r in now.select("crawl").distinct().collect())
    partitions = [part.split("=")[0] for part in (now.first() or before.first()).folder.split("/") if "=" in part]
    merged = StructType()
    for n in in_use:
        merged = merge_columns(merged, columns[n])
    merged = StructType([*(f for f in merged if f.name not in partitions), *(merged[p] for p in partitions)])
    ensure_database(spark, database)
    _register(spark, database, table, path, merged, partitions)
    add_record(spark, f"{path}/{CRAWLS}", {"files": listing.rsplit("/", 1)[-1], "columns": columns[number].jsonValue() if opened else None})

    def summed(files: DataFrame, name: str) -> DataFrame:
        return files.groupBy("folder").agg(F.sum(F.xxhash64("file", "length", "modified").cast("decimal(38,0)")).alias(name))

    old, new = F.col("old"), F.col("new")
    change = F.when(old.isNull(), "new").when(new.isNull(), "removed").when(old != new, "changed").otherwise("same")
    return summed(before, "old").join(summed(now, "new"), "folder", "full_outer").select("folder", change.alias("change"))
