"""Table sinks and the catalog.

A published table is a folder with one sub-folder for each version of its rows,
small records that say which version is current, and an external catalog entry
pointing at that. Each publish is one Spark action: the row count is observed
while the files are written, never by a second pass over the data.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patronage.sources import fs
from patronage.sources.records import add_record, read_records

log = logging.getLogger("patronage")


@dataclass(frozen=True)
class Published:
    database: str
    table: str
    path: str
    row_count: int

    @property
    def name(self) -> str:
        return f"{self.database}.{self.table}"


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A SQL string literal holding text exactly."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def qualified(database: str, table: str) -> str:
    return f"{quote(database)}.{quote(table)}"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it is absent."""
    where = f" LOCATION {literal(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)}{where}")


RECORDS = "_published"


@dataclass(frozen=True)
class Version:
    """One complete copy of a table's rows in a folder of its own."""

    number: int
    folder: str
    fmt: str
    schema: StructType | None


def versions(spark: SparkSession, path: str) -> list[Version]:
    """Published versions of the table at ``path`` whose folders still exist, oldest first."""
    found = []
    for number, record in read_records(spark, f"{path.rstrip('/')}/{RECORDS}"):
        folder = f"{path.rstrip('/')}/{record['folder']}"
        if fs.exists(spark, folder):
            schema = StructType.fromJson(record["schema"]) if record["schema"] else None
            found.append(Version(number, folder, record["format"], schema))
    return found


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the table's rows: that of its latest version, or ``path`` itself if it has none."""
    done = versions(spark, path)
    return done[-1].folder if done else path.rstrip("/")


def record_version(spark: SparkSession, path: str, folder: str, fmt: str = "parquet", schema: StructType | None = None) -> None:
    """Make ``folder``, a folder in ``path``, the table's current version, by writing one small file."""
    record = {"folder": folder.rsplit("/", 1)[-1], "format": fmt, "schema": schema and schema.jsonValue()}
    add_record(spark, f"{path.rstrip('/')}/{RECORDS}", record)


def expired_folders(spark: SparkSession, path: str, keep: int = 2) -> list[str]:
    """Folders of all but the latest ``keep`` versions."""
    return [v.folder for v in versions(spark, path)[:-keep]]


@contextmanager
def new_version(spark: SparkSession, path: str, fmt: str = "parquet") -> Iterator[dict]:
    """Write a new version of the table at ``path``: the block fills ``["folder"]`` and may set ``["schema"]``.

    The version becomes current when its record is written, after the block has
    ended well. Nothing is moved, and until then readers find the version
    before. That one stays for readers that are still at it; older ones are
    deleted if this run wrote them, and otherwise left to their owner, for whom
    ``expired_folders`` lists them.
    """
    made = {"folder": fs.make_dir(spark, f"{path.rstrip('/')}/{uuid.uuid4().hex}")}
    yield made
    record_version(spark, path, made["folder"], fmt, made.get("schema"))
    for folder in expired_folders(spark, path):
        if fs.is_own(folder):
            fs.delete(spark, folder)


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite", partition_by=None) -> int:
    """Write df as the table at path and return the number of rows written, in one action.

    An overwrite makes a new version; an append adds to the current one.
    """
    spark = df.sparkSession

    def write(folder: str) -> int:
        obs = Observation()
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(folder)
        return int(obs.get["rows"])

    if mode == "append" and fs.exists(spark, path):
        return write(current_folder(spark, path))
    if mode not in ("append", "overwrite"):
        raise ValueError(f"cannot write with mode {mode}")
    with new_version(spark, path, fmt) as made:
        rows, made["schema"] = write(made["folder"]), df.schema
    return rows


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Replace the table at path with df's rows; the catalog is not touched. ``current_folder`` tells where they lie."""
    return write_counted(df, path, fmt, "overwrite")


def register_table(
    spark: SparkSession, database: str, table: str, path: str, fmt: str = "parquet", schema: StructType | None = None
) -> None:
    """(Re)register database.table as an external table over the folder ``path``.

    An entry with the same columns and format is only pointed at the folder, so
    that the name can be read at any moment. Otherwise it is made anew, which never
    deletes files.
    """
    name = qualified(database, table)
    schema = schema or spark.read.format(fmt).load(path).schema
    if spark.catalog.tableExists(f"{database}.{table}"):
        entry = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        columns = [(f.name, f.dataType) for f in spark.table(name).schema]
        if entry.get("Provider", "").lower() == fmt and columns == [(f.name, f.dataType) for f in schema]:
            spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(path)}")
            spark.catalog.refreshTable(f"{database}.{table}")
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(f"{database}.{table}", path=path, source=fmt, schema=schema)


def reopen_tables(spark: SparkSession, root: str, database: str) -> list[str]:
    """Register every table published under ``root`` from its record; no data file is read or changed."""
    ensure_database(spark, database)
    opened = []
    for table in fs.list_dirs(spark, root):
        done = versions(spark, f"{root.rstrip('/')}/{table}")
        if done:
            register_table(spark, database, table, done[-1].folder, done[-1].fmt, done[-1].schema)
            opened.append(table)
    return opened


def read_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Scan a catalog table."""
    return spark.read.table(qualified(database, table))


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """At most n rows of df; which rows is not defined."""
    return df.limit(n)


def log_preview(df: DataFrame, label: str, n: int) -> None:
    if n > 0:
        rows = df.limit(n).collect()
        log.info("%s preview: %s", label, [r.asDict() for r in rows])


def publish_table(
    df: DataFrame,
    root: str,
    database: str,
    table: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    preview_rows: int = 0,
) -> Published:
    """Write df to <root>/<table>, register database.table there, report path and rows.

    Previews are read from the written files and are off by default, since
    they show personal data in the logs.
    """
    spark = df.sparkSession
    rows = write_counted(df, f"{root.rstrip('/')}/{table}", fmt, mode)
    path = current_folder(spark, f"{root.rstrip('/')}/{table}")
    ensure_database(spark, database)
    register_table(spark, database, table, path, fmt)
    log.info("published %s.%s at %s: %d rows", database, table, path, rows)
    log_preview(spark.read.format(fmt).load(path), f"{database}.{table}", preview_rows)
    return Published(database, table, path, rows)


def published_counts(spark: SparkSession, published: list[Published], zone: str | None = None) -> DataFrame:
    """A small DataFrame listing published tables and their row counts."""
    if zone is None:
        rows = [(p.table, p.row_count) for p in published]
        return spark.createDataFrame(rows, "table_name string, row_count bigint")
    rows = [(zone, p.table, p.row_count) for p in published]
    return spark.createDataFrame(rows, "zone string, table_name string, row_count bigint")


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Name DataFrames as temporary views and query them with SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
