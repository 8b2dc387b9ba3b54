"""Removing rows from a published table for good, by rewriting only the files that hold them.

What is left of those files is first written aside. A record then says which
files it replaces, and only after that are files exchanged. An erasure stopped
at any point is finished by the next one, and no row that stays is ever missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.sources import fs
from patronage.sources.catalog import current_folder
from patronage.sources.records import add_record, read_records

ERASURES = "_erasures"
ERASE = "_erase"
ASIDE = "aside-"


def _name(url: str) -> str:
    """The name of a file that Spark reports by its url."""
    return unquote(urlparse(url).path).rsplit("/", 1)[-1]


def finish(spark: SparkSession, path: str, remove: Callable[[SparkSession, str], object] = fs.delete) -> None:
    """Exchange the files of every recorded erasure of the table at ``path``, as far as that is still to do."""
    for _, record in read_records(spark, f"{path}/{ERASURES}"):
        aside, folder = f"{path}/{record['aside']}", f"{path}/{record['folder']}".rstrip("/")
        if fs.exists(spark, aside):
            for name in fs.list_files(spark, aside):
                fs.move_file(spark, f"{aside}/{name}", folder)
            for name in record["files"]:
                if fs.exists(spark, f"{folder}/{name}"):
                    remove(spark, f"{folder}/{name}")
            remove(spark, aside)


def erase_rows(
    spark: SparkSession,
    path: str,
    mark: Callable[[DataFrame], DataFrame],
    remove: Callable[[SparkSession, str], object] = fs.delete,
) -> tuple[int, int]:
    """Remove rows from the unpartitioned Parquet table at ``path``; how many it had, and how many went.

    ``mark`` adds a boolean column ``_erase`` to rows of the table and must judge
    a row by itself, since it sees all files first and then only some. Other
    versions of the table are removed whole, and so is what stopped runs left.

    The library deletes only what the same run wrote. To erase from a table of an
    earlier run, pass ``remove``, a function of a session and a path that deletes.
    """
    path = path.rstrip("/")
    folder = current_folder(spark, path)
    if remove is fs.delete and not fs.is_own(folder):
        raise PermissionError(f"{folder} was written by another run; pass a function that may delete its files")
    finish(spark, path, remove)
    rows = spark.read.parquet(folder)
    before = rows.count()
    found = mark(rows.withColumn("_file", F.col("_metadata.file_path"))).where(ERASE).groupBy("_file").count().collect()
    if found:
        aside = f"{path}/{ASIDE}{uuid.uuid4().hex}"
        fs.make_dir(spark, aside)
        kept = mark(spark.read.schema(rows.schema).parquet(*(r["_file"] for r in found)))
        kept.where(~F.col(ERASE)).select(rows.columns).write.mode("append").parquet(aside)
        names = [_name(r["_file"]) for r in found]
        add_record(spark, f"{path}/{ERASURES}", {"folder": folder[len(path) + 1 :], "files": names, "aside": aside.rsplit("/", 1)[-1]})
        finish(spark, path, remove)
    for other in fs.list_dirs(spark, path):
        if other.startswith(ASIDE) or path != folder != f"{path}/{other}":
            remove(spark, f"{path}/{other}")
    spark.catalog.refreshByPath(folder)
    return before, sum(r["count"] for r in found)
