"""Incremental copies driven by a bookmark on a change timestamp.

Each run writes the changed rows to a folder of its own. A small record then
commits the folder and the new bookmark together, so that a run stopped at any
point has either copied all its rows or none.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patronage.sources.records import add_record, read_records

RUNS = "_runs"

# The bookmark after a first run whose rows have no change time: before every change.
BEFORE_ALL = dt.datetime(1, 1, 1)


def changed_since(df: DataFrame, bookmark: dt.datetime | None, column: str = "updated_at") -> DataFrame:
    """Rows changed after the bookmark; every row when there is none yet.

    With a bookmark, rows whose change time is NULL are never taken.
    """
    if bookmark is None:
        return df
    return df.where(F.col(column) > F.lit(bookmark.isoformat(" ")).cast(df.schema[column].dataType))


def read_bookmark(spark: SparkSession, target: str) -> dt.datetime | None:
    """The bookmark that the last committed run left; None before the first run."""
    done = read_records(spark, f"{target}/{RUNS}")
    return dt.datetime.fromisoformat(done[-1][1]["bookmark"]) if done and done[-1][1]["bookmark"] else None


def read_copied(spark: SparkSession, target: str) -> DataFrame | None:
    """The rows of all committed runs; None before the first."""
    folders = [f"{target}/{record['folder']}" for _, record in read_records(spark, f"{target}/{RUNS}")]
    return spark.read.option("mergeSchema", "true").parquet(*folders) if folders else None


def append_changes(
    df: DataFrame, target: str, bookmark: dt.datetime | None, column: str = "updated_at"
) -> tuple[int, dt.datetime | None]:
    """Copy the rows changed since the bookmark into the target; how many, and the bookmark after them.

    The bookmark moves to the latest change copied. If no row has a change time
    it stays, but is never null after a run that copied rows, as the next run
    would copy them again.
    """
    obs, folder = Observation(), uuid.uuid4().hex
    taken = changed_since(df, bookmark, column)
    taken.observe(obs, F.count(F.lit(1)).alias("rows"), F.max(column).cast("string").alias("latest")).write.parquet(f"{target}/{folder}")
    rows, latest = int(obs.get["rows"]), obs.get["latest"]
    after = dt.datetime.fromisoformat(latest) if latest else bookmark or (BEFORE_ALL if rows else None)
    add_record(df.sparkSession, f"{target}/{RUNS}", {"folder": folder, "bookmark": after and after.isoformat(), "rows": rows})
    return rows, after
