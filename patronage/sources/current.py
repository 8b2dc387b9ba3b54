"""Current-state tables: upsert targets kept as a sequence of complete versions.

Each merge reads the latest complete version, applies the change rows with
``upsert_latest`` and writes the result as the next version folder
(``<path>/version=<n>``). A version counts only once Spark has committed it
(its ``_SUCCESS`` marker exists), so a merge stopped mid-write leaves the
previous version current and is simply run again. Spark cannot overwrite a
folder it is reading; writing the next version sidesteps that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patronage.plans.quality import upsert_latest
from patronage.sources import fs

PREFIX = "version="


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of the table, oldest first."""
    out = []
    for name in fs.list_dirs(spark, path):
        if name.startswith(PREFIX) and name[len(PREFIX) :].isdigit():
            if fs.exists(spark, f"{path.rstrip('/')}/{name}/_SUCCESS"):
                out.append(int(name[len(PREFIX) :]))
    return sorted(out)


def read_current(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest committed version, or None for a table that has none yet."""
    done = versions(spark, path)
    if not done:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/{PREFIX}{done[-1]}")


def merge_changes(spark: SparkSession, path: str, changes: DataFrame, key: str, order_by: str = "updated_at") -> int:
    """Upsert change rows by key into the table at path; returns the new version number."""
    done = versions(spark, path)
    current = read_current(spark, path)
    if current is None:
        current = spark.createDataFrame([], changes.schema)
    merged = upsert_latest(current, changes, key, order_by)
    version = (done[-1] + 1) if done else 0
    merged.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{PREFIX}{version}")
    return version
