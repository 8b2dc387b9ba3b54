"""Reading raw dumps and resolving the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def source_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw dump ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder; a
    cluster session without it is refused, since a machine-local folder would
    not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    path = tempfile.mkdtemp(prefix="patronage-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run's files."""
    return f"{shared_dir(spark)}/patronage/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once into the shared folder and read it from there.

    What follows neither recomputes it nor depends on the executors that made
    it. The files stay until the shared folder is cleared, since the returned
    table is read lazily.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
