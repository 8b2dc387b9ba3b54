"""Tables that one run publishes together, and that change together.

Each run's rows lie in folders of their own, ``<root>/<table>/run=<id>``. What
is read by a table's name is a view that looks up the current run in
``<root>/published_runs``, for all tables the same. A single small record
therefore switches all of them, to a new run or back to an earlier one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patronage.sources import fs
from patronage.sources.catalog import ensure_database, qualified, quote
from patronage.sources.records import add_record, read_records

RUNS = "published_runs"


@dataclass(frozen=True)
class Run:
    """A published run: its label, and each table's row count and total as written."""

    run: str
    label: str
    tables: dict[str, tuple[int, str]]
    state: str


def _folder(root: str, table: str, run: str) -> str:
    return f"{root.rstrip('/')}/{table}/run={run}"


def list_runs(spark: SparkSession, root: str, keep: int = 3) -> list[Run]:
    """Every run published under ``root``, oldest first.

    Its state is 'current', 'kept' if it is one of the latest ``keep`` runs, or else 'expired'.
    """
    records = [r for _, r in read_records(spark, f"{root.rstrip('/')}/{RUNS}")]
    found = {r["run"]: r for r in records}
    kept, current = list(found)[-keep:], records[-1]["run"] if records else None

    def state(run: str) -> str:
        return "current" if run == current else "kept" if run in kept else "expired"

    return [Run(r, c["label"], {t: tuple(v) for t, v in c["tables"].items()}, state(r)) for r, c in found.items()]


def _switch(spark: SparkSession, root: str, run: str, label: str, tables: dict[str, tuple[int, str]]) -> None:
    add_record(spark, f"{root.rstrip('/')}/{RUNS}", {"run": run, "label": label, "tables": tables})


def open_tables(spark: SparkSession, root: str, database: str, tables: list[str]) -> None:
    """Make the tables readable by name, as of the current run at the time of each read."""
    root = root.rstrip("/")
    ensure_database(spark, database)
    current = f"SELECT max_by(run, _metadata.file_name) FROM json.{quote(f'{root}/{RUNS}')} WHERE run IS NOT NULL"
    for table in tables:
        rows = f"parquet.{quote(f'{root}/{table}')}"
        columns = ", ".join(quote(c) for c in spark.table(rows).columns if c != "run")
        spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, table)} AS SELECT {columns} FROM {rows} WHERE run = ({current})")


def publish_run(
    spark: SparkSession, root: str, database: str, tables: dict[str, DataFrame], totals: dict[str, str], label: str, keep: int = 3
) -> str:
    """Write all tables, then make them current at once; returns the run's id.

    ``totals`` names a column of each table whose sum is recorded with the row
    count. A table keeps its columns from run to run. Wherever a run stops, all tables show the run before
    or all show this one. Files of runs that have expired are deleted if this
    process wrote them, and otherwise left to their owner.
    """
    run, written = f"r{uuid.uuid4().hex}", {}
    for name, df in tables.items():
        seen = Observation()
        folder = fs.make_dir(spark, _folder(root, name, run))
        total = F.coalesce(F.sum(totals[name]), F.lit(0)).cast("string")
        df.observe(seen, F.count(F.lit(1)).alias("rows"), total.alias("total")).write.mode("append").parquet(folder)
        written[name] = (int(seen.get["rows"]), seen.get["total"])
    _switch(spark, root, run, label, written)
    open_tables(spark, root, database, list(tables))
    for old in list_runs(spark, root, keep):
        for name in old.tables if old.state == "expired" else ():
            folder = _folder(root, name, old.run)
            if fs.is_own(folder) and fs.exists(spark, folder):
                fs.delete(spark, folder)
    return run


def restore_run(spark: SparkSession, root: str, run: str) -> None:
    """Put all tables back to what an earlier run published, at once."""
    old = next((r for r in list_runs(spark, root) if r.run == run), None)
    if old is None or not all(fs.exists(spark, _folder(root, t, run)) for t in old.tables):
        raise LookupError(f"run {run} is not available")
    _switch(spark, root, run, old.label, old.tables)
