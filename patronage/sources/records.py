"""Small numbered JSON files that commit what a run has written.

A record counts once it is whole, so what it describes is either committed or
not, wherever a run stops. Records are added, never changed.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from patronage.sources import fs


def read_records(spark: SparkSession, folder: str) -> list[tuple[int, dict]]:
    """(number, content) of every whole record in a folder, by number."""
    found = []
    for name in fs.list_files(spark, folder):
        try:
            found.append((int(name.split(".")[0]), json.loads(fs.read_text(spark, f"{folder}/{name}"))))
        except ValueError:  # the run stopped while it wrote the record
            continue
    return sorted(found, key=lambda r: r[0])


def add_record(spark: SparkSession, folder: str, content: dict) -> int:
    """Write the next record; of two runs that try at once, one fails."""
    number = max((int(n.split(".")[0]) for n in fs.list_files(spark, folder)), default=0) + 1
    fs.write_text(spark, f"{folder}/{number:08d}.json", json.dumps(content))
    return number
