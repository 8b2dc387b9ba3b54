"""The command-line runner writes a job's result to a folder."""

import os
import subprocess
import sys

import duckdb

from compare import data_dir


def test_cli_writes_segment_counts(scratch):
    out = os.path.join(scratch, "segments")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": root}
    cmd = [sys.executable, "-m", "patronage", "segment_counts", data_dir("sf0.001"), out, "--master", "local[2]"]
    subprocess.run(cmd, check=True, env=env, cwd=root, timeout=600, capture_output=True)
    rows = duckdb.sql(f"SELECT customer_segment, profiles FROM read_parquet('{out}/*.parquet')").fetchall()
    assert {r[0] for r in rows} <= {"Active", "Churned", "Inactive"} and sum(r[1] for r in rows) > 0
