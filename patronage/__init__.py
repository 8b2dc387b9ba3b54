"""Batch customer analytics on Spark.

The package snapshots relational tables and schemaless item exports into a
bronze zone of Parquet folders, registers them in a catalog as their schemas
change, cleans and validates customers and orders into a silver zone, and
publishes an order fact table and per-customer profiles with spend, order
history and a recency segment into a gold zone.

Every transform is a plain function of DataFrames built from Spark built-in
expressions, so Catalyst can push filters into scans, prune columns and plan
the joins; I/O and the catalog live at the edges (``patronage.sources``).
"""

from patronage.config import RunClock, CleaningRules, Environment

__all__ = ["RunClock", "CleaningRules", "Environment"]
