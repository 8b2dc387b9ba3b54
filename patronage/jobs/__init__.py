"""Runnable jobs over a folder of raw dumps.

Each job takes a Spark session and the folder holding the raw tables
(``crm_customers.parquet``, ``crm_orders.parquet``, ...) and returns a
DataFrame. Jobs that publish tables write under the session's shared folder
(``spark.checkpoint.dir``). The clock defaults to the day the dumps were cut;
pass another ``RunClock`` to report as of a different day.
"""
