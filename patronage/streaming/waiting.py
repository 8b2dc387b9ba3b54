"""Streamed orders that wait in files for customers who stream in too.

Every batch leaves its orders, its customers and its new customer rows per id in
a folder of the stream's checkpoint. The next ones are joined to these files by
ordinary batch joins, so neither side has to fit the executors' memory and
a busy customer is split over tasks. A record commits a batch as a whole.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronage.operators.joins import COPIES, KEY, customer_row_counts, join_row_counts
from patronage.sources import fs
from patronage.sources.records import add_record, read_records

ARRIVED = "arrived"
BATCHES = "_batches"


@dataclass(frozen=True)
class WaitingOrders:
    """A stream of orders and one of customer values, to be matched by customer id."""

    orders: DataFrame
    customers: DataFrame

    def arrivals(self) -> DataFrame:
        """Both streams as one, so that a batch and the saved progress cover both."""
        orders = self.orders.select(F.struct(*self.orders.columns).alias("orders"))
        customers = self.customers.select(F.struct(*self.customers.columns).alias("customers"))
        return orders.unionByName(customers, allowMissingColumns=True)

    def match_batch(self, batch: DataFrame, batch_id: int, path: str, checkpoint: str) -> None:
        """Append to the folder ``path`` the orders that this batch completes.

        A new order counts once per distinct customer row of its id so far, an
        earlier one once per row that is new. A batch that is run again after a
        stop only brings the files to ``path`` that are not there yet.
        """
        # The caller's session, as a stream's own has no adaptive execution.
        spark, store = self.orders.sparkSession, f"{checkpoint.rstrip('/')}/{ARRIVED}"
        done = {r["batch"]: f"{store}/{r['folder']}" for _, r in read_records(spark, f"{store}/{BATCHES}")}
        if batch_id not in done:
            folder = f"{store}/{uuid.uuid4().hex}"
            self._match(batch, list(done.values()), folder)
            add_record(spark, f"{store}/{BATCHES}", {"batch": batch_id, "folder": folder.rsplit("/", 1)[-1]})
            done[batch_id] = folder
        if not fs.exists(spark, path):
            fs.make_dir(spark, path)
        for name in fs.list_files(spark, f"{done[batch_id]}/matched"):
            fs.move_file(spark, f"{done[batch_id]}/matched/{name}", path)

    def _match(self, batch: DataFrame, earlier: list[str], folder: str) -> None:
        spark = self.orders.sparkSession

        def read(what: str, folders: list[str]) -> DataFrame:
            return spark.read.parquet(*(f"{f}/{what}" for f in folders))

        for side in ("orders", "customers"):
            batch.where(F.col(side).isNotNull()).select(f"{side}.*").write.parquet(f"{folder}/{side}")
        customers = read("customers", [folder])
        rows = customers.withColumn("known", F.lit(False))
        if earlier:
            same_ids = read("customers", earlier).join(customers.select(KEY).distinct(), KEY, "left_semi")
            rows = rows.unionByName(same_ids.withColumn("known", F.lit(True)))
        new = rows.groupBy(*customers.columns).agg(F.max("known").alias("known")).where("NOT known")
        customer_row_counts(new).write.parquet(f"{folder}/counts")

        counts = read("counts", [*earlier, folder]).groupBy(KEY).agg(F.sum(COPIES).alias(COPIES))
        matched = join_row_counts(read("orders", [folder]), counts)
        if earlier:
            matched = matched.union(join_row_counts(read("orders", earlier), read("counts", [folder])))
        matched.write.parquet(f"{folder}/matched")
