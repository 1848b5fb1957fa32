"""Maintain unused stock and per-order ticket counts from a stream of barcode corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygate.plans.corrections.tables import INITIAL_BATCH, barcode_table
from tallygate.sources.stored import KeyedTable
from tallygate.streaming.job import StreamJob


class StockCounts(StreamJob):
    """Track initial and current barcode counts per order; a null ``order_id`` represents unused stock.

    Each applied change decrements the count of the barcode's previous order and increments that of its
    new order. Only the counts of the affected orders are upserted.
    """

    def __init__(self, spark: SparkSession, base_dir: str, interval: str | None = None):
        super().__init__(spark, base_dir, interval)
        self.barcodes = barcode_table(spark, f"{base_dir}/barcodes")
        schema = "order_id bigint, starting_barcodes bigint, current_barcodes bigint"
        self.counts = KeyedTable(spark, f"{base_dir}/counts", schema, ["order_id"])

    def start(self, snapshot: DataFrame, changes: DataFrame) -> list[StreamingQuery]:
        """Initialize from the valid rows of ``snapshot``, unless resuming, then consume the ``changes`` stream."""
        self.barcodes.start(snapshot)
        counts = (
            self.barcodes.current(before=INITIAL_BATCH + 1).groupBy("order_id").count()
        )
        counts = counts.selectExpr(
            "order_id", "count AS starting_barcodes", "count AS current_barcodes"
        )
        self.counts.write(counts, INITIAL_BATCH)
        return [
            self._each_batch(
                changes,
                lambda df, batch_id: self._apply(df, INITIAL_BATCH + 1 + batch_id),
            )
        ]

    def read(self) -> DataFrame:
        return self.counts.read().filter(
            "starting_barcodes > 0 OR current_barcodes > 0"
        )

    def _apply(self, changes: DataFrame, batch_id: int) -> None:
        before, after = self.barcodes.replace(changes, batch_id)
        deltas = (
            after.withColumn("move", F.lit(1))
            .unionByName(before.withColumn("move", F.lit(-1)))
            .filter("NOT is_deleted")
            .selectExpr(
                "order_id", "0 AS starting_barcodes", "move AS current_barcodes"
            )
        )
        counts = self.counts.lookup(
            deltas.select("order_id"), before=batch_id
        ).unionByName(deltas)
        sum_exprs = (
            F.sum(name).alias(name)
            for name in ("starting_barcodes", "current_barcodes")
        )
        self.counts.write(counts.groupBy("order_id").agg(*sum_exprs), batch_id)
