"""Resumable backfill that publishes historical order lists one month at a time."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.text import list_to_text
from tallygate.functions.times import month_start
from tallygate.operators.joins import many_to_many_join
from tallygate.operators.ordered import collect_ordered_lists
from tallygate.plans.tickets import (
    repeat_barcodes_per_order_row,
    count_order_claims,
    filter_valid_barcodes,
)
from tallygate.sources.folders import list_folder, mark, publish, workspace

logger = logging.getLogger(__name__)

_PARTITION = "order_month="
_ROUTED = (
    "order_id bigint, customer_id bigint, order_rows bigint, seq bigint, barcode bigint"
)
_LISTS = "customer_id bigint, order_id bigint, tickets bigint, barcodes string, order_month date"


@dataclass(frozen=True)
class MonthlyBackfill:
    """A resumable backfill stored in ``folder``. Use a new folder to backfill from newer exports.

    ``routed`` stages the valid tickets, partitioned by their order's arrival month. It is written once, because
    duplicates of a barcode can span months, and it serves as the input snapshot for all runs. ``lists`` is the
    published table, and ``finished`` holds a completion marker for each fully published month.
    """

    spark: SparkSession
    folder: str

    def run(
        self, orders: DataFrame, barcodes: DataFrame, max_months: int | None = None
    ) -> list[str]:
        """Publish the pending months, oldest first, and return them. Stop after ``max_months`` if given."""
        publish(
            self.spark,
            f"{self.folder}/routed",
            lambda path: _write_tickets_by_month(orders, barcodes, path),
        )
        months = self.pending_months()[:max_months]
        for month in months:
            with workspace(self.spark):
                self._publish_month(month)
            mark(self.spark, f"{self.folder}/finished/{month}")
            logger.info("Order lists of %s are published", month)
        return months

    def finished_months(self) -> list[str]:
        return list_folder(self.spark, f"{self.folder}/finished")

    def pending_months(self) -> list[str]:
        staged_entries = list_folder(self.spark, f"{self.folder}/routed")
        months = {
            name.removeprefix(_PARTITION)
            for name in staged_entries
            if name.startswith(_PARTITION)
        }
        return sorted(months - set(self.finished_months()))

    def read(self) -> DataFrame:
        """Read the order lists for all completed months."""
        table_path = f"{self.folder}/lists"
        partition_paths = [
            f"{table_path}/{_PARTITION}{month}" for month in self.finished_months()
        ]
        reader = self.spark.read.schema(_LISTS).option("basePath", table_path)
        order_lists = (
            reader.parquet(*partition_paths)
            if partition_paths
            else self.spark.createDataFrame([], _LISTS)
        )
        return order_lists.select(
            "order_month", "customer_id", "order_id", "tickets", "barcodes"
        )

    def _publish_month(self, month: str) -> None:
        staged_tickets = self.spark.read.schema(_ROUTED).parquet(
            f"{self.folder}/routed/{_PARTITION}{month}"
        )
        order_lists = (
            collect_ordered_lists(
                staged_tickets,
                ["order_id", "customer_id", "order_rows"],
                "barcode",
                ["seq"],
                "barcodes",
            )
            .withColumn("barcodes", repeat_barcodes_per_order_row())
            .select(
                "customer_id",
                "order_id",
                F.size("barcodes").cast("bigint").alias("tickets"),
                list_to_text("barcodes").alias("barcodes"),
            )
        )
        publish(
            self.spark,
            f"{self.folder}/lists/{_PARTITION}{month}",
            order_lists.write.parquet,
        )


def _write_tickets_by_month(orders: DataFrame, barcodes: DataFrame, path: str) -> None:
    order_claims = count_order_claims(
        orders.withColumn("order_month", month_start("received_at")), by=["order_month"]
    )
    valid_barcodes = filter_valid_barcodes(barcodes).select(
        "order_id", "seq", "barcode"
    )
    many_to_many_join(
        order_claims, valid_barcodes, ["order_id"], probe=barcodes
    ).write.partitionBy("order_month").parquet(path)
