"""Entry points for correction jobs that read from a data directory.

Jobs that take an ``output_dir`` persist their tables there. When rerun with a longer feed, they merge the new changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.plans.corrections import history
from tallygate.plans.corrections.lists import PublishedLists
from tallygate.plans.corrections.releases import TicketStore
from tallygate.plans.corrections.tables import barcode_table
from tallygate.sources.folders import new_temp_path, workspace
from tallygate.sources.stored import save_table
from tallygate.sources.tables import BARCODE_CHANGES, BARCODES, ORDER_CHANGES, ORDERS


def barcode_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge barcode corrections into the stored barcode table: insert, reassign, return to stock, delete."""
    table = barcode_table(spark, output_dir or new_temp_path(spark, "barcodes"))
    table.start(BARCODES.read(spark, data_dir))
    table.merge(BARCODE_CHANGES.read(spark, data_dir))
    return table.current()


def order_upsert_with_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge order corrections, reassigning tickets of transferred orders and releasing those of cancelled orders."""
    store = TicketStore(spark, output_dir or new_temp_path(spark, "tickets"))
    store.start(ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir))
    store.merge(ORDER_CHANGES.read(spark, data_dir))
    return store.read()


def order_list_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the published order lists from both change feeds and return those that need to be republished."""
    lists = PublishedLists(spark, output_dir or new_temp_path(spark, "published-lists"))
    lists.start(ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir))
    return lists.refresh(
        ORDER_CHANGES.read(spark, data_dir), BARCODE_CHANGES.read(spark, data_dir)
    )


def barcode_assignment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each barcode's order assignments and in-stock periods."""
    output_path = output_dir or new_temp_path(spark, "history")
    with workspace(spark):
        periods = history.build_assignment_history(
            BARCODES.read(spark, data_dir), BARCODE_CHANGES.read(spark, data_dir)
        )
        return save_table(periods, output_path)


def holder_at_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order's customer as of each barcode assignment, exposing tickets issued to cancelled orders."""
    inputs = (
        table.read(spark, data_dir)
        for table in (BARCODE_CHANGES, ORDER_CHANGES, ORDERS)
    )
    return history.holders_at_assignment(*inputs)


def daily_unused_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day counts of unused barcodes, with corrections applied."""
    return history.daily_stock(
        BARCODES.read(spark, data_dir), BARCODE_CHANGES.read(spark, data_dir)
    )
