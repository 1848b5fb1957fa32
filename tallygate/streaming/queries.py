"""Entry points that run the streaming jobs on the tables in a data folder.

Each processes the available files and returns its result. When called again with the same
``output_dir``, it reads only the files added since the last run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.sources.folders import new_temp_path
from tallygate.sources.tables import BARCODE_CHANGES, BARCODES, CSV_DROPS, ORDERS
from tallygate.streaming.drop_ingest import DropIngest
from tallygate.streaming.duplicate_alerts import DuplicateAlerts
from tallygate.streaming.hourly_counts import HourlyCounts
from tallygate.streaming.order_bursts import OrderBursts
from tallygate.streaming.order_lists import LiveOrderLists
from tallygate.streaming.overdue_orders import OverdueOrders
from tallygate.streaming.stock_counts import StockCounts
from tallygate.streaming.weekly_board import WeeklyLeaderboard


def stream_reconcile_order_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each order's barcode list, retracting a barcode if a duplicate arrives later."""
    job = LiveOrderLists(spark, output_dir or new_temp_path(spark, "live-lists"))
    return job.run(ORDERS.stream(spark, data_dir), BARCODES.stream(spark, data_dir))


def stream_csv_drop_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each delivery once, even if it is resent under another ID or name, and return the delivery register."""
    return DropIngest(spark, output_dir or new_temp_path(spark, "deliveries")).run(
        CSV_DROPS.stream(spark, data_dir)
    )


def stream_duplicate_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert for each duplicate barcode and update it on further occurrences."""
    return DuplicateAlerts(spark, output_dir or new_temp_path(spark, "alerts")).run(
        BARCODES.stream(spark, data_dir)
    )


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the order and barcode streams for orders with no barcode issued within an hour."""
    job = OverdueOrders(spark, output_dir or new_temp_path(spark, "overdue"))
    return job.run(ORDERS.stream(spark, data_dir), BARCODES.stream(spark, data_dir))


def stream_top_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the top five customers by ticket count for each one-week sliding window."""
    job = WeeklyLeaderboard(spark, output_dir or new_temp_path(spark, "board"))
    return job.run(ORDERS.stream(spark, data_dir), BARCODES.stream(spark, data_dir))


def stream_hourly_barcode_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count sold and unused barcodes per hour of issue, quarantining rows that arrive over a day late."""
    return HourlyCounts(spark, output_dir or new_temp_path(spark, "hourly")).run(
        BARCODES.stream(spark, data_dir)
    )


def stream_order_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of three or more orders from one customer, such as duplicate submissions or bulk buying."""
    return OrderBursts(spark, output_dir or new_temp_path(spark, "bursts")).run(
        ORDERS.stream(spark, data_dir)
    )


def stream_stock_and_order_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the unused barcode count and per-order ticket counts, handling out-of-order corrections."""
    job = StockCounts(spark, output_dir or new_temp_path(spark, "stock-counts"))
    return job.run(
        BARCODES.read(spark, data_dir), BARCODE_CHANGES.stream(spark, data_dir)
    )
