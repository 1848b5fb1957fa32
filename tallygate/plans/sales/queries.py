"""Sales queries that read tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.plans.sales import figures, rankings
from tallygate.plans.sales.holders import HolderTable, build_ticket_holders
from tallygate.plans.sales.vouchers import export_vouchers, build_voucher_pages
from tallygate.plans.tickets import count_barcodes_per_buyer, filter_valid_barcodes
from tallygate.sources.folders import new_temp_path, workspace
from tallygate.sources.tables import BARCODES, CUSTOMERS, ORDERS


def _read_orders_and_valid_barcodes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return ORDERS.read(spark, data_dir), filter_valid_barcodes(
        BARCODES.read(spark, data_dir)
    )


def customer_ticket_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by valid ticket count, with the cumulative share of tickets at each rank."""
    totals = count_barcodes_per_buyer(
        *_read_orders_and_valid_barcodes(spark, data_dir),
        probe=BARCODES.read(spark, data_dir),
    )
    return rankings.rank_customers(totals)


def top_customers_by_month(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Return each month's top customers by valid ticket count, with their names and previous month's rank."""
    customers = CUSTOMERS.read(spark, data_dir)
    barcodes = BARCODES.read(spark, data_dir)
    return rankings.get_monthly_top_customers(
        *_read_orders_and_valid_barcodes(spark, data_dir),
        customers,
        top_n,
        probe=barcodes,
    )


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by number of valid tickets, including zero, with each size's share of orders and tickets."""
    return figures.compute_order_size_distribution(
        *_read_orders_and_valid_barcodes(spark, data_dir)
    )


def ticket_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid tickets, orders and buyers by day, by month and overall."""
    return figures.compute_sales_rollup(
        *_read_orders_and_valid_barcodes(spark, data_dir)
    )


def barcode_issue_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, 95th percentile and maximum delay from order to first barcode, by order day."""
    return figures.compute_issue_delays(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    )


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order rows that still had no barcode at the end of each day."""
    return figures.compute_order_backlog(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    )


def ticket_holder_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the lookup table that maps each valid sold barcode to its order and customer."""
    inputs = (table.read(spark, data_dir) for table in (BARCODES, ORDERS, CUSTOMERS))
    holder_table = HolderTable(spark, output_dir or new_temp_path(spark, "holders"))
    with workspace(spark):
        holder_table.publish(build_ticket_holders(*inputs))
    return holder_table.read()


def customer_voucher_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each customer's orders and valid barcodes as JSON, with up to 100 orders per page."""
    inputs = (table.read(spark, data_dir) for table in (BARCODES, ORDERS, CUSTOMERS))
    output_path = output_dir or new_temp_path(spark, "vouchers")
    with workspace(spark):
        exported_pages = export_vouchers(build_voucher_pages(*inputs), output_path)
    return exported_pages.withColumn("orders_json", F.to_json("orders")).drop("orders")
