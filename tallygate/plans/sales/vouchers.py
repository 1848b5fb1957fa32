"""JSON export of each customer's orders and barcodes, paginated to limit document size for high-volume buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.operators.joins import skew_join
from tallygate.operators.ordered import (
    with_window_columns,
    collect_ordered_lists,
    long_row_number,
)
from tallygate.plans.tickets import (
    assigned_barcodes,
    validate_page_size,
    filter_valid_barcodes,
)
from tallygate.sources.stored import publish_version


def build_voucher_pages(
    barcodes: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    orders_per_page: int = 100,
) -> DataFrame:
    """Return one row per customer and page. ``orders`` lists the page's orders, sorted by ID, with valid barcodes."""
    validate_page_size(orders_per_page)
    tickets = assigned_barcodes(filter_valid_barcodes(barcodes))
    barcode_lists = collect_ordered_lists(
        tickets,
        ["order_id"],
        "barcode",
        ["seq"],
        "barcodes",
        assigned_barcodes(barcodes),
    )
    customer_orders = orders.select("customer_id", "order_id").dropna()
    orders_with_barcodes = skew_join(
        customer_orders.distinct(), barcode_lists, ["order_id"], probe=customer_orders
    )
    pages = (
        with_window_columns(
            orders_with_barcodes,
            ["customer_id"],
            ["order_id"],
            customer_orders,
            place=long_row_number(),
        )
        .groupBy(
            "customer_id",
            F.expr(f"(place - 1) div {orders_per_page} + 1").alias("page_no"),
        )
        .agg(
            F.count("*").alias("order_count"),
            F.sum(F.size("barcodes")).alias("tickets"),
            F.sort_array(F.collect_list(F.struct("order_id", "barcodes"))).alias(
                "orders"
            ),
        )
    )
    enriched_pages = skew_join(
        pages, customers, ["customer_id"], "left", probe=customer_orders
    )
    return enriched_pages.select(
        "customer_id", "page_no", "customer_name", "order_count", "tickets", "orders"
    )


def export_vouchers(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the pages as JSON Lines to a new version in ``output_dir`` and read them back."""
    spark = pages.sparkSession
    path = publish_version(
        spark, output_dir, pages.write.option("ignoreNullFields", False).json
    )
    return spark.read.schema(pages.schema).json(path, mode="FAILFAST")
