"""The status of each order after validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.operators.validation import drop_null_rows
from tallygate.plans.tickets import count_tickets_per_order, filter_valid_barcodes


def get_fulfilment_status(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Classify each order by whether all, some or none of its barcodes are valid, or none were issued.

    The duplicate count is the non-null count minus the valid count, so individual rows need not be flagged.
    """
    issued_counts = barcodes.groupBy("order_id").agg(
        F.count("*").alias("all_rows"), F.count("barcode").alias("filled")
    )
    counts = (
        drop_null_rows(orders, "order_id")
        .select("order_id")
        .distinct()
        .join(issued_counts, "order_id", "left")
        .join(
            count_tickets_per_order(filter_valid_barcodes(barcodes)), "order_id", "left"
        )
        .fillna(0)
    )
    return counts.selectExpr(
        "order_id",
        "tickets AS valid_rows",
        "filled - tickets AS duplicate_rows",
        "all_rows - filled AS null_rows",
        """CASE WHEN all_rows = 0 THEN 'never_issued'
                WHEN tickets = all_rows THEN 'complete'
                WHEN tickets = 0 THEN 'lost'
                ELSE 'partial' END AS status""",
    )


def contested_orders(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Return duplicate order IDs with their first and last customers and the number of overcounted tickets."""
    duplicate_orders = (
        drop_null_rows(orders, "order_id")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("order_rows"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.min_by("customer_id", "seq").alias("first_customer_id"),
            F.max_by("customer_id", "seq").alias("last_customer_id"),
        )
        .filter("order_rows > 1")
    )
    return (
        duplicate_orders.join(count_tickets_per_order(barcodes), "order_id", "left")
        .fillna({"tickets": 0})
        .selectExpr(
            "*",
            "tickets * (order_rows - 1) AS excess_tickets",
            "customer_count > 1 AS is_contested",
        )
    )
