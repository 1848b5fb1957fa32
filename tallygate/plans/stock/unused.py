"""Allocation and range detection for barcodes that are not assigned to an order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions import bitsets
from tallygate.operators.ordered import with_window_columns, long_row_number
from tallygate.operators.ranges import find_consecutive_ranges
from tallygate.operators.validation import drop_null_rows, null_rows
from tallygate.plans.tickets import count_tickets_per_order, filter_valid_barcodes
from tallygate.sources.folders import materialize


def allocate_stock(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Assign the n-th valid unused barcode to the n-th order without a valid one, or null once stock runs out."""
    valid_barcodes = materialize(
        filter_valid_barcodes(barcodes.select("seq", "barcode", "order_id"))
    )
    unfulfilled_orders = (
        drop_null_rows(orders, "order_id")
        .groupBy("order_id")
        .agg(
            F.min("seq").alias("seq"),
            F.min_by("customer_id", "seq").alias("customer_id"),
        )
        .join(count_tickets_per_order(valid_barcodes), "order_id", "left")
        .filter("tickets IS NULL")
    )
    order_queue = with_window_columns(
        unfulfilled_orders, [], ["seq"], queue_place=long_row_number()
    ).select("order_id", "customer_id", "queue_place")
    stock = with_window_columns(
        null_rows(valid_barcodes, "order_id").drop("order_id"),
        [],
        ["seq"],
        queue_place=long_row_number(),
    )
    return order_queue.join(stock, "queue_place", "left").select(
        *order_queue.columns, "barcode"
    )


def find_unused_ranges(barcodes: DataFrame) -> DataFrame:
    """Return the maximal ranges of consecutive barcodes that are not assigned to an order in any row."""
    barcode = F.col("barcode")
    mask = bitsets.bit_mask(barcode)
    used_bits = F.bit_or(F.when(F.isnotnull("order_id"), mask).otherwise(0))
    unused_barcodes = (
        drop_null_rows(barcodes, "barcode")
        .groupBy(bitsets.word_index(barcode).alias("word_no"))
        .agg(F.bit_or(mask).bitwiseXOR(used_bits).alias("free_bits"))
        .filter("free_bits != 0")
        .withColumn("barcode", F.explode(bitsets.word_values(F.col("word_no"))))
        .filter(bitsets.has_bit(F.col("free_bits"), barcode))
    )
    return find_consecutive_ranges(unused_barcodes, "barcode").toDF(
        "first_barcode", "last_barcode", "barcode_count"
    )
