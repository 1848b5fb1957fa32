"""Queries for the full reconciliation and its individual steps, reading tables from a data directory."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.text import row_to_text
from tallygate.operators.validation import require_non_empty, unique_rows
from tallygate.plans import tickets
from tallygate.plans.reconciliation.backfill import MonthlyBackfill
from tallygate.plans.reconciliation.rejects import DUPLICATE_FIELDS, RejectTable
from tallygate.plans.reconciliation.report import build_run_report
from tallygate.plans.reconciliation.run import format_barcode_lists, reconcile
from tallygate.sources.csv_files import read_written_csv, write_csv
from tallygate.sources.folders import new_temp_path, workspace
from tallygate.sources.stored import publish_version
from tallygate.sources.tables import BARCODES, ORDERS


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each input table. Fails if either is empty, checking barcodes first."""
    counts = []
    for table in (BARCODES, ORDERS):
        df = table.read(spark, data_dir)
        require_non_empty(df, table.name)
        counts.append(
            df.select(
                F.lit(table.name).alias("table_name"), F.count("*").alias("row_count")
            )
        )
    return counts[0].union(counts[1])


def orders_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join orders to barcodes. Unmatched orders have a null barcode."""
    joined = tickets.left_join_barcodes(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    )
    return joined.select("order_id", "customer_id", "barcode")


def sold_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to barcodes, excluding unmatched orders and null barcodes."""
    sold = tickets.sold_barcodes(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    )
    return sold.select("order_id", "customer_id", "barcode")


def orders_without_barcodes(
    spark: SparkSession, data_dir: str, column: str = "barcode"
) -> DataFrame:
    """Return the order rows that fail the completeness check: unmatched, or matched to a null barcode."""
    validation = tickets.validate_orders(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir), column
    )
    return validation.rejects.selectExpr(
        "seq AS order_seq",
        "seq_right AS barcode_seq",
        "order_id",
        "customer_id",
        "rule",
    )


def barcodes_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's barcode list without validation, so missing barcodes appear as None."""
    return format_barcode_lists(
        tickets.collect_barcodes_per_order(
            ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
        )
    )


def valid_order_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-facing output of a run: each order's valid barcodes as text, in export order."""
    barcodes = BARCODES.read(spark, data_dir)
    barcode_lists = tickets.order_lists(
        ORDERS.read(spark, data_dir),
        tickets.filter_valid_barcodes(barcodes),
        probe=barcodes,
    )
    return format_barcode_lists(barcode_lists)


def order_list_pages(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Paginate the valid barcode lists to limit the row size for large orders."""
    barcodes = BARCODES.read(spark, data_dir)
    valid_barcodes = tickets.filter_valid_barcodes(barcodes)
    return format_barcode_lists(
        tickets.paginate_order_lists(
            ORDERS.read(spark, data_dir), valid_barcodes, page_size, probe=barcodes
        )
    )


def order_lists_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid barcode lists as CSV and read them back."""
    output_path = output_dir or new_temp_path(spark, "lists")
    with workspace(spark):
        barcode_lists = valid_order_lists(spark, data_dir)
        version_path = publish_version(
            spark, output_path, lambda path: write_csv(barcode_lists, path)
        )
    return read_written_csv(spark, version_path, barcode_lists.schema.toDDL())


def barcode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each barcode row as a reject record, so logged records can be traced back to the export."""
    return BARCODES.read(spark, data_dir).select(
        "seq", row_to_text(DUPLICATE_FIELDS).alias("record")
    )


def barcodes_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets for each customer with an order, including duplicates."""
    return tickets.count_barcodes_per_customer(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    )


def top_customers(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return the customers with the most tickets, including duplicates."""
    return tickets.top_customers(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir), top_n
    )


def unused_barcode_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count barcodes not assigned to an order, before and after excluding duplicated barcodes."""
    barcodes = BARCODES.read(spark, data_dir)
    validated_count = tickets.unused_count(unique_rows(barcodes, "barcode"))
    return tickets.unused_count(barcodes).withColumn(
        "unused_after_validation", validated_count.scalar()
    )


def reconcile_run_report(
    spark: SparkSession, data_dir: str, top_n: int = 5
) -> DataFrame:
    """Report input, reject, list and unused barcode counts and top customers under both duplicate policies."""
    return build_run_report(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir), top_n
    )


def reject_table_write(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Reconcile with the "report" duplicate policy, add the rejects to the reject table and return them."""
    run = reconcile(
        ORDERS.read(spark, data_dir),
        BARCODES.read(spark, data_dir),
        duplicates="report",
    )
    run_at = datetime.now(UTC)
    table = RejectTable(spark, output_dir or new_temp_path(spark, "rejects"))
    return table.add_run(
        run.rejects(), run_id or f"{run_at:%Y%m%d%H%M%S%f}", run_at
    ).select("rule", "record")


def reconcile_backfill_with_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months_per_batch: int = 3,
) -> DataFrame:
    """Backfill all monthly order lists in batches, resuming each time from the output directory's state alone."""
    backfill = MonthlyBackfill(spark, output_dir or new_temp_path(spark, "backfill"))
    orders = ORDERS.read(spark, data_dir)
    barcodes = BARCODES.read(spark, data_dir)
    while backfill.run(orders, barcodes, max_months=months_per_batch):
        continue
    return backfill.read()
