"""Data quality metrics for all input rows, aggregated by arrival time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.times import to_day, month_start
from tallygate.operators.calendar import daily_totals, trailing_sum
from tallygate.operators.joins import join_on
from tallygate.operators.sizing import aggregate_by
from tallygate.operators.validation import unique_rows, with_key_count
from tallygate.plans.tickets import with_ticket_counts


def barcode_ledger(barcodes: DataFrame, orders: DataFrame) -> DataFrame:
    """Count barcode rows by month and status (``fate``). Every row counts once, even if neither sold nor unused."""
    order_row_counts = aggregate_by(
        orders, ["order_id"], F.count("*").alias("order_rows")
    )
    barcode_rows = barcodes.select(
        "barcode", "order_id", month_start("received_at").alias("received_month")
    )
    violation = F.expr(
        "CASE WHEN barcode IS NULL THEN 'no_barcode' WHEN copies > 1 THEN 'duplicate' END"
    )
    status = F.expr("""CASE WHEN fault IS NOT NULL THEN fault
                WHEN order_id IS NULL THEN 'unused'
                WHEN order_rows IS NULL THEN 'unknown_order'
                WHEN order_rows > 1 THEN 'repeated_order'
                ELSE 'sold' END""")
    flagged = with_key_count(barcode_rows, "barcode").withColumn("fault", violation)
    # Pre-aggregate to one row per order, month and status, so a plain count gives the distinct orders.
    per_order = aggregate_by(
        flagged,
        ["order_id", "received_month", "fault"],
        F.count("*").alias("rows"),
        probe=barcode_rows,
    )
    # Unique barcodes need no deduplication, so only the duplicates are shuffled.
    distinct_duplicates = aggregate_by(
        flagged.filter("fault = 'duplicate'"),
        ["barcode", "received_month"],
        probe=barcode_rows,
    )
    return (
        join_on(per_order, order_row_counts, ["order_id"], "left", sized=True)
        .withColumns({"fate": status, "barcodes": F.expr("if(fault IS NULL, rows, 0)")})
        .unionByName(
            distinct_duplicates.selectExpr(
                "received_month", "'duplicate' AS fate", "1 AS barcodes"
            ),
            allowMissingColumns=True,
        )
        .groupBy("received_month", "fate")
        .agg(
            F.sum("rows").alias("barcode_rows"),
            F.sum("barcodes").alias("distinct_barcodes"),
            F.count("order_id").alias("distinct_orders"),
        )
    )


def build_daily_scorecard(
    barcodes: DataFrame,
    orders: DataFrame,
    lookback_days: int = 7,
    alert_factor: int = 2,
) -> DataFrame:
    """Count duplicate barcode rows and order rows without barcodes per day.

    An alert is set when a violation rate exceeds ``alert_factor`` times the rate over the previous ``lookback_days``.
    """
    day = to_day("received_at").alias("received_day")
    daily = daily_totals(
        "received_day",
        barcodes.select(day, F.lit(1).alias("barcode_rows")),
        unique_rows(barcodes.select("barcode", day), "barcode").selectExpr(
            "received_day", "1 AS unique_rows"
        ),
        with_ticket_counts(orders, barcodes, probe=barcodes).select(
            day,
            F.lit(1).alias("order_rows"),
            F.expr("int(tickets = 0)").alias("bare_order_rows"),
        ),
    ).withColumn("duplicate_rows", F.col("barcode_rows") - F.col("unique_rows"))

    def exceeds_threshold(violations_col: str, total_col: str) -> Column:
        # Cross-multiply as decimals: the comparison is exact, and evaluates to false when either total is 0.
        trailing_violations, trailing_total = (
            trailing_sum(name, "received_day", lookback_days).cast("decimal(18,0)")
            for name in (violations_col, total_col)
        )
        return trailing_total * F.col(violations_col) > trailing_violations * (
            F.col(total_col) * alert_factor
        )

    return daily.select(
        "received_day",
        "barcode_rows",
        "duplicate_rows",
        "order_rows",
        "bare_order_rows",
        exceeds_threshold("duplicate_rows", "barcode_rows").alias("duplicate_alert"),
        exceeds_threshold("bare_order_rows", "order_rows").alias("bare_order_alert"),
    )
