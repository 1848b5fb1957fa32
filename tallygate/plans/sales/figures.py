"""Sales and service-level metrics by order size and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.times import (
    to_day,
    month_start,
    periods_for_date,
    seconds_between,
)
from tallygate.operators.calendar import daily_totals, fill_missing_days, cumulative_sum
from tallygate.operators.joins import skew_join
from tallygate.operators.ordered import with_window_columns, group_sum, running_sum
from tallygate.operators.validation import drop_null_rows
from tallygate.plans.tickets import (
    assigned_barcodes,
    get_orders_with_barcodes,
    count_tickets_per_order,
)


def compute_order_size_distribution(
    orders: DataFrame, barcodes: DataFrame
) -> DataFrame:
    """Count orders by size (number of barcodes), with each size's share of all orders and tickets."""
    size_counts = (
        drop_null_rows(orders, "order_id")
        .select("order_id")
        .distinct()
        .join(count_tickets_per_order(barcodes), "order_id", "left")
        .groupBy(F.coalesce("tickets", F.lit(0)).alias("order_size"))
        .agg(F.count("*").alias("order_count"))
        .withColumn("tickets", F.col("order_size") * F.col("order_count"))
    )
    totals = with_window_columns(
        size_counts,
        [],
        ["order_size"],
        all_orders=group_sum("order_count"),
        all_tickets=group_sum("tickets"),
    )
    return totals.selectExpr(
        "order_size",
        "order_count",
        "order_count / all_orders AS order_share",
        "try_divide(tickets, all_tickets) AS ticket_share",
    )


def compute_sales_rollup(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Roll up ticket totals and exact distinct order and buyer counts by day, by month and overall.

    Orders with a null timestamp form their own period. The grand total row is returned even with no sales.

    Two distinct counts at three grains would make Spark expand each row nine times. Instead, an order or customer
    is counted on its first active day in each period, so monthly and grand totals are sums of daily rows.
    """
    unpivot_ids_expr = "stack(2, true, order_id, tickets, false, customer_id, 0L) AS (is_order, id, tickets)"
    active_days = (
        get_orders_with_barcodes(orders, barcodes)
        .select(to_day("ordered_at").alias("day"), F.expr(unpivot_ids_expr))
        .filter("id IS NOT NULL")
        .groupBy("is_order", "id", "day")
        .agg(F.sum("tickets").alias("tickets"))
    )
    # Each ID has at most one row per day, which bounds the window partition size even for skewed customers.
    id_window = Window.partitionBy("id", "is_order").orderBy("day")
    first_seen_grain = (
        F.when(F.row_number().over(id_window) == 1, "all")
        .when(
            month_start("day").eqNullSafe(F.lag(month_start("day")).over(id_window)),
            "day",
        )
        .otherwise("month")
    )
    period_counts = (
        active_days.withColumn("first_in", first_seen_grain)
        .groupBy("is_order", "day", "first_in")
        .agg(F.sum("tickets").alias("tickets"), F.count("*").alias("ids"))
        .select("*", F.inline(periods_for_date("day")))
        .withColumn(
            "ids", F.expr("if(grain = 'day' OR first_in IN (grain, 'all'), ids, 0)")
        )
    )
    zero_total = orders.sparkSession.sql(
        "SELECT 'all' AS grain, 0L AS tickets, 0L AS ids"
    )
    return (
        period_counts.unionByName(zero_total, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.expr("sum(if(is_order, ids, 0))").alias("order_count"),
            F.expr("sum(if(is_order, 0, ids))").alias("customer_count"),
        )
    )


def compute_issue_delays(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum delay from order to first barcode, by order day.

    ``percentile`` would hold a day's delays in one task's memory. Instead, this builds a histogram of delays
    and takes the first value whose cumulative count reaches the percentile's rank.
    """
    dated_orders = orders.filter("order_id IS NOT NULL AND ordered_at IS NOT NULL")
    order_times = dated_orders.groupBy("order_id").agg(
        F.min("ordered_at").alias("ordered_at")
    )
    issue_times = (
        assigned_barcodes(barcodes)
        .groupBy("order_id")
        .agg(F.min("issued_at").alias("issued_at"))
    )
    order_day = to_day("ordered_at").alias("order_day")
    histogram = (
        order_times.join(issue_times, "order_id", "left")
        .groupBy(order_day, seconds_between("ordered_at", "issued_at").alias("delay"))
        .agg(F.count("*").alias("orders"), F.count("issued_at").alias("served"))
    )
    cumulative_counts = with_window_columns(
        histogram,
        ["order_day"],
        ["delay"],
        dated_orders.select(order_day),
        reached=running_sum("served"),
        total=group_sum("served"),
    )
    return cumulative_counts.groupBy("order_day").agg(
        F.sum("orders").alias("order_count"),
        F.sum("served").alias("served_count"),
        F.expr("min(delay) FILTER (WHERE 100 * reached >= 50 * total)").alias(
            "median_seconds"
        ),
        F.expr("min(delay) FILTER (WHERE 100 * reached >= 95 * total)").alias(
            "p95_seconds"
        ),
        F.max("delay").alias("max_seconds"),
    )


def compute_order_backlog(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Count order rows without a barcode at the end of each day, based on the data received by then.

    A row is in the backlog for one contiguous interval, so only the interval's start and end events are counted.
    """
    report_day = to_day("received_at").alias("report_day")
    first_barcode_days = (
        assigned_barcodes(barcodes)
        .groupBy("order_id")
        .agg(F.min(to_day("received_at")).alias("served_day"))
    )
    intervals = (
        skew_join(
            orders.select("order_id", report_day),
            first_barcode_days,
            ["order_id"],
            "left",
        )
        .groupBy("report_day", "served_day")
        .agg(
            F.expr("count_if(served_day IS NULL OR served_day > report_day)").alias(
                "waited"
            )
        )
    )
    backlog_events = intervals.selectExpr(
        """stack(2, report_day, waited, 0L, coalesce(served_day, report_day), 0L, if(served_day IS NULL, 0L, waited))
           AS (report_day, opened_rows, cleared_rows)"""
    )
    daily_counts = fill_missing_days(
        daily_totals("report_day", backlog_events, barcodes.select(report_day)),
        "report_day",
    )
    backlog_size = cumulative_sum(
        F.col("opened_rows") - F.col("cleared_rows"), "report_day"
    )
    return daily_counts.select(
        "report_day", backlog_size.alias("waiting_rows"), "opened_rows", "cleared_rows"
    )
