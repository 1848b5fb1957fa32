"""Change history and point-in-time views of barcodes and orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.times import to_day
from tallygate.operators.calendar import daily_totals, fill_missing_days, cumulative_sum
from tallygate.operators.changes import (
    CHANGE_ORDER,
    as_of_join,
    to_initial_changes,
    get_latest_changes,
)
from tallygate.operators.joins import skew_join
from tallygate.operators.ordered import (
    with_window_columns,
    lead_value,
    lag_value,
    running_sum,
)
from tallygate.operators.validation import drop_null_rows, filter_valid_keys
from tallygate.plans.tickets import assigned_barcodes, filter_valid_barcodes


def build_assignment_history(barcodes: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the periods each barcode was assigned to an order or in stock.

    The initial version from the export has a null ``valid_from``. Changes that leave the state unchanged,
    including duplicates, do not create a new version.
    """
    changes = drop_null_rows(changes, "barcode")
    # The valid rows are already partitioned by barcode. Co-partition the changes to avoid a second shuffle.
    events = (
        to_initial_changes(
            filter_valid_barcodes(barcodes.select("barcode", "order_id"))
        )
        .unionByName(changes.repartition("barcode"))
        .selectExpr(
            "barcode",
            *CHANGE_ORDER,
            "struct(is_deleted, if(is_deleted, NULL, order_id) AS order_id) AS state",
        )
    )
    with_previous_state = with_window_columns(
        events, ["barcode"], CHANGE_ORDER, changes, earlier=lag_value("state")
    )
    periods = with_window_columns(
        with_previous_state.filter("NOT state <=> earlier").drop("earlier"),
        ["barcode"],
        CHANGE_ORDER,
        changes,
        valid_to=lead_value("changed_at"),
        version_no=running_sum(F.expr("int(NOT state.is_deleted)")),
    )
    return periods.filter("NOT state.is_deleted").selectExpr(
        "barcode",
        "version_no",
        "state.order_id",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def holders_at_assignment(
    barcode_changes: DataFrame, order_changes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the order's state and customer as of each change that assigns a barcode to it."""
    assignments = (
        assigned_barcodes(barcode_changes).filter("NOT is_deleted").drop("is_deleted")
    )
    joined = as_of_join(
        assignments,
        order_changes,
        "order_id",
        "changed_at",
        ["is_deleted", "customer_id"],
        "change",
    )
    original_orders = filter_valid_keys(orders, "order_id").selectExpr(
        "order_id", "struct(customer_id) AS original"
    )
    holders = skew_join(
        joined, original_orders, ["order_id"], "left", probe=assignments
    ).selectExpr(
        "change_id",
        "barcode",
        "order_id",
        "changed_at",
        """CASE WHEN change.is_deleted THEN 'cancelled'
                WHEN change IS NOT NULL THEN 'changed'
                WHEN original IS NOT NULL THEN 'original'
                ELSE 'unknown' END AS order_state""",
        """CASE WHEN change IS NULL THEN original.customer_id
                WHEN NOT change.is_deleted THEN change.customer_id END AS customer_id""",
    )
    return holders.distinct()


def daily_stock(barcodes: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute end-of-day counts of unused and assigned barcodes as a cumulative sum of daily net changes."""
    changes = changes.withColumn("stock_day", to_day("changed_at"))
    received = barcodes.select(
        "barcode", "order_id", to_day("received_at").alias("stock_day")
    )
    initial_changes = to_initial_changes(filter_valid_barcodes(received))
    # Keep one change per barcode and day, so the number of days bounds the window size even for hot keys.
    latest_daily_changes = get_latest_changes(
        drop_null_rows(changes, "barcode"), "barcode", "stock_day"
    )
    events = latest_daily_changes.repartition("barcode").unionByName(initial_changes)
    window = Window.partitionBy("barcode").orderBy("stock_day", "change_id")
    # Ignore export rows that arrive after a correction to the same barcode.
    effective = events.withColumn("step", F.row_number().over(window)).filter(
        "change_id IS NOT NULL OR step = 1"
    )
    state_flags = {
        "unused_change": F.expr("int(NOT is_deleted AND order_id IS NULL)"),
        "assigned_change": F.expr("int(NOT is_deleted AND order_id IS NOT NULL)"),
    }
    deltas = effective.select(
        "stock_day",
        *(
            (flag - F.lag(flag, 1, 0).over(window)).alias(name)
            for name, flag in state_flags.items()
        ),
    )
    daily_deltas = daily_totals(
        "stock_day", deltas, received.select("stock_day"), changes.select("stock_day")
    )
    return fill_missing_days(daily_deltas, "stock_day").select(
        "stock_day",
        cumulative_sum("unused_change", "stock_day").alias("unused_barcodes"),
        cumulative_sum("assigned_change", "stock_day").alias("assigned_barcodes"),
        "unused_change",
    )
