"""Customer rankings by ticket count. Pass validated barcodes to exclude duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.times import month_start
from tallygate.operators.joins import join_on, skew_join
from tallygate.operators.ordered import (
    with_window_columns,
    group_sum,
    long_row_number,
    running_sum,
    top_per_group,
)
from tallygate.operators.sizing import aggregate_by
from tallygate.plans.tickets import (
    ranking_sort_keys,
    validate_top_n,
    get_orders_with_barcodes,
)
from tallygate.sources.folders import materialize


def rank_customers(totals: DataFrame) -> DataFrame:
    """Rank rows of ``customer_id`` and ``total_barcodes``, adding the cumulative ticket count and share."""
    sort_columns = {f"_sort_key_{i}": key for i, key in enumerate(ranking_sort_keys())}
    ranked = with_window_columns(
        totals.withColumns(sort_columns),
        [],
        list(sort_columns),
        place=long_row_number(),
        running_barcodes=running_sum("total_barcodes"),
        _all=group_sum("total_barcodes"),
    )
    return ranked.withColumn(
        "running_share", F.try_divide("running_barcodes", "_all")
    ).drop("_all", *sort_columns)


def get_monthly_top_customers(
    orders: DataFrame,
    barcodes: DataFrame,
    customers: DataFrame,
    top_n: int = 5,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Return the ``top_n`` customers for each month, with their names and previous month's rank."""
    validate_top_n(top_n)
    dated_orders = orders.filter("ordered_at IS NOT NULL").withColumn(
        "order_month", month_start("ordered_at")
    )
    sales = get_orders_with_barcodes(dated_orders, barcodes, probe)
    total_expr = F.sum("tickets").alias("total_barcodes")
    monthly_totals = materialize(
        aggregate_by(
            sales, ["order_month", "customer_id"], total_expr, probe=dated_orders
        )
    )
    top_customers = materialize(
        top_per_group(monthly_totals, ["order_month"], ranking_sort_keys(), top_n)
    )
    ranked = join_on(
        top_customers,
        _compute_previous_ranks(top_customers, monthly_totals),
        ["order_month", "place"],
        "left",
    )
    # Prefilter with a semi join: top_customers is small, but an outer join cannot broadcast its preserved side.
    customer_names = customers.join(top_customers, "customer_id", "left_semi")
    return ranked.join(customer_names, "customer_id", "left").selectExpr(
        "order_month",
        "bigint(place) AS place",
        "customer_id",
        "customer_name",
        "total_barcodes",
        "previous_place",
    )


def _compute_previous_ranks(
    top_customers: DataFrame, monthly_totals: DataFrame
) -> DataFrame:
    """Compute top customers' previous-month ranks by counting the customers at or above each, avoiding a sort."""
    previous_totals = monthly_totals.withColumn(
        "order_month", F.add_months("order_month", 1)
    )
    top_previous_totals = join_on(
        previous_totals,
        top_customers.drop("total_barcodes"),
        ["order_month", "customer_id"],
        null_safe=True,
    ).selectExpr(
        "order_month",
        "place",
        "customer_id AS leader_id",
        "total_barcodes AS leader_total",
    )
    rank_condition = """total_barcodes > leader_total
        OR total_barcodes = leader_total AND (leader_id IS NULL OR customer_id <= leader_id)"""
    # Materialize the right side so its actual size determines whether to broadcast it or salt the month key.
    ranked_at_or_above = skew_join(
        previous_totals, materialize(top_previous_totals), ["order_month"]
    ).filter(rank_condition)
    return ranked_at_or_above.groupBy("order_month", "place").agg(
        F.count("*").alias("previous_place")
    )
