"""Reconciliation run metrics, compared across both duplicate policies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.operators.joins import skew_join
from tallygate.operators.sizing import aggregate_by
from tallygate.operators.validation import require_non_empty, unique_rows
from tallygate.plans.reconciliation.run import DUPLICATE_POLICIES
from tallygate.plans.tickets import get_top_customers, count_order_claims
from tallygate.sources.folders import materialize


def build_run_report(
    orders: DataFrame, barcodes: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return one ``amount`` per ``policy`` and metric (``figure``). The ``top_`` metrics include a customer ID.

    All metrics are derived from per-order counts, which avoids joining orders to individual barcodes.
    """
    require_non_empty(barcodes, "barcodes")
    require_non_empty(orders, "orders")
    per_order = materialize(_count_per_order(barcodes))
    per_customer = materialize(_count_per_customer(orders, per_order))
    policy_metrics = (
        _compute_policy_metrics(per_order, per_customer, policy, top_n)
        for policy in DUPLICATE_POLICIES
    )
    return reduce(DataFrame.unionByName, policy_metrics)


def _count_per_order(barcodes: DataFrame) -> DataFrame:
    """Count the barcode rows and non-null barcodes that each policy retains per order."""
    barcodes_by_policy = {"report": barcodes, "drop": unique_rows(barcodes, "barcode")}
    tagged = reduce(
        DataFrame.union,
        (
            df.withColumn("policy", F.lit(policy))
            for policy, df in barcodes_by_policy.items()
        ),
    )
    flagged = tagged.selectExpr(
        "order_id", "policy", "barcode IS NOT NULL AS has_barcode"
    )
    agg_exprs = []
    for policy in DUPLICATE_POLICIES:
        agg_exprs.append(F.expr(f"count_if(policy = '{policy}') AS {policy}_rows"))
        agg_exprs.append(
            F.expr(f"count_if(policy = '{policy}' AND has_barcode) AS {policy}_tickets")
        )
    return aggregate_by(flagged, ["order_id"], *agg_exprs, probe=barcodes)


def _count_per_customer(orders: DataFrame, per_order: DataFrame) -> DataFrame:
    customer_orders = skew_join(
        count_order_claims(orders),
        per_order,
        ["order_id"],
        "left",
        probe=orders,
        sized=True,
    )
    agg_exprs = [F.expr("sum(order_rows) AS order_rows")]
    for policy in DUPLICATE_POLICIES:
        rows_col = f"{policy}_rows"
        tickets_col = f"{policy}_tickets"
        agg_exprs.append(
            F.expr(
                f"sum(order_rows * if({rows_col} > 0, {rows_col} - {tickets_col}, 1)) AS {policy}_rejected"
            )
        )
        agg_exprs.append(
            F.expr(f"sum(order_rows * coalesce({tickets_col}, 0)) AS {policy}_sold")
        )
        agg_exprs.append(F.expr(f"count_if({tickets_col} > 0) AS {policy}_lists"))
    return customer_orders.groupBy("customer_id").agg(*agg_exprs)


def _compute_policy_metrics(
    per_order: DataFrame, per_customer: DataFrame, policy: str, top_n: int
) -> DataFrame:
    barcode_totals = per_order.selectExpr(
        "sum(report_rows) AS barcode_rows",
        "sum(report_rows - drop_rows) AS duplicate_rows",
        f"sum(if(order_id IS NULL, {policy}_rows, 0)) AS unused_barcodes",
    )
    order_totals = per_customer.selectExpr(
        "sum(order_rows) AS order_rows",
        f"sum({policy}_rejected) AS rejected_order_rows",
        f"sum({policy}_sold) AS sold_rows",
        f"sum({policy}_lists) AS order_lists",
    )
    buyers = per_customer.selectExpr(
        "customer_id", f"{policy}_sold AS total_barcodes"
    ).filter("total_barcodes > 0")
    metrics = get_top_customers(buyers, top_n).selectExpr(
        "'top_' || place AS figure", "customer_id", "total_barcodes AS amount"
    )
    for totals in (barcode_totals, order_totals):
        metrics = metrics.unionByName(
            totals.unpivot([], None, "figure", "amount"), allowMissingColumns=True
        )
    return metrics.select(F.lit(policy).alias("policy"), "*")
