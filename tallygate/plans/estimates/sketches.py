"""Sketch-based estimates whose state size is independent of the input row count."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.times import to_day, periods_for_date
from tallygate.operators.validation import drop_null_rows
from tallygate.plans.tickets import left_join_barcodes, get_orders_with_barcodes

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
_REGISTER_BITS = 14
# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 20_000


def build_daily_sketches(barcodes: DataFrame) -> DataFrame:
    """Return the row count and mergeable HyperLogLog sketches of barcodes and orders for each arrival date."""
    return barcodes.groupBy(to_day("received_at").alias("day")).agg(
        F.count("*").alias("barcode_rows"),
        F.hll_sketch_agg("barcode", _REGISTER_BITS).alias("barcode_sketch"),
        F.hll_sketch_agg("order_id", _REGISTER_BITS).alias("order_sketch"),
    )


def _merged_estimates() -> list[Column]:
    return [
        F.coalesce(F.sum("barcode_rows"), F.lit(0)).alias("barcode_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("barcode_sketch")).alias(
            "distinct_barcodes"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).alias("distinct_orders"),
    ]


def estimate_distinct_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct barcodes and orders by day, by month and in total, using only :func:`build_daily_sketches`."""
    return (
        daily_sketches.select("*", F.inline(periods_for_date("day")))
        .groupBy("grain", "period_start")
        .agg(*_merged_estimates())
    )


def estimate_distinct_between(
    daily_sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct barcodes and orders over an inclusive date range."""
    return daily_sketches.filter(F.col("day").between(start_date, end_date)).agg(
        *_merged_estimates()
    )


def find_heavy_hitters(
    orders: DataFrame, barcodes: DataFrame, k: int = 1_000
) -> DataFrame:
    """Return all customers with at least ``1 / k`` of the tickets, and none with less than half that share.

    Each task keeps frequent-items sketches, which avoids a shuffle by customer. The sketches are unweighted, so there
    is one for each bit of an order's ticket count, and its counts are weighted by that bit's value.
    With ``20 * k`` counters, the error in a total is less than a quarter of the requested share,
    so the threshold is set at three quarters of that share.
    """
    top_k_by_bit = (
        get_orders_with_barcodes(drop_null_rows(orders, "customer_id"), barcodes)
        .withColumn("digit", F.expr("explode(sequence(0, length(bin(tickets)) - 1))"))
        .filter("getbit(tickets, digit) = 1")
        .groupBy(F.expr("shiftleft(1L, digit)").alias("worth"))
        .agg(
            F.expr(f"approx_top_k(customer_id, {10 * k}, {20 * k}) AS top"),
            F.count("*").alias("orders"),
        )
    )
    merged = top_k_by_bit.selectExpr(
        "collect_list(struct(worth, top)) AS digits",
        "sum(worth * orders) AS all_barcodes",
    )
    return (
        merged.select("all_barcodes", F.inline("digits"))
        .select("all_barcodes", "worth", F.inline("top").alias("customer_id", "orders"))
        .groupBy("customer_id")
        .agg(
            F.expr("sum(worth * orders)").alias("estimated_barcodes"),
            F.max("all_barcodes").alias("all_barcodes"),
        )
        .filter(F.col("estimated_barcodes") >= F.col("all_barcodes") * (0.75 / k))
    )


def estimate_ticket_quantiles(
    orders: DataFrame,
    barcodes: DataFrame,
    per_mille: Sequence[int] = (250, 500, 750, 900, 990, 999),
) -> DataFrame:
    """Estimate quantiles of tickets per order and per customer, excluding those with no tickets."""
    totals = (
        get_orders_with_barcodes(orders, barcodes)
        .selectExpr(
            "stack(2, 'per_order', order_id, 'per_customer', customer_id) AS (measure, id)",
            "tickets",
        )
        .filter("id IS NOT NULL")
        .groupBy("measure", "id")
        .agg(F.sum("tickets").alias("tickets"))
    )
    quantiles = F.percentile_approx(
        "tickets", [level / 1000 for level in per_mille], _QUANTILE_ACCURACY
    )
    return (
        totals.groupBy("measure")
        .agg(
            F.count("*").alias("population"),
            F.map_from_arrays(F.lit(list(per_mille)), quantiles).alias("levels"),
        )
        .select(
            "measure", "population", F.explode("levels").alias("per_mille", "tickets")
        )
        .select("measure", "per_mille", "population", "tickets")
    )


def audit_sample(
    orders: DataFrame, barcodes: DataFrame, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Return all orders and barcodes for a sampled ``fraction`` of the customers.

    Sampling hashes the customer id and ``seed``, so reruns and new rows never change whether a customer is included.
    """
    normalized_hash = F.xxhash64("customer_id", F.lit(seed)) / 2.0**64 + 0.5
    sampled_orders = drop_null_rows(orders, "customer_id").filter(
        normalized_hash < fraction
    )
    return left_join_barcodes(sampled_orders, barcodes).selectExpr(
        "seq AS order_seq",
        "seq_right AS barcode_seq",
        "customer_id",
        "order_id",
        "barcode",
    )
