"""Duplicate barcodes: severity classification, customer impact and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.operators.joins import many_to_many_join, skew_join
from tallygate.operators.ordered import with_rank
from tallygate.operators.validation import drop_null_rows, duplicate_rows
from tallygate.plans.tickets import (
    count_order_claims,
    count_tickets_per_order,
    filter_valid_barcodes,
)
from tallygate.sources.folders import materialize

# Orders with more customers than this are treated as hot keys to limit join fan-out.
MAX_CUSTOMERS_TO_JOIN = 4


def _copies(barcodes: DataFrame) -> DataFrame:
    return duplicate_rows(drop_null_rows(barcodes, "barcode"), "barcode")


def classify_duplicates(barcodes: DataFrame, orders: DataFrame) -> DataFrame:
    """Return one row per duplicate barcode, with the most severe ``kind`` that applies to it."""
    barcode_orders = materialize(
        _copies(barcodes)
        .groupBy("barcode", "order_id")
        .agg(F.count("*").alias("copies"))
    )
    barcode_stats = barcode_orders.groupBy("barcode").agg(
        F.sum("copies").alias("copies"),
        F.expr("sum(if(order_id IS NULL, copies, 0))").alias("unused_copies"),
        F.count("order_id").alias("order_count"),
    )
    customer_counts = _count_customers_per_barcode(
        barcode_orders.select("barcode", "order_id"), orders
    )
    kind = F.expr(
        """CASE WHEN order_count > 1 AND customer_count > 1 THEN 'several_customers'
                WHEN order_count > 1 THEN 'several_orders'
                WHEN order_count = 1 AND unused_copies > 0 THEN 'sold_and_unused'
                ELSE 'sent_again' END"""
    )
    return (
        barcode_stats.join(customer_counts, "barcode", "left")
        .fillna({"customer_count": 0})
        .withColumn("kind", kind)
    )


def _count_customers_per_barcode(
    barcode_orders: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count the distinct customers across each barcode's orders.

    To limit fan-out, barcodes are joined directly to customers only for orders with few customers. Customers of hot
    orders are counted once per distinct ``crowd`` (a hash of a barcode's set of hot orders), regardless of how many
    barcodes share that set.
    """
    order_customers = materialize(
        orders.select("order_id", "customer_id").dropna().distinct()
    )
    hot_orders = materialize(
        order_customers.groupBy("order_id")
        .count()
        .filter(F.col("count") > MAX_CUSTOMERS_TO_JOIN)
        .drop("count")
    )
    hot_order_sets = materialize(
        skew_join(barcode_orders, hot_orders, ["order_id"], "left_semi")
        .groupBy("barcode")
        .agg(F.sort_array(F.collect_list("order_id")).alias("orders"))
        .withColumn("crowd", F.sha2(F.col("orders").cast("string"), 256))
    )
    orders_by_set = hot_order_sets.select(
        "crowd", F.explode("orders").alias("order_id")
    ).distinct()
    customers_by_set = materialize(
        many_to_many_join(orders_by_set, order_customers, ["order_id"])
        .select("crowd", "customer_id")
        .distinct()
    )
    hot_counts = skew_join(
        hot_order_sets, customers_by_set.groupBy("crowd").count(), ["crowd"]
    ).select("barcode", "count")

    cold_order_customers = skew_join(
        order_customers, hot_orders, ["order_id"], "left_anti"
    )
    with_set_hash = skew_join(
        barcode_orders, hot_order_sets.drop("orders"), ["barcode"], "left"
    )
    barcode_customers = (
        skew_join(
            with_set_hash, cold_order_customers, ["order_id"], probe=barcode_orders
        )
        .drop("order_id")
        .distinct()
    )
    cold_only_counts = (
        barcode_customers.join(customers_by_set, ["crowd", "customer_id"], "left_anti")
        .groupBy("barcode")
        .count()
    )
    return (
        hot_counts.union(cold_only_counts)
        .groupBy("barcode")
        .agg(F.sum("count").alias("customer_count"))
    )


def compare_duplicate_policies(barcodes: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each customer's ticket count and rank under the ``report`` and ``drop`` duplicate policies."""
    valid_counts = count_tickets_per_order(
        filter_valid_barcodes(barcodes)
    ).withColumnRenamed("tickets", "clean")
    per_order = count_tickets_per_order(barcodes).join(valid_counts, "order_id", "left")
    per_customer = materialize(
        skew_join(count_order_claims(orders), per_order, ["order_id"], probe=orders)
        .groupBy("customer_id")
        .agg(
            F.expr("sum(order_rows * tickets)").alias("tickets_report"),
            F.expr("sum(order_rows * coalesce(clean, 0))").alias("tickets_drop"),
            F.expr("count_if(clean IS NULL)").alias("orders_lost"),
        )
    )
    return with_rank(
        per_customer, rank_report="tickets_report", rank_drop="tickets_drop"
    )


def flag_earliest_claims(barcodes: DataFrame, orders: DataFrame) -> DataFrame:
    """Return all rows of each duplicate barcode, setting ``is_kept`` on the one whose order was placed first.

    Rows whose order has no known timestamp rank next, and unused rows last. Ties are broken by the lowest ``seq``.
    """
    duplicates = materialize(_copies(barcodes.select("seq", "barcode", "order_id")))
    order_times = orders.groupBy("order_id").agg(
        F.min("ordered_at").alias("claimed_at")
    )
    precedence = F.struct(
        F.isnull("claimed_at"), F.isnull("order_id"), "claimed_at", "seq", "order_id"
    )
    earliest_claims = (
        skew_join(duplicates, order_times, ["order_id"], "left")
        .groupBy("barcode")
        .agg(F.min(precedence).alias("winner"))
    )
    return skew_join(duplicates, earliest_claims, ["barcode"]).selectExpr(
        "seq",
        "barcode",
        "order_id",
        "seq = winner.seq AS is_kept",
        "winner.order_id AS winning_order_id",
    )


def deduplicate_barcodes(barcodes: DataFrame, claims: DataFrame) -> DataFrame:
    """Return one row per barcode: its only row, or the duplicate selected by :func:`flag_earliest_claims`."""
    columns = ["seq", "barcode", "order_id"]
    return (
        filter_valid_barcodes(barcodes)
        .select(*columns)
        .union(claims.filter("is_kept").select(*columns))
    )
