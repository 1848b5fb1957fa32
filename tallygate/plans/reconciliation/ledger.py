"""Build all outputs of a reconciliation run, computing shared intermediate results only once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.columns import repeated
from tallygate.operators.joins import salted_join
from tallygate.operators.skew import detect_hot_keys_from_counts, detect_hot_keys
from tallygate.operators.validation import DUPLICATE_RULE, NO_BARCODE_RULE
from tallygate.plans import tickets
from tallygate.plans.reconciliation.rejects import build_reject_records
from tallygate.sources.csv_files import EXTRA_FIELDS, FILE_ORDER_COLUMNS
from tallygate.sources.folders import materialize


@dataclass(frozen=True)
class ReconciliationLedger:
    """Shared intermediate results: barcodes are counted, grouped by order and joined to the orders only once.

    ``claims`` is the materialized join result. For each customer and order it holds ``order_rows``, the order's
    retained ``barcode_rows``, its non-null barcode count (``tickets``) and, unless paginating, the barcode list.
    """

    orders: DataFrame
    hot_orders: Column | None
    kept: DataFrame
    copies: DataFrame
    kept_tally: DataFrame
    claims: DataFrame
    page_size: int | None

    @classmethod
    def build(
        cls,
        orders: DataFrame,
        barcodes: DataFrame,
        duplicate_policy: str,
        page_size: int | None = None,
    ) -> ReconciliationLedger:
        """Build the ledger. Both inputs should be materialized, and ``barcodes`` must have the file order columns."""
        barcode_counts = materialize(_tally(barcodes))
        duplicate_keys = barcode_counts.filter("is_repeated").select("barcode")
        hot_barcodes = detect_hot_keys_from_counts(
            barcodes, barcode_counts.filter("is_repeated"), ["barcode"], "copies"
        )
        duplicates = salted_join(
            barcodes,
            duplicate_keys,
            ["barcode"],
            hot_barcodes,
            "left_semi",
            null_safe=True,
        )
        retained_barcodes = barcodes
        retained_counts = barcode_counts
        if duplicate_policy == "drop":
            retained_barcodes = salted_join(
                barcodes,
                duplicate_keys,
                ["barcode"],
                hot_barcodes,
                "left_anti",
                null_safe=True,
            )
            retained_counts = barcode_counts.filter("NOT is_repeated")

        hot_orders = detect_hot_keys(orders, ["order_id"])
        order_claims = salted_join(
            tickets.count_order_claims(orders),
            _aggregate_by_order(retained_barcodes),
            ["order_id"],
            hot_orders,
            "left",
        )
        order_claims = materialize(
            order_claims.drop("barcodes") if page_size else order_claims
        )
        return cls(
            orders,
            hot_orders,
            retained_barcodes,
            duplicates,
            retained_counts,
            order_claims,
            page_size,
        )

    def order_lists(self) -> DataFrame:
        if self.page_size:
            return tickets.paginate_order_lists(
                self.orders, self.kept, self.page_size, FILE_ORDER_COLUMNS
            )
        orders_with_tickets = self.claims.filter("tickets > 0")
        return orders_with_tickets.select(
            "customer_id",
            "order_id",
            tickets.repeat_barcodes_per_order_row().alias("barcodes"),
        )

    def top_customers(self, top_n: int) -> DataFrame:
        by_customer = self.claims.filter("tickets > 0").groupBy("customer_id")
        return tickets.get_top_customers(
            by_customer.agg(F.expr("sum(order_rows * tickets) AS total_barcodes")),
            top_n,
        )

    def unused_count(self) -> DataFrame:
        return self.kept_tally.selectExpr("coalesce(sum(unused), 0) AS unused_barcodes")

    def rejects(self) -> DataFrame:
        """Return reject records for duplicate barcodes and orders with missing barcodes.

        An order row is rejected once if it matches no barcode row, and otherwise once per null barcode of its order.
        """
        violation_counts = self.claims.selectExpr(
            "order_id", "coalesce(barcode_rows - tickets, 1) AS faults"
        )
        invalid_orders = materialize(violation_counts.filter("faults > 0").distinct())
        rejected_rows = salted_join(
            self.orders, invalid_orders, ["order_id"], self.hot_orders, null_safe=True
        )
        rejected_rows = repeated(rejected_rows, F.col("faults"), "fault_no").withColumn(
            "barcode", F.lit(None)
        )
        return build_reject_records(
            _with_reject_rule(self.copies, DUPLICATE_RULE),
            _with_reject_rule(rejected_rows, NO_BARCODE_RULE),
            [EXTRA_FIELDS],
        )


def _tally(barcodes: DataFrame) -> DataFrame:
    """Count ``copies`` and ``unused`` rows per duplicate barcode, with one rollup row for all unique barcodes."""
    counts = barcodes.groupBy("barcode").agg(
        F.count("*").alias("copies"), F.count("order_id").alias("sold")
    )
    grouped = counts.groupBy(
        F.expr("copies > 1 AS is_repeated"),
        F.expr("if(copies > 1, barcode, NULL) AS barcode"),
    )
    return grouped.agg(
        F.sum("copies").alias("copies"), F.expr("sum(copies - sold) AS unused")
    )


def _aggregate_by_order(barcodes: DataFrame) -> DataFrame:
    """Return each order's row count, ticket count and barcode list in file order.

    Rows are first collected and sorted per input split, so the final task for a hot key only concatenates arrays.
    """
    sorted_split_rows = F.sort_array(
        F.collect_list(F.when(F.isnotnull("barcode"), F.struct("row_no", "barcode")))
    )
    partial_aggregates = (
        barcodes.filter("order_id IS NOT NULL")
        .repartition("order_id", "split_no")
        .groupBy("order_id", "split_no")
        .agg(
            F.count("*").alias("rows"),
            F.count("barcode").alias("tickets"),
            sorted_split_rows["barcode"].alias("piece"),
        )
    )
    barcodes = F.flatten(
        F.sort_array(F.collect_list(F.struct("split_no", "piece")))["piece"]
    ).alias("barcodes")
    totals = F.sum("rows").alias("barcode_rows"), F.sum("tickets").alias("tickets")
    return (
        partial_aggregates.repartition("order_id")
        .groupBy("order_id")
        .agg(*totals, barcodes)
    )


def _with_reject_rule(df: DataFrame, rule: str) -> DataFrame:
    extra_fields = (
        F.col(EXTRA_FIELDS)
        if EXTRA_FIELDS in df.columns
        else F.lit(None).cast("string")
    )
    return df.withColumns({"rule": F.lit(rule), EXTRA_FIELDS: extra_fields})
