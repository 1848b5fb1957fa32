"""Per-order barcode lists, updated incrementally from the order and barcode streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygate.functions.text import list_to_text
from tallygate.operators.joins import join_on, skew_join
from tallygate.operators.ordered import collect_ordered_lists
from tallygate.operators.sizing import aggregate_by
from tallygate.plans.tickets import repeat_barcodes_per_order_row, count_order_claims
from tallygate.session import run_concurrently
from tallygate.sources.folders import materialize
from tallygate.sources.stored import AppendTable, KeyedTable
from tallygate.streaming.job import StreamJob, union_streams
from tallygate.streaming.sightings import BarcodeOccurrences

_FIELDS = ("seq", "order_id")


class LiveOrderLists(StreamJob):
    """Maintains each order's valid barcodes, retracting a barcode when a duplicate arrives.

    A table sorted by barcode identifies duplicates. Each batch rebuilds lists only for orders with a new order row
    or an assigned or retracted barcode, reading from tables sorted by order ID.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self.sightings = BarcodeOccurrences(spark, f"{folder}/sightings", _FIELDS)
        self.moves = AppendTable(
            spark,
            f"{folder}/moves",
            "order_id bigint, seq bigint, barcode bigint, move int",
        )
        schema = "order_id bigint, customer_id bigint, order_rows bigint"
        self.claims = AppendTable(spark, f"{folder}/claims", schema)
        schema = "customer_id bigint, order_id bigint, status string, tickets bigint, barcodes string"
        self.lists = KeyedTable(
            spark, f"{folder}/lists", schema, ["order_id", "customer_id"]
        )

    def start(self, orders: DataFrame, barcodes: DataFrame) -> list[StreamingQuery]:
        events = union_streams(
            orders.filter("order_id IS NOT NULL").select("order_id", "customer_id"),
            barcodes.filter("barcode IS NOT NULL").select("barcode", "seq", "order_id"),
        )
        return [self._each_batch(events, self._apply)]

    def read(self) -> DataFrame:
        return self.lists.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = batch_df.filter("is_order").select("order_id", "customer_id")
        new_claims, new_changes = run_concurrently(
            self.spark,
            # Materialize the orders, because every scan of the batch also reads its barcodes.
            lambda: self.claims.write(
                count_order_claims(materialize(orders)), batch_id
            ),
            lambda: self.moves.write(
                _compute_assignment_changes(
                    *self.sightings.record(batch_df.filter("NOT is_order"), batch_id)
                ),
                batch_id,
            ),
        )
        affected_orders = new_claims.select("order_id").union(
            new_changes.select("order_id")
        )

        changes = self.moves.lookup(affected_orders, before=batch_id).unionByName(
            new_changes
        )
        # Retractions are usually few. Materialize them so Spark knows their size and can avoid shuffling the changes.
        retracted = materialize(changes.filter("move < 0").select("barcode"))
        valid_df = join_on(
            changes.filter("move > 0"), retracted, ["barcode"], "left_anti", sized=True
        )
        barcodes = collect_ordered_lists(
            valid_df, ["order_id"], "barcode", ["seq"], "barcodes"
        )
        claim_rows = self.claims.lookup(affected_orders, before=batch_id).unionByName(
            new_claims
        )
        claims = aggregate_by(
            claim_rows,
            ["customer_id", "order_id"],
            F.sum("order_rows").alias("order_rows"),
        )
        order_lists = (
            skew_join(
                claims, barcodes, ["order_id"], "left", probe=claim_rows, sized=True
            )
            .withColumn("barcodes", repeat_barcodes_per_order_row())
            .select(
                "customer_id",
                "order_id",
                F.expr("if(barcodes IS NULL, 'waiting', 'ready')").alias("status"),
                F.coalesce(F.array_size("barcodes"), F.lit(0)).alias("tickets"),
                list_to_text("barcodes").alias("barcodes"),
            )
        )
        self.lists.write(order_lists, batch_id, as_partitioned=True)


def _compute_assignment_changes(
    current_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Assign a barcode to its order on the first occurrence (+1) and retract that assignment on the second (-1)."""
    sold_once = "copies = 1 AND order_id IS NOT NULL"
    assigned = join_on(
        current_df.filter(sold_once),
        history_df.select("barcode"),
        ["barcode"],
        "left_anti",
        sized=True,
    )
    retracted = history_df.filter(sold_once)
    return assigned.selectExpr("barcode", *_FIELDS, "1 AS move").union(
        retracted.selectExpr("barcode", *_FIELDS, "-1")
    )
