"""Published order lists, updated incrementally from the barcode and order change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.functions.text import list_to_text
from tallygate.operators.joins import join_on
from tallygate.operators.ordered import collect_ordered_lists
from tallygate.operators.validation import drop_null_rows
from tallygate.plans.corrections.tables import INITIAL_BATCH, barcode_table, order_table
from tallygate.session import run_concurrently
from tallygate.sources.folders import materialize, workspace
from tallygate.sources.stored import KeyedTable


class PublishedLists:
    """A materialized view of each order's numerically sorted barcodes, stored with its two source tables.

    A refresh recomputes only the affected orders and writes only the lists that changed. A removed list is
    stored as a tombstone with null barcodes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.barcodes = barcode_table(spark, f"{path}/barcodes")
        self.orders = order_table(spark, f"{path}/orders")
        schema = "order_id bigint, customer_id bigint, barcodes string"
        self.lists = KeyedTable(spark, f"{path}/lists", schema, ["order_id"])

    def start(self, orders: DataFrame, barcodes: DataFrame) -> None:
        """Load the valid rows of both exports and build their lists, unless already initialized."""
        run_concurrently(
            self.spark,
            lambda: self.barcodes.start(barcodes),
            lambda: self.orders.start(orders),
        )
        if not self.lists.batches():
            with workspace(self.spark):
                self.lists.write(
                    _build_order_lists(self.orders.current(), self.barcodes.current()),
                    INITIAL_BATCH,
                )

    def refresh(
        self, order_changes: DataFrame, barcode_changes: DataFrame
    ) -> DataFrame:
        """Merge both change feeds and return the :meth:`differences`. Also completes any interrupted refresh."""
        pending_id = self.lists.next_batch()
        batch_id = max(
            pending_id, self.barcodes.rows.next_batch(), self.orders.rows.next_batch()
        )
        with workspace(self.spark) as persist:
            (replaced, _), _ = run_concurrently(
                self.spark,
                lambda: self.barcodes.replace(barcode_changes, batch_id),
                lambda: self.orders.merge(order_changes, batch_id),
            )
            affected_ids = materialize(
                self._orders_touched_since(
                    pending_id, replaced if pending_id == batch_id else None
                )
            )
            barcodes = (
                self.barcodes.rows.search(affected_ids)
                .filter("NOT is_deleted")
                .select("barcode", "order_id")
            )
            new_lists = _build_order_lists(
                self.orders.rows.lookup(affected_ids).filter("NOT is_deleted"),
                materialize(barcodes),
            )
            is_unchanged = (
                "old_customer_id <=> new_customer_id AND old_barcodes <=> new_barcodes"
            )
            diff_df = persist(
                _join_old_and_new(self.lists.lookup(affected_ids), new_lists).filter(
                    f"NOT ({is_unchanged})"
                )
            )
            self.lists.write(
                diff_df.selectExpr(
                    "order_id",
                    "new_customer_id AS customer_id",
                    "new_barcodes AS barcodes",
                ),
                batch_id,
            )
        return _with_change_kind(diff_df)

    def differences(self, batch_id: int) -> DataFrame:
        """Return the lists added, removed or changed in the given batch, which need to be republished."""
        new_lists = self.lists.read_batches([batch_id])
        return _with_change_kind(
            _join_old_and_new(
                self.lists.lookup(new_lists.select("order_id"), before=batch_id),
                new_lists,
            )
        )

    def read(self) -> DataFrame:
        return drop_null_rows(self.lists.read(), "barcodes")

    def _orders_touched_since(
        self, batch_id: int, old_barcodes: DataFrame | None
    ) -> DataFrame:
        """Return the IDs of orders that changed, or gained or lost a barcode, in ``batch_id`` or later.

        ``old_barcodes`` holds the barcode rows superseded since then. They are looked up if it is ``None``.
        """
        new_barcodes = self.barcodes.changed_since(batch_id)
        if old_barcodes is None:
            old_barcodes = self.barcodes.rows.lookup(
                new_barcodes.select("barcode"), before=batch_id
            )
        orders = self.orders.changed_since(batch_id).select("order_id")
        return (
            orders.union(new_barcodes.select("order_id"))
            .union(old_barcodes.select("order_id"))
            .dropna()
            .distinct()
        )


def _build_order_lists(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    barcode_lists = collect_ordered_lists(
        drop_null_rows(barcodes, "order_id"), ["order_id"], "barcode", [], "barcodes"
    )
    joined = join_on(barcode_lists, orders, ["order_id"], sized=True)
    return joined.select(
        "order_id", "customer_id", list_to_text("barcodes").alias("barcodes")
    )


def _with_change_kind(diff_df: DataFrame) -> DataFrame:
    return diff_df.selectExpr(
        "order_id",
        """CASE WHEN old_barcodes IS NULL THEN 'added'
                WHEN new_barcodes IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind""",
        "old_customer_id",
        "new_customer_id",
        "old_barcodes",
        "new_barcodes",
    )


def _join_old_and_new(old_lists: DataFrame, new_lists: DataFrame) -> DataFrame:
    old_lists = old_lists.selectExpr(
        "order_id", "customer_id AS old_customer_id", "barcodes AS old_barcodes"
    )
    new_lists = new_lists.selectExpr(
        "order_id", "customer_id AS new_customer_id", "barcodes AS new_barcodes"
    )
    return old_lists.join(new_lists, "order_id", "full")
