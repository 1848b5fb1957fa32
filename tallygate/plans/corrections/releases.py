"""Keep tickets in sync with order transfers, cancellations and restorations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.joins import skew_join
from tallygate.plans.corrections.tables import INITIAL_BATCH, order_table
from tallygate.plans.tickets import filter_valid_barcodes
from tallygate.sources.stored import KeyedTable


class TicketStore:
    """A persisted order table and a barcode table that is kept in sync with it.

    A released ticket retains its original order in ``issued_to``, so it is reassigned if that order is restored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.orders = order_table(spark, f"{path}/orders")
        self.tickets = KeyedTable(
            spark,
            f"{path}/barcodes",
            "issued_to bigint, barcode bigint, status string, order_id bigint, customer_id bigint, "
            "released_from bigint",
            ["barcode"],
        )

    def start(self, orders: DataFrame, barcodes: DataFrame) -> None:
        """Load the valid rows of both exports, unless already initialized."""
        self.orders.start(orders)
        tickets = barcodes.select("barcode", "order_id")
        states = _compute_ticket_states(
            filter_valid_barcodes(tickets),
            self.orders.rows.read(INITIAL_BATCH + 1),
            probe=tickets,
        )
        self.tickets.write(states, INITIAL_BATCH)

    def merge(self, order_changes: DataFrame) -> None:
        """Apply order corrections, then rewrite the tickets of all orders changed since the last ticket write.

        This includes orders from an earlier call that was interrupted between the two steps.
        """
        batch_id = self.orders.rows.next_batch()
        self.orders.merge(order_changes, batch_id)
        changed_ids = self.orders.changed_since(self.tickets.next_batch()).select(
            "order_id"
        )
        affected = self.tickets.lookup(changed_ids.toDF("issued_to")).selectExpr(
            "barcode", "issued_to AS order_id"
        )
        self.tickets.write(
            _compute_ticket_states(affected, self.orders.rows.lookup(changed_ids)),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.tickets.read().drop("issued_to")


def _compute_ticket_states(
    tickets: DataFrame, orders: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    return skew_join(tickets, orders, ["order_id"], "left", probe=probe).selectExpr(
        "barcode",
        """CASE WHEN order_id IS NULL THEN 'unused'
                WHEN is_deleted THEN 'released'
                WHEN NOT is_deleted THEN 'sold'
                ELSE 'unknown_order' END AS status""",
        "if(is_deleted, NULL, order_id) AS order_id",
        "if(is_deleted, NULL, customer_id) AS customer_id",
        "if(is_deleted, order_id, NULL) AS released_from",
        "order_id AS issued_to",
    )
