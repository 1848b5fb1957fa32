"""Streaming alerts for orders with no barcode issued within an hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygate.operators.joins import skew_join
from tallygate.plans.tickets import assigned_barcodes
from tallygate.sources.stored import KeyedTable
from tallygate.streaming.job import StreamJob, union_streams

_ORDER_COLUMNS = ("seq", "order_id", "customer_id", "ordered_at")
_STATUS_EXPR = """CASE WHEN first_issued_at IS NULL THEN 'missing'
                  WHEN first_issued_at - ordered_at > INTERVAL 1 HOUR THEN 'late'
                  ELSE 'cleared' END"""


class OverdueOrders(StreamJob):
    """Tracks order rows whose first barcode is still ``missing`` or was issued ``late``.

    Streaming state holds each order's earliest issue time. It can only decrease, so on-time rows stay on time
    and are not stored. Existing alerts are read only for orders where it changed, so a late-arriving barcode that
    was issued on time clears its alert.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        schema = (
            "order_id bigint, seq bigint, customer_id bigint, ordered_at timestamp_ntz, "
            "first_issued_at timestamp_ntz, status string"
        )
        self.alerts = KeyedTable(spark, f"{folder}/alerts", schema, ["seq"])

    def start(self, orders: DataFrame, barcodes: DataFrame) -> list[StreamingQuery]:
        events = union_streams(
            orders.filter("order_id IS NOT NULL AND ordered_at IS NOT NULL").select(
                *_ORDER_COLUMNS
            ),
            assigned_barcodes(barcodes).select("order_id", "issued_at").dropna(),
        )
        return [
            self._each_batch_with_totals(
                events,
                _aggregate_by_order(events).filter("order_rows > 0"),
                self._apply,
            )
        ]

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return the open alerts. If ``as_of`` (UTC) is given, include only orders placed over an hour before it."""
        alerts = (
            self.alerts.read()
            .filter("status != 'cleared'")
            .select(*_ORDER_COLUMNS, "first_issued_at", "status")
        )
        if as_of is None:
            return alerts
        return alerts.filter(
            F.lit(as_of.isoformat()).cast("timestamp_ntz")
            > F.expr("ordered_at + INTERVAL 1 HOUR")
        )

    def _apply(self, events: DataFrame, totals: DataFrame, batch_id: int) -> None:
        updates = totals.alias("total").join(
            _aggregate_by_order(events).alias("own"), ["order_id", "first_issued_at"]
        )
        affected_orders = updates.filter("total.order_rows > own.order_rows").select(
            "order_id"
        )
        open_alerts = self.alerts.lookup(affected_orders, before=batch_id).filter(
            "status != 'cleared'"
        )
        new_orders = events.filter("is_order").selectExpr(
            *_ORDER_COLUMNS, "false AS had_alert"
        )
        orders = open_alerts.selectExpr(*_ORDER_COLUMNS, "true AS had_alert").union(
            new_orders
        )

        orders_with_status = skew_join(orders, totals, ["order_id"]).withColumn(
            "status", F.expr(_STATUS_EXPR)
        )
        self.alerts.write(
            orders_with_status.filter("had_alert OR status != 'cleared'"), batch_id
        )


def _aggregate_by_order(events: DataFrame) -> DataFrame:
    first_issued_at = F.min("issued_at").alias("first_issued_at")
    return events.groupBy("order_id").agg(
        first_issued_at, F.count_if("is_order").alias("order_rows")
    )
