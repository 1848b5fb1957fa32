"""Streaming detection of customers who place many orders in quick succession."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygate.operators.joins import skew_join
from tallygate.sources.folders import materialize
from tallygate.sources.stored import AppendTable, KeyedTable
from tallygate.streaming.job import StreamJob

_ORDER_SCHEMA = (
    "order_id bigint, customer_id bigint, ordered_at timestamp_ntz, slot timestamp_ntz"
)
_BURST_COLUMNS = ("customer_id", "first_ordered_at", "last_ordered_at", "order_count")


class OrderBursts(StreamJob):
    """Detects sessions (``runs``) of at least ``min_orders`` orders, each within ``gap_minutes`` of the previous one.

    ``session_window`` needs a watermark to emit, and an exact distinct order count would hold a whole session in
    one state row. Instead, time is bucketed into slots as long as the gap, so all of a customer's rows in a slot
    belong to one session, and each batch's slots are merged with the stored sessions for the same days.

    An updated session reuses the count of the largest stored session it contains (its base) and adds the orders not
    in that base. A session's rows are re-read only when it is merged into a larger one, never when it is just extended.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        gap_minutes: int = 10,
        min_orders: int = 3,
    ):
        super().__init__(spark, folder, interval)
        self.gap_minutes = gap_minutes
        self.min_orders = min_orders
        self._gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
        self.orders = AppendTable(spark, f"{folder}/orders", _ORDER_SCHEMA)
        self.orders_by_day = AppendTable(
            spark, f"{folder}/orders_by_day", f"customer_day bigint, {_ORDER_SCHEMA}"
        )
        # One row per session and day. A session merged into an earlier-starting one is tombstoned with a count of 0.
        self.runs = KeyedTable(
            spark,
            f"{folder}/runs",
            "customer_day bigint, customer_id bigint, first_ordered_at timestamp_ntz, last_ordered_at timestamp_ntz, "
            "order_count bigint",
            ["customer_day", "customer_id", "first_ordered_at"],
        )

    def start(self, orders: DataFrame) -> list[StreamingQuery]:
        return [
            self._each_batch(
                orders.select("customer_id", "order_id", "ordered_at").dropna(),
                self._apply,
            )
        ]

    def read(self) -> DataFrame:
        sessions = self.runs.read().filter(
            F.col("customer_day") == _customer_day_key(F.col("first_ordered_at"))
        )
        return sessions.filter(F.col("order_count") >= self.min_orders).select(
            *_BURST_COLUMNS
        )

    def _slot(self, column: str) -> Column:
        return F.window(column, f"{self.gap_minutes} minutes").start

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        orders = self.orders.write(
            batch_df.withColumn("slot", self._slot("ordered_at")), batch_id
        )
        self.orders_by_day.write(
            orders.withColumn("customer_day", _customer_day_key(F.col("ordered_at"))),
            batch_id,
        )
        spans = materialize(self._parts_of_grown_runs(orders, batch_id))
        tombstones = spans.filter(
            "slot IS NULL AND first_ordered_at > run.first"
        ).withColumn("order_count", F.lit(0))
        updates = self._recounted(spans, orders, batch_id).union(
            tombstones.select(*_BURST_COLUMNS)
        )
        self.runs.write(
            _explode_customer_days(
                updates, F.col("first_ordered_at"), F.col("last_ordered_at")
            ),
            batch_id,
        )

    def _parts_of_grown_runs(self, new_orders: DataFrame, batch_id: int) -> DataFrame:
        """Return new slots and the stored sessions (null ``slot``) they merge with, tagged with the merged ``run``."""
        new_spans = new_orders.groupBy("customer_id", "slot").agg(
            F.min("ordered_at").alias("first_ordered_at"),
            F.max("ordered_at").alias("last_ordered_at"),
        )
        day_keys = _explode_customer_days(
            new_orders, F.col("ordered_at") - self._gap, F.col("ordered_at") + self._gap
        )
        stored_sessions = self.runs.lookup(
            day_keys.select("customer_day"), before=batch_id
        ).filter("order_count > 0")
        spans = new_spans.unionByName(
            stored_sessions.select(*_BURST_COLUMNS).distinct(), allowMissingColumns=True
        )

        customer_window = Window.partitionBy("customer_id").orderBy(
            "first_ordered_at", "slot"
        )
        previous_max_end = F.max("last_ordered_at").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_window = Window.partitionBy("customer_id", "run_no")
        stored_span = F.when(
            F.isnull("slot"),
            F.struct("order_count", "first_ordered_at", "last_ordered_at"),
        )
        session = F.struct(
            F.min("first_ordered_at").over(session_window).alias("first"),
            F.max("last_ordered_at").over(session_window).alias("last"),
            F.max(stored_span).over(session_window).alias("base"),
        )
        return (
            spans.withColumn(
                "is_opener", F.col("first_ordered_at") > previous_max_end + self._gap
            )
            .withColumn("run_no", F.count_if("is_opener").over(customer_window))
            .select(
                *spans.columns,
                session.alias("run"),
                F.count("slot").over(session_window).alias("new_slots"),
            )
            .filter("new_slots > 0")
        )

    def _recounted(
        self, spans: DataFrame, new_orders: DataFrame, batch_id: int
    ) -> DataFrame:
        non_base = spans.filter(
            "slot IS NULL AND first_ordered_at != run.base.first_ordered_at"
        )
        day_keys = _explode_customer_days(
            non_base, F.col("first_ordered_at"), F.col("last_ordered_at")
        ).select("customer_day")
        non_base_slots = non_base.withColumn(
            "slot", self._slot("first_ordered_at")
        ).withColumn(
            "slot", F.explode(F.sequence("slot", "last_ordered_at", self._gap))
        )
        candidates = _join_orders_to_slots(new_orders, spans).union(
            _join_orders_to_slots(
                self.orders_by_day.lookup(day_keys, before=batch_id), non_base_slots
            )
        )
        candidates = materialize(candidates.distinct())

        # A slot belongs to one stored session, so any of its timestamps shows whether its rows are in the base.
        history_df = self.orders.lookup(candidates.select("order_id"), before=batch_id)
        history_df = history_df.groupBy("customer_id", "order_id", "slot").agg(
            F.min("ordered_at").alias("at")
        )
        history_df = history_df.groupBy("customer_id", "order_id").agg(
            F.collect_list("at").alias("times")
        )
        is_new = "exists(times, at -> at BETWEEN run.base.first_ordered_at AND run.base.last_ordered_at) IS NOT true"
        joined_df = candidates.join(history_df, ["customer_id", "order_id"], "left")
        sessions = joined_df.groupBy("customer_id", "run").agg(
            F.count_if(F.expr(is_new)).alias("added")
        )
        order_count = "coalesce(run.base.order_count, 0) + added"
        return sessions.selectExpr(
            "customer_id", "run.first", "run.last", order_count
        ).toDF(*_BURST_COLUMNS)


def _join_orders_to_slots(orders: DataFrame, slots: DataFrame) -> DataFrame:
    joined_df = skew_join(
        orders, slots.select("customer_id", "slot", "run"), ["customer_id", "slot"]
    )
    return joined_df.select("customer_id", "run", "order_id")


def _customer_day_key(timestamp: Column) -> Column:
    """Pack the epoch day and the low 32 bits of the customer ID into one lookup key, with the day in the high bits."""
    epoch_day = F.unix_date(timestamp.cast("date")).cast("bigint")
    return F.shiftleft(epoch_day, 32) + F.col("customer_id").bitwiseAND(0xFFFFFFFF)


def _explode_customer_days(df: DataFrame, start: Column, end: Column) -> DataFrame:
    exploded_df = df.withColumn(
        "day", F.explode(F.sequence(start.cast("date"), end.cast("date")))
    )
    return exploded_df.withColumn("customer_day", _customer_day_key(F.col("day"))).drop(
        "day"
    )
