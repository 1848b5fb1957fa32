"""Rank the top customers by ticket count over a sliding weekly window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygate.functions.times import to_day
from tallygate.operators.joins import skew_join
from tallygate.operators.ordered import top_per_group
from tallygate.operators.sizing import aggregate_by, partition_by
from tallygate.plans.tickets import (
    assigned_barcodes,
    ranking_sort_keys,
    count_order_claims,
    count_tickets_per_order,
)
from tallygate.session import run_concurrently
from tallygate.sources.folders import materialize
from tallygate.sources.stored import AppendTable, KeyedTable
from tallygate.streaming.job import StreamJob, union_streams

_MIDNIGHT_EXPR = "day * 86400L AS midnight"


class WeeklyLeaderboard(StreamJob):
    """Maintain the ``top_n`` customers per sliding window of ``days`` days; a window starts at each midnight.

    Each micro-batch appends only newly matched sales: new orders joined with all barcodes so far (using stored
    counts), and earlier orders joined with new barcodes. Only windows containing a new sale are re-ranked.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        interval: str | None = None,
        top_n: int = 5,
        days: int = 7,
    ):
        super().__init__(spark, base_dir, interval)
        self.top_n, self.days = top_n, days
        self.claims = AppendTable(
            spark,
            f"{base_dir}/claims",
            "order_id bigint, customer_id bigint, day int, order_rows bigint",
        )
        self.tickets = AppendTable(
            spark, f"{base_dir}/tickets", "order_id bigint, tickets bigint"
        )
        # Lookups merge nearby keys into one range scan, so key each day by its midnight in epoch seconds.
        self.sales = AppendTable(
            spark,
            f"{base_dir}/sales",
            "midnight bigint, day int, customer_id bigint, sold bigint",
        )
        self.board = KeyedTable(
            spark,
            f"{base_dir}/board",
            "window_start date, place int, customer_id bigint, total_barcodes bigint",
            ["window_start", "place"],
        )

    def start(self, orders: DataFrame, barcodes: DataFrame) -> list[StreamingQuery]:
        valid_orders = orders.filter("order_id IS NOT NULL AND ordered_at IS NOT NULL")
        events = union_streams(
            valid_orders.select(
                "order_id",
                "customer_id",
                F.unix_date(to_day("ordered_at")).alias("day"),
            ),
            assigned_barcodes(barcodes).select("order_id", "barcode"),
        )
        return [self._each_batch(events, self._apply)]

    def read(self) -> DataFrame:
        return self.board.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.tickets.require_history(batch_id)
        orders = batch_df.filter("is_order").select("order_id", "customer_id", "day")
        claims, tickets = run_concurrently(
            self.spark,
            # Materialize the orders, because every scan of the batch also reads its barcodes.
            lambda: self.claims.write(
                count_order_claims(materialize(orders), by=["day"]), batch_id
            ),
            lambda: self.tickets.write(
                count_tickets_per_order(batch_df, probe=batch_df), batch_id
            ),
        )
        prior_claims = self.claims.lookup(tickets.select("order_id"), before=batch_id)
        prior_counts = self.tickets.lookup(claims.select("order_id"), before=batch_id)
        prior_tickets = aggregate_by(
            prior_counts, ["order_id"], F.sum("tickets").alias("tickets")
        )
        matched = skew_join(
            claims, tickets.unionByName(prior_tickets), ["order_id"], sized=True
        ).unionByName(skew_join(prior_claims, tickets, ["order_id"], sized=True))
        sold_expr = F.expr("sum(order_rows * tickets)").alias("sold")
        daily_sales = aggregate_by(
            matched,
            ["day", "customer_id"],
            sold_expr,
            probe=claims.unionByName(prior_claims),
        )
        new_sales = self.sales.write(
            daily_sales.selectExpr(_MIDNIGHT_EXPR, "*"), batch_id
        )
        self.board.write(self._rank_windows(new_sales, batch_id), batch_id)

    def _rank_windows(self, new_sales: DataFrame, batch_id: int) -> DataFrame:
        window_starts = materialize(
            self._in_windows(new_sales.select("day").distinct())
            .select("start")
            .distinct()
        )
        days = window_starts.select(
            F.explode(F.sequence("start", F.col("start") + self.days - 1)).alias("day")
        )
        # Shuffle by customer before exploding days into windows; each batch adds one row per customer and day.
        sales = self.sales.lookup(
            days.selectExpr(_MIDNIGHT_EXPR), batch_id
        ).unionByName(new_sales)
        totals = (
            self._in_windows(partition_by(sales, "customer_id", growth=self.days))
            .join(F.broadcast(window_starts), "start", "left_semi")
            .groupBy(
                F.date_from_unix_date("start").alias("window_start"), "customer_id"
            )
            .agg(F.sum("sold").alias("total_barcodes"))
        )
        return top_per_group(totals, ["window_start"], ranking_sort_keys(), self.top_n)

    def _in_windows(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "start", F.explode(F.sequence(F.col("day") - self.days + 1, "day"))
        )
