"""Streaming counts of sold and unused barcodes by hour of issue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygate.sources.stored import KeyedTable
from tallygate.sources.tables import BARCODES
from tallygate.streaming.job import StreamJob

_IS_LATE = "received_at - issued_at > INTERVAL 24 HOURS"


class HourlyCounts(StreamJob):
    """Counts barcodes per hour and quarantines rows that arrive over a day late or have no issue time.

    Lateness is computed from each row's issue and receipt timestamps, because a watermark would depend on
    arrival order. The state holds one row per hourly window.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        schema = "hour_start timestamp_ntz, sold_rows bigint, unused_rows bigint, late_rows bigint"
        self.counts = KeyedTable(spark, f"{folder}/counts", schema, ["hour_start"])

    def start(self, barcodes: DataFrame) -> list[StreamingQuery]:
        counts = (
            barcodes.filter("issued_at IS NOT NULL")
            .withColumn("is_late", F.expr(_IS_LATE))
            .groupBy(F.window("issued_at", "1 hour"))
            .agg(
                F.expr("count_if(NOT is_late AND order_id IS NOT NULL)").alias(
                    "sold_rows"
                ),
                F.expr("count_if(NOT is_late AND order_id IS NULL)").alias(
                    "unused_rows"
                ),
                F.count_if("is_late").alias("late_rows"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )
        reason = F.when(F.isnull("issued_at"), "no_issue_time").when(
            F.expr(_IS_LATE), "late"
        )
        quarantined = barcodes.withColumn("reason", reason).filter("reason IS NOT NULL")
        return [
            self._each_batch(counts, self.counts.write, mode="update"),
            self._append_to(quarantined, "set_aside"),
        ]

    def read(self) -> DataFrame:
        return self.counts.read()

    def set_aside(self) -> DataFrame:
        return self.spark.read.schema(f"{BARCODES.schema}, reason string").parquet(
            f"{self.folder}/set_aside"
        )
