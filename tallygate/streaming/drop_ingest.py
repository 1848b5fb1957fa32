"""Streaming ingestion of delivered CSV file pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygate.functions.csv_text import normalize_text
from tallygate.sources.drops import extract_file_texts, split_lines
from tallygate.sources.stored import KeyedTable
from tallygate.streaming.job import StreamJob

_LINES_SCHEMA = "delivery string, dataset string, file_name string, line_no bigint, line_text string"


class DropIngest(StreamJob):
    """Deduplicates deliveries by content, regardless of file name, and stores their lines once.

    ``delivery`` is a hash of both files' contents. Streaming state holds hashes and counts, never file contents.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        schema = (
            "delivery string, drop_id bigint, first_delivered_at timestamp_ntz, last_delivered_at timestamp_ntz, "
            "copies bigint, barcode_lines bigint, order_lines bigint"
        )
        self.register = KeyedTable(spark, f"{folder}/register", schema, ["delivery"])

    def start(self, drops: DataFrame) -> list[StreamingQuery]:
        digests = (
            F.coalesce(F.sha2(name, 256), F.lit("missing"))
            for name in ("barcodes_csv", "orders_csv")
        )
        drops = drops.withColumn("delivery", F.sha2(F.concat_ws("/", *digests), 256))
        return [
            self._each_batch(
                _aggregate_deliveries(drops), self.register.write, mode="update"
            ),
            self._append_to(self._new_lines(drops), "lines"),
        ]

    def read(self) -> DataFrame:
        return self.register.read().drop("delivery")

    def lines(self) -> DataFrame:
        """Return the non-empty lines of all deliveries, including headers."""
        return self.spark.read.schema(_LINES_SCHEMA).parquet(f"{self.folder}/lines")

    def _new_lines(self, drops: DataFrame) -> DataFrame:
        # Streams deduplicate only after the shuffle, so use a salted key first to limit skew from mass redeliveries.
        salt = F.pmod(
            F.xxhash64("drop_id"),
            F.lit(int(self.spark.conf.get("spark.sql.shuffle.partitions"))),
        )
        unique_drops = (
            drops.withColumn("salt", salt)
            .dropDuplicates(["delivery", "salt"])
            .dropDuplicates(["delivery"])
        )
        lines = split_lines(
            extract_file_texts(unique_drops, keep=["delivery"]), ["delivery", "dataset"]
        )
        return lines.filter("line_text != ''")


def _aggregate_deliveries(drops: DataFrame) -> DataFrame:
    deliveries = drops.groupBy("delivery").agg(
        F.min(
            F.struct(F.col("delivered_at").alias("first_delivered_at"), "drop_id")
        ).alias("earliest"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.count("*").alias("copies"),
        F.max(_count_data_lines("barcodes_csv")).alias("barcode_lines"),
        F.max(_count_data_lines("orders_csv")).alias("order_lines"),
    )
    return deliveries.select("*", "earliest.*")


def _count_data_lines(column: str) -> Column:
    lines = F.array_remove(F.split(normalize_text(F.col(column)), "\n"), "")
    return F.when(F.isnotnull(column), F.greatest(F.size(lines) - 1, F.lit(0))).cast(
        "bigint"
    )
