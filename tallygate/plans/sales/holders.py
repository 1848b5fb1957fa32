"""Lookup table that maps a scanned barcode to its ticket holder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.operators.joins import skew_join
from tallygate.operators.ordered import with_window_columns, group_sum, long_row_number
from tallygate.operators.validation import filter_valid_keys
from tallygate.plans.tickets import assigned_barcodes, filter_valid_barcodes
from tallygate.sources.folders import exists, list_folder_numbers
from tallygate.sources.stored import get_latest_version_path, publish_version

_SCHEMA = "barcode bigint, order_id bigint, customer_id bigint, customer_name string, ticket_no bigint, order_tickets bigint"


def build_ticket_holders(
    barcodes: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each valid barcode with its holder and ticket number within the order, excluding duplicated orders."""
    probe = assigned_barcodes(barcodes)
    tickets = assigned_barcodes(filter_valid_barcodes(barcodes)).select(
        "seq", "barcode", "order_id"
    )
    numbered_tickets = with_window_columns(
        tickets,
        ["order_id"],
        ["seq"],
        probe,
        ticket_no=long_row_number(),
        order_tickets=group_sum(F.lit(1)),
    )
    valid_orders = filter_valid_keys(
        orders.select("order_id", "customer_id"), "order_id"
    )
    enriched_orders = skew_join(
        valid_orders, customers, ["customer_id"], "left", probe=orders
    )
    return skew_join(
        numbered_tickets, enriched_orders, ["order_id"], probe=probe
    ).select(
        "barcode",
        "order_id",
        "customer_id",
        "customer_name",
        "ticket_no",
        "order_tickets",
    )


@dataclass(frozen=True)
class HolderTable:
    """Ticket holders, hash-partitioned and sorted by barcode so a lookup reads a few Parquet pages of one bucket."""

    spark: SparkSession
    folder: str

    def publish(self, holders: DataFrame, num_buckets: int | None = None) -> None:
        """Write a new version. ``num_buckets`` defaults to the number of shuffle partitions."""
        num_buckets = num_buckets or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        bucketed = (
            holders.withColumn("bucket", _hash_bucket(F.col("barcode"), num_buckets))
            .repartitionById(num_buckets, "bucket")
            .sortWithinPartitions("bucket", "barcode")
        )
        writer = bucketed.write.partitionBy("bucket")
        publish_version(
            self.spark,
            self.folder,
            lambda path: writer.parquet(f"{path}/buckets={num_buckets}"),
        )

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(_SCHEMA)
        return reader.parquet(
            get_latest_version_path(self.spark, self.folder), recursiveFileLookup=True
        )

    def lookup(self, barcode: int) -> DataFrame:
        """Return the barcode's row, or an empty DataFrame. Only the matching bucket is listed and read."""
        version_path = get_latest_version_path(self.spark, self.folder)
        (num_buckets,) = list_folder_numbers(self.spark, version_path, "buckets")
        lookup_key = F.lit(barcode).cast("bigint")
        (bucket,) = (
            self.spark.range(1).select(_hash_bucket(lookup_key, num_buckets)).first()
        )
        path = f"{version_path}/buckets={num_buckets}/bucket={bucket}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], _SCHEMA)
        return (
            self.spark.read.schema(_SCHEMA)
            .parquet(path)
            .filter(F.col("barcode") == lookup_key)
        )


def _hash_bucket(barcode: Column, num_buckets: int) -> Column:
    return F.pmod(F.hash(barcode), F.lit(num_buckets))
