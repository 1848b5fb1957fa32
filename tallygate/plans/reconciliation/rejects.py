"""Storage for the rejected rows of all reconciliation runs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.text import row_to_text
from tallygate.sources.folders import format_partition_name, publish

# Fields of the reject record for each validation rule, in serialization order.
DUPLICATE_FIELDS = ("barcode", "order_id")
NO_BARCODE_FIELDS = ("order_id", "customer_id", "barcode")

_SCHEMA = "record string, extra_fields string, rejected_at timestamp, run_id string, rule string"


def build_reject_records(
    duplicates: DataFrame, orders_without_barcodes: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Union both kinds of rejects, selecting the ``keep`` columns followed by ``rule`` and ``record``."""
    return duplicates.select(
        *keep, "rule", row_to_text(DUPLICATE_FIELDS).alias("record")
    ).union(
        orders_without_barcodes.select(*keep, "rule", row_to_text(NO_BARCODE_FIELDS))
    )


@dataclass(frozen=True)
class RejectTable:
    """Parquet table of rejects, partitioned by ``run_id`` and ``rule`` to allow partition pruning on either.

    If a rejected CSV line has columns beyond those in ``record``, they are stored in ``extra_fields``.
    """

    spark: SparkSession
    path: str

    def add_run(self, rejects: DataFrame, run_id: str, run_at: datetime) -> DataFrame:
        """Write a run's rejects and read them back. An existing ``run_id`` partition is left unchanged."""
        writer = rejects.withColumn("rejected_at", F.lit(run_at)).write.partitionBy(
            "rule"
        )
        partition_path = f"{self.path}/{format_partition_name('run_id', run_id)}"
        publish(self.spark, partition_path, writer.parquet)
        return (
            self.spark.read.schema(_SCHEMA)
            .option("basePath", self.path)
            .parquet(partition_path)
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)
