"""Occurrence tracking for every barcode in a stream: its count and, while it is unique, its row.

Barcodes can never expire, and Spark's default state store would hold them all in executor memory. They are
stored in a table sorted by barcode instead, so each batch reads only the Parquet pages around its own barcodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.operators.sizing import aggregate_by
from tallygate.sources.stored import AppendTable


class BarcodeOccurrences:
    """Per-batch barcode counts (``copies``). When the count is 1, the integer ``fields`` hold that row's values."""

    def __init__(self, spark: SparkSession, path: str, fields: Sequence[str]):
        self.fields = fields
        self.table = AppendTable(
            spark,
            path,
            ", ".join(f"{name} bigint" for name in ("barcode", "copies", *fields)),
        )

    def record(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Write a batch's per-barcode counts. Return them and the totals for those barcodes from earlier batches."""
        self.table.require_history(batch_id)
        counts = self.table.write(
            self._per_barcode(df, F.count("*"), ranged=True),
            batch_id,
            as_partitioned=True,
        )
        return counts, self._per_barcode(
            self.table.lookup(counts.select("barcode"), before=batch_id),
            F.sum("copies"),
        )

    def _per_barcode(
        self, df: DataFrame, count_expr: Column, ranged: bool = False
    ) -> DataFrame:
        field_aggs = (F.min(name).alias(name) for name in self.fields)
        return aggregate_by(
            df, ["barcode"], count_expr.alias("copies"), *field_aggs, ranged=ranged
        )
