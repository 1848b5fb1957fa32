"""Streaming alerts for duplicate barcodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallygate.functions.times import from_epoch_micros, to_epoch_micros
from tallygate.operators.joins import join_on, salted_join
from tallygate.operators.skew import detect_hot_keys_from_counts
from tallygate.sources.folders import materialize
from tallygate.sources.stored import KeyedTable
from tallygate.streaming.job import StreamJob
from tallygate.streaming.sightings import BarcodeOccurrences

_FIELDS = ("seq", "order_id", "received_micros")


class DuplicateAlerts(StreamJob):
    """Maintains one alert per duplicate barcode with its two earliest rows, however far apart they arrived.

    A table sorted by barcode identifies each batch's duplicates and supplies the original row of newly duplicated
    barcodes. An existing alert is read only when its barcode occurs again.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        super().__init__(spark, folder, interval)
        self.sightings = BarcodeOccurrences(spark, f"{folder}/sightings", _FIELDS)
        row_type = "struct<seq: bigint, order_id: bigint, received_micros: bigint>"
        schema = f"barcode bigint, copies bigint, first {row_type}, second {row_type}"
        self.alerts = KeyedTable(spark, f"{folder}/alerts", schema, ["barcode"])

    def start(self, barcodes: DataFrame) -> list[StreamingQuery]:
        events = barcodes.filter("barcode IS NOT NULL").withColumn(
            "received_micros", to_epoch_micros("received_at")
        )
        return [self._each_batch(events.select("barcode", *_FIELDS), self._apply)]

    def read(self) -> DataFrame:
        detected_at = from_epoch_micros(
            F.greatest("first.received_micros", "second.received_micros")
        )
        return (
            self.alerts.read()
            .withColumn("detected_at", detected_at)
            .selectExpr(
                "barcode",
                "copies",
                "first.seq AS first_seq",
                "second.seq AS second_seq",
                "first.order_id AS first_order_id",
                "second.order_id AS second_order_id",
                "detected_at",
            )
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        duplicates = materialize(
            _find_duplicates(*self.sightings.record(batch_df, batch_id))
        )
        hot_keys = detect_hot_keys_from_counts(
            batch_df, duplicates, ["barcode"], "copies"
        )
        batch_df = salted_join(
            batch_df,
            duplicates.select("barcode"),
            ["barcode"],
            hot_keys,
            "left_semi",
            sized=True,
        )
        existing_alerts = self.alerts.lookup(
            duplicates.filter("earlier_copies > 1").select("barcode"), before=batch_id
        )
        candidates = materialize(
            batch_df.unionByName(
                duplicates.filter("earlier_copies = 1").select(*batch_df.columns)
            ).unionByName(
                existing_alerts.select("barcode", F.inline(F.array("first", "second")))
            )
        )
        first_rows = candidates.groupBy("barcode").agg(
            _earliest_row_struct().alias("first")
        )
        first_rows = first_rows.join(duplicates.select("barcode", "copies"), "barcode")
        later_rows = salted_join(candidates, first_rows, ["barcode"], hot_keys).filter(
            "seq > first.seq"
        )
        self.alerts.write(
            later_rows.groupBy(*first_rows.columns).agg(
                _earliest_row_struct().alias("second")
            ),
            batch_id,
        )


def _find_duplicates(current_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return a batch's duplicate barcodes with total ``copies``, ``earlier_copies`` and their historical fields."""
    history_df = history_df.withColumnRenamed("copies", "earlier_copies")
    joined_df = join_on(
        current_df.select("barcode", "copies"),
        history_df,
        ["barcode"],
        "left",
        sized=True,
    )
    return joined_df.withColumn(
        "copies", F.expr("copies + coalesce(earlier_copies, 0)")
    ).filter("copies > 1")


def _earliest_row_struct() -> Column:
    return F.struct(*(F.min_by(name, "seq").alias(name) for name in _FIELDS))
