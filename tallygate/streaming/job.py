"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallygate.sources.folders import materialize, workspace


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in one ``folder``.

    With a trigger ``interval`` such as ``"1 minute"`` it runs until stopped; otherwise it processes the available
    data and exits. On restart, Spark replays the unfinished batch with the same rows and batch ID. Jobs write
    each table under that ID and read only earlier batches, which gives exactly-once semantics.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self.interval = interval

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start or resume the job's queries."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    def run(self, *streams: DataFrame) -> DataFrame:
        """Start the job, wait for it to terminate and return the result."""
        queries = self.start(*streams)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _launch(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )

    def _each_batch(
        self,
        stream: DataFrame,
        batch_fn: Callable[[DataFrame, int], object],
        mode: str = "append",
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with workspace(self.spark):
                batch_fn(batch_df, batch_id)

        return self._launch(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch), "batches"
        )

    def _each_batch_with_totals(
        self,
        stream: DataFrame,
        totals: DataFrame,
        batch_fn: Callable[[DataFrame, DataFrame, int], object],
    ) -> StreamingQuery:
        """Call ``batch_fn`` with each batch of ``stream`` and the rows it updates in the ``totals`` aggregation.

        This lets a batch get per-key history from Spark's state store instead of scanning a table.
        """

        def split_and_process(batch_df: DataFrame, batch_id: int) -> None:
            # Each file contains only one part, so filtering on the other part skips the file.
            materialized_df = materialize(batch_df)
            batch_fn(
                *(
                    materialized_df.filter(F.col("part") == part).select(f"{part}.*")
                    for part in parts
                ),
                batch_id,
            )

        parts = {"new": stream, "total": totals}
        new_df, total_df = (
            df.select(F.lit(tag).alias("part"), F.struct("*").alias(tag))
            for tag, df in parts.items()
        )
        return self._each_batch(
            new_df.unionByName(total_df, allowMissingColumns=True),
            split_and_process,
            "update",
        )

    def _append_to(self, stream: DataFrame, table: str) -> StreamingQuery:
        return self._launch(
            stream.writeStream.format("parquet").option(
                "path", f"{self.folder}/{table}"
            ),
            table,
        )


def union_streams(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Union both streams, tagged with ``is_order``, so that a single checkpoint tracks the progress of both."""
    return orders.withColumn("is_order", F.lit(True)).unionByName(
        barcodes.withColumn("is_order", F.lit(False)), allowMissingColumns=True
    )
