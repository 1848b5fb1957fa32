"""Persisted barcode and order tables that corrections are upserted into."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.errors import StorageError
from tallygate.operators.changes import to_initial_changes, get_latest_changes
from tallygate.operators.validation import drop_null_rows, null_rows, filter_valid_keys
from tallygate.sources.stored import KeyedTable

INITIAL_BATCH = 0


class UpsertTable:
    """A table that maps ``key`` to ``value`` and tracks the latest change applied to each key.

    A merge writes only the keys whose latest change is new. Deleted keys are kept as tombstones, so that a
    late-arriving older change cannot restore them. Merges are therefore idempotent, and the result does not
    depend on how the feed is batched or the order in which batches arrive.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, value: str):
        self.key, self.value = key, value
        schema = f"{key} bigint, {value} bigint, is_deleted boolean, changed_at timestamp_ntz, change_id bigint"
        self.rows = KeyedTable(spark, f"{path}/rows", schema, [key])
        self.quarantine = KeyedTable(
            spark, f"{path}/quarantine", f"{schema}, reason string", ["change_id"]
        )

    def start(self, snapshot: DataFrame) -> None:
        """Load the snapshot rows with a unique, non-null key, unless already initialized."""
        valid_df = filter_valid_keys(
            snapshot.select(self.key, self.value), self.key, ranged=True
        )
        self.rows.write(
            to_initial_changes(valid_df), INITIAL_BATCH, as_partitioned=True
        )

    def merge(self, changes: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert changes, quarantine those with a null key, and return the applied changes."""
        return self.replace(changes, batch_id)[1]

    def replace(
        self, changes: DataFrame, batch_id: int | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Like :meth:`merge`, but return both the superseded rows and the applied changes."""
        if not self.rows.batches():
            raise StorageError(
                f"{self.rows.path} must be started before changes are merged into it."
            )
        batch_id = self.rows.next_batch() if batch_id is None else batch_id
        null_key_changes = (
            null_rows(changes, self.key)
            .distinct()
            .withColumn("reason", F.lit(f"null {self.key}"))
        )
        self.quarantine.write(null_key_changes, self.quarantine.next_batch())

        incoming = drop_null_rows(changes, self.key)
        existing = self.rows.lookup(incoming.select(self.key), before=batch_id)
        # A stored change takes precedence over an incoming duplicate, because true sorts after false.
        candidates = incoming.withColumn("is_stored", F.lit(False)).unionByName(
            existing.withColumn("is_stored", F.lit(True))
        )
        applied = self.rows.write(
            get_latest_changes(candidates, self.key).filter("NOT is_stored"), batch_id
        )
        return existing.join(applied, self.key, "left_semi"), applied

    def current(self, before: int | None = None) -> DataFrame:
        """Return the non-deleted keys with their value and ``last_change_id``."""
        active_df = self.rows.read(before).filter("NOT is_deleted")
        return active_df.select(
            self.key, self.value, F.col("change_id").alias("last_change_id")
        )

    def changed_since(self, batch_id: int) -> DataFrame:
        """Return all changes applied in ``batch_id`` or later."""
        return self.rows.read_batches(
            [stored_id for stored_id in self.rows.batches() if stored_id >= batch_id]
        )


def barcode_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, "barcode", "order_id")


def order_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(spark, path, "order_id", "customer_id")
