"""Parquet outputs that persist between job runs.

Each output is a folder of numbered subfolders. Subfolders are published atomically and are immutable, so an
interrupted job leaves no partial output, and writing the same number again is a no-op.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from tallygate.errors import StorageError
from tallygate.functions.columns import with_columns_no_pushdown
from tallygate.operators.joins import join_on, skew_join
from tallygate.operators.ranges import build_range_filters
from tallygate.operators.sizing import partition_by
from tallygate.operators.skew import has_only_small_sources, source_bytes
from tallygate.sources.folders import list_folder_numbers, materialize, publish

# Lookups read whole pages, so use a page size well below Parquet's default of 20,000 rows.
_PAGE_ROWS = 512


def publish_version(
    spark: SparkSession, folder: str, write: Callable[[str], None]
) -> str:
    """Publish a complete new version of an output and return its path. Readers of older versions are unaffected."""
    version_path = f"{folder}/version={max(list_folder_numbers(spark, folder, 'version'), default=0) + 1}"
    if not publish(spark, version_path, write):
        raise StorageError(f"Another job has just published {version_path}.")
    return version_path


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version written to ``folder`` by :func:`publish_version`."""
    versions = list_folder_numbers(spark, folder, "version")
    if not versions:
        raise StorageError(f"Nothing has been published in {folder}.")
    return f"{folder}/version={versions[-1]}"


def save_table(rows: DataFrame, folder: str) -> DataFrame:
    """Publish ``rows`` as the next version of a table and read that version back."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(
        publish_version(spark, folder, rows.write.parquet)
    )


@dataclass(frozen=True)
class AppendTable:
    """An append-only table of numbered batches, each sorted by the first column. Assumes a single writer.

    Reads can be limited to batches ``before`` a batch ID. A job that derives batch N only from earlier
    batches produces the same rows no matter how often it is interrupted and replayed.

    Every ``snapshot_every`` batches, if the deltas have reached half the size of the base, the table is compacted
    into a snapshot that later reads start from. This keeps rewrite cost proportional to the data appended.
    """

    spark: SparkSession
    path: str
    schema: str
    snapshot_every: int = field(default=32, kw_only=True)

    def batches(self, before: int | None = None) -> list[int]:
        return list_folder_numbers(self.spark, self.path, "batch", before)

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def require_history(self, batch_id: int) -> None:
        """Raise if the batch preceding ``batch_id`` is missing. Only for tables that are written on every batch."""
        if batch_id > 0 and batch_id - 1 not in self.batches():
            raise StorageError(
                f"{self.path} lacks batch {batch_id - 1}. Start the job again in a new folder."
            )

    def write(
        self, rows: DataFrame, batch_id: int, as_partitioned: bool = False
    ) -> DataFrame:
        """Write a batch unless it already exists, and return the stored rows.

        Set ``as_partitioned`` to skip the shuffle if rows are range-partitioned by the first column or never looked up.
        """
        self._publish(
            rows.to(self._fields), f"{self.path}/batch={batch_id}", as_partitioned
        )
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            base_df, delta_ids = self._layers(before=batch_id + 1)
            if 2 * source_bytes(self.read_batches(delta_ids)) >= source_bytes(base_df):
                self._publish(
                    self.read(before=batch_id + 1),
                    f"{self._snapshot_folder}/batch={batch_id}",
                )
        return self.read_batches([batch_id])

    def read(self, before: int | None = None) -> DataFrame:
        return self._versions(before).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        return self._scan(self.path, batch_ids).drop("batch")

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows that match ``keys_df`` on its single integer column.

        If that is the table's first column, only the Parquet pages around those keys are read.
        """
        return self._matching(keys_df, before).drop("batch")

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _snapshot_folder(self) -> str:
        return f"{self.path}/snapshots"

    def _matching(self, keys_df: DataFrame, before: int | None) -> DataFrame:
        (column,), df = keys_df.columns, self._versions(before)
        if not self.batches(before) or has_only_small_sources(df):
            return skew_join(
                df, keys_df.distinct(), [column], "left_semi", null_safe=True
            )
        keys_df = materialize(keys_df.distinct())
        pruned_df = reduce(
            DataFrame.union,
            map(df.filter, build_range_filters(keys_df, column)),
            df.limit(0),
        )
        # Stop Spark from pushing the join below the union, which would hash the lookup keys once per filter.
        pruned_df = with_columns_no_pushdown(
            pruned_df.withColumnRenamed(column, "_key"), **{column: F.col("_key")}
        )
        matched_df = skew_join(
            pruned_df, keys_df, [column], "left_semi", null_safe=True, sized=True
        )
        # Materialize so the history is scanned only once, however often the caller reuses the result.
        return materialize(matched_df.select(*df.columns))

    def _publish(
        self, rows: DataFrame, folder: str, as_partitioned: bool = False
    ) -> None:
        sort_key = self._fields[0]
        if (
            not as_partitioned
            and isinstance(sort_key.dataType, IntegralType)
            and not has_only_small_sources(rows)
        ):
            # Range-partition so each file covers its own key range. The hash lets a hot key span several files.
            rows = partition_by(
                rows, sort_key.name, F.xxhash64(*self._fields.names), ranged=True
            )
        writer = rows.sortWithinPartitions(sort_key.name).write.option(
            "parquet.page.row.count.limit", _PAGE_ROWS
        )
        publish(self.spark, folder, writer.parquet)

    def _layers(self, before: int | None) -> tuple[DataFrame, list[int]]:
        """Return the base (the latest snapshot, or else the first batch) and the IDs of the delta batches after it."""
        batch_ids = self.batches(before)
        snapshot_ids = list_folder_numbers(
            self.spark, self._snapshot_folder, "batch", before
        )[-1:]
        base_ids = snapshot_ids or batch_ids[:1]
        base_df = self._scan(
            self._snapshot_folder if snapshot_ids else self.path, base_ids
        )
        return base_df, [batch_id for batch_id in batch_ids if batch_id > base_ids[0]]

    def _versions(self, before: int | None) -> DataFrame:
        base_df, delta_ids = self._layers(before)
        return (
            base_df.unionByName(self._scan(self.path, delta_ids))
            if delta_ids
            else base_df
        )

    def _scan(self, folder: str, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            # Unlike a DataFrame built from an empty list, this is provably empty, so Spark optimizes away its joins.
            empty_df = self.spark.sql(
                f"SELECT CAST(NULL AS struct<{self.schema}, batch bigint>) AS row WHERE false"
            )
            return empty_df.select("row.*")
        reader = self.spark.read.schema(f"{self.schema}, batch bigint").option(
            "basePath", folder
        )
        return reader.parquet(*(f"{folder}/batch={batch_id}" for batch_id in batch_ids))


@dataclass(frozen=True)
class KeyedTable(AppendTable):
    """A merge-on-read table with one current row per key. Each batch upserts only the rows that changed."""

    keys: Sequence[str]

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows. The base, usually by far the largest layer, is filtered but not aggregated."""
        return self._current(before, lambda rows: rows)

    def search(self, values: DataFrame, before: int | None = None) -> DataFrame:
        """Like :meth:`lookup`, but for distinct, non-null values of a mutable column. Requires a full table scan."""
        return self._current(
            before,
            lambda rows: skew_join(
                rows, values, values.columns, "left_semi", sized=True
            ),
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the current rows that match ``keys_df`` on its single integer column.

        Rows are filtered before older versions are dropped, so the column must be immutable for each table key.
        """
        matched_df = self._matching(keys_df, before)
        return (
            self._newest(matched_df)
            if self.batches(before)[1:]
            else matched_df.drop("batch")
        )

    def _current(
        self, before: int | None, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        base_df, delta_ids = self._layers(before)
        filtered_df = filter_fn(base_df.drop("batch"))
        if not delta_ids:
            return filtered_df
        updates = self._scan(self.path, delta_ids)
        unchanged = join_on(
            filtered_df,
            updates.select(*self.keys),
            self.keys,
            "left_anti",
            null_safe=True,
            sized=True,
        )
        return unchanged.unionByName(
            filter_fn(self._newest(updates) if delta_ids[1:] else updates.drop("batch"))
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "batch").alias(name)
            for name in self._fields.names
            if name not in self.keys
        ]
        return (
            versions.groupBy(*self.keys).agg(*latest_values).select(*self._fields.names)
        )
