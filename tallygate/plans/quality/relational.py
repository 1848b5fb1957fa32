"""Customer, order and barcode tables with enforced primary and foreign key constraints."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygate.operators.joins import skew_join
from tallygate.operators.validation import with_key_count
from tallygate.sources.stored import get_latest_version_path, publish_version

LOADED = "loaded"


@dataclass(frozen=True)
class _TableSpec:
    name: str
    schema: str
    row_id: str
    primary_key: str
    foreign_key: str | None = None


# In dependency order: each table is the parent of the next.
_TABLE_SPECS = (
    _TableSpec(
        "ticket_customers",
        "customer_id bigint, customer_name string",
        "customer_id",
        "customer_id",
    ),
    _TableSpec(
        "ticket_orders",
        "seq bigint, order_id bigint, customer_id bigint",
        "seq",
        "order_id",
        "customer_id",
    ),
    _TableSpec(
        "barcodes",
        "seq bigint, barcode bigint, order_id bigint",
        "seq",
        "barcode",
        "order_id",
    ),
)


@dataclass(frozen=True)
class RelationalStore:
    """Store for the three tables and their quarantined rows. A load atomically replaces them all with a new version.

    Each table is partitioned by ``outcome``: the ``outcome=loaded`` partition holds the valid rows, and the
    others hold rejected rows by reason, so a single pass over an input writes both.
    """

    spark: SparkSession
    folder: str

    def load(
        self, customers: DataFrame, orders: DataFrame, barcodes: DataFrame
    ) -> None:
        """Load parent tables before child tables so that rejections cascade."""

        def write_tables(path: str) -> None:
            parent_df = None
            for spec, df in zip(
                _TABLE_SPECS, (customers, orders, barcodes), strict=True
            ):
                validated = _with_load_outcome(
                    df.to(StructType.fromDDL(spec.schema)), spec, parent_df
                )
                validated.write.partitionBy("outcome").parquet(f"{path}/{spec.name}")
                parent_df = self._read(path, spec).filter(F.col("outcome") == LOADED)

        publish_version(self.spark, self.folder, write_tables)

    def table(self, name: str) -> DataFrame:
        """Return the successfully loaded rows of the given table."""
        spec = {spec.name: spec for spec in _TABLE_SPECS}[name]
        df = self._read(get_latest_version_path(self.spark, self.folder), spec)
        return df.filter(F.col("outcome") == LOADED).drop("outcome")

    def outcomes(self) -> DataFrame:
        """Return the outcome of every input row in the latest load."""
        version_path = get_latest_version_path(self.spark, self.folder)
        table_outcomes = (
            self._read(version_path, spec).selectExpr(
                f"'{spec.name}' AS table_name",
                f"{spec.row_id} AS row_id",
                f"{spec.primary_key} AS key_value",
                f"bigint({spec.foreign_key or 'NULL'}) AS parent_key",
                "outcome",
            )
            for spec in _TABLE_SPECS
        )
        return reduce(DataFrame.union, table_outcomes)

    def quarantine(self) -> DataFrame:
        return self.outcomes().filter(F.col("outcome") != LOADED)

    def _read(self, version_path: str, spec: _TableSpec) -> DataFrame:
        return self.spark.read.schema(f"{spec.schema}, outcome string").parquet(
            f"{version_path}/{spec.name}"
        )


def _with_load_outcome(
    df: DataFrame, spec: _TableSpec, parent_df: DataFrame | None
) -> DataFrame:
    annotated = with_key_count(df, spec.primary_key)
    outcome = F.when(F.isnull(spec.primary_key), "null_key").when(
        F.col("copies") > 1, "repeated_key"
    )
    if parent_df is not None:
        parent_keys = parent_df.select(
            spec.foreign_key, F.lit(True).alias("has_parent")
        )
        annotated = skew_join(
            annotated, parent_keys, [spec.foreign_key], "left", probe=df
        )
        outcome = outcome.when(
            F.isnotnull(spec.foreign_key) & F.isnull("has_parent"), "missing_parent"
        )
    return annotated.select(*df.columns, outcome.otherwise(LOADED).alias("outcome"))
