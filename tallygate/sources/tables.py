"""Input tables in a data folder. Each is stored as ``<name>.parquet``, either a single file or a folder of files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallygate.errors import InputError
from tallygate.sources.folders import exists


@dataclass(frozen=True)
class InputTable:
    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        self._require(spark, data_dir)
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, data_dir: str, **options: object
    ) -> DataFrame:
        """Read the table as a file stream. Each batch includes all new files unless the reader ``options`` limit it."""
        self._require(spark, data_dir)
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        pattern = f"{data_dir}/{{{self.name}.parquet}}"
        # By default it also skips new files whose modification time is over a week older than the latest file's.
        options = {"maxFileAge": "36500d", **options}
        return spark.readStream.schema(self.schema).options(**options).parquet(pattern)

    def _require(self, spark: SparkSession, data_dir: str) -> None:
        if not exists(spark, f"{data_dir}/{self.name}.parquet"):
            raise InputError(
                f"The data folder {data_dir} has no table {self.name}.parquet."
            )


BARCODES = InputTable(
    "barcodes",
    "seq bigint, barcode bigint, order_id bigint, issued_at timestamp_ntz, received_at timestamp_ntz",
)
ORDERS = InputTable(
    "ticket_orders",
    "seq bigint, order_id bigint, customer_id bigint, ordered_at timestamp_ntz, received_at timestamp_ntz",
)
CUSTOMERS = InputTable("ticket_customers", "customer_id bigint, customer_name string")
BARCODE_CHANGES = InputTable(
    "barcode_changes",
    "change_id bigint, barcode bigint, order_id bigint, is_deleted boolean, changed_at timestamp_ntz",
)
ORDER_CHANGES = InputTable(
    "order_changes",
    "change_id bigint, order_id bigint, customer_id bigint, is_deleted boolean, changed_at timestamp_ntz",
)
CSV_DROPS = InputTable(
    "csv_drops",
    "drop_id bigint, delivered_at timestamp_ntz, "
    "barcodes_file string, barcodes_csv string, orders_file string, orders_csv string",
)
ERROR_LOG = InputTable("error_log", "seq bigint, log_file string, line_text string")
RESELLER_LABELS = InputTable(
    "reseller_labels", "customer_id bigint, is_reseller boolean"
)

ALL_TABLES = (
    BARCODES,
    ORDERS,
    CUSTOMERS,
    BARCODE_CHANGES,
    ORDER_CHANGES,
    CSV_DROPS,
    ERROR_LOG,
    RESELLER_LABELS,
)
