"""End-to-end reconciliation, either on DataFrames or from CSV files to an output directory."""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from tallygate.errors import ConfigError, StorageError
from tallygate.functions.text import list_to_text
from tallygate.operators.joins import require_columns
from tallygate.operators.validation import (
    Validation,
    require_non_empty,
    validate_unique,
)
from tallygate.plans import tickets
from tallygate.plans.reconciliation.ledger import ReconciliationLedger
from tallygate.plans.reconciliation.rejects import RejectTable, build_reject_records
from tallygate.session import run_concurrently
from tallygate.sources.csv_files import (
    FILE_ORDER_COLUMNS,
    load_columns,
    require_file,
    write_csv,
)
from tallygate.sources.folders import exists, publish, workspace

logger = logging.getLogger(__name__)

# "drop" excludes every occurrence of a duplicated barcode, so no barcode is listed under two orders.
# "report" records duplicates as rejects but keeps them in all results.
DUPLICATE_POLICIES = ("drop", "report")


def validate_duplicate_policy(duplicates: str) -> None:
    if duplicates not in DUPLICATE_POLICIES:
        raise ConfigError(
            f"The duplicate policy must be one of {DUPLICATE_POLICIES}, not {duplicates!r}."
        )


@dataclass(frozen=True)
class Reconciliation:
    """Lazily computed results of one run. ``kept`` holds the barcode rows retained by the duplicate policy."""

    orders: DataFrame
    kept: DataFrame
    uniqueness: Validation
    order_by: Sequence[str]
    probe: DataFrame | None = None

    def order_lists(self, page_size: int | None = None) -> DataFrame:
        """Return ``customer_id``, ``order_id`` and the ``barcodes`` array, paginated if ``page_size`` is set."""
        if page_size is None:
            return tickets.order_lists(
                self.orders, self.kept, self.order_by, probe=self.probe
            )
        return tickets.paginate_order_lists(
            self.orders, self.kept, page_size, self.order_by, probe=self.probe
        )

    def top_customers(self, top_n: int = 5) -> DataFrame:
        return tickets.top_customers(self.orders, self.kept, top_n)

    def unused_count(self) -> DataFrame:
        return tickets.unused_count(self.kept)

    def rejects(self) -> DataFrame:
        """Return ``rule`` and ``record`` for each duplicate barcode and each order without a barcode."""
        return build_reject_records(
            self.uniqueness.rejects,
            tickets.validate_orders(self.orders, self.kept).rejects,
        )


def reconcile(
    orders: DataFrame,
    barcodes: DataFrame,
    duplicates: str = "drop",
    order_by: Sequence[str] = (),
) -> Reconciliation:
    """Match orders to barcodes. Lists are sorted by the barcodes' ``order_by`` columns, then by barcode."""
    validate_duplicate_policy(duplicates)
    require_columns(barcodes, ["barcode", "order_id", *order_by], "barcodes")
    require_columns(orders, ["order_id", "customer_id"], "orders")
    validation = validate_unique(barcodes, "barcode")
    if duplicates == "report":
        return Reconciliation(orders, barcodes, validation, order_by)
    return Reconciliation(
        orders, validation.clean, validation, order_by, probe=barcodes
    )


def format_barcode_lists(df: DataFrame) -> DataFrame:
    """Format the ``barcodes`` array as text, quoting string barcodes."""
    quoted = isinstance(df.schema["barcodes"].dataType.elementType, StringType)
    return df.withColumn("barcodes", list_to_text("barcodes", quoted))


@dataclass(frozen=True)
class RunReport:
    run_id: str
    lists_path: str
    rejected_rows: dict[str, int]
    top_customers: list[tuple[int | None, int]]
    unused_barcodes: int


def reconcile_files(
    spark: SparkSession,
    barcodes_path: str | os.PathLike,
    orders_path: str | os.PathLike,
    output_dir: str | os.PathLike,
    top_n: int = 5,
    *,
    duplicates: str = "drop",
    barcode_type: str | None = None,
    page_size: int | None = None,
    started_at: datetime | None = None,
) -> RunReport:
    """Reconcile two CSV exports, each a file or a directory of files, and log a summary.

    Lists are written to the directory ``<orders stem>_<barcodes stem>_<YYYYmmddHHMMSS>.csv`` in ``output_dir``, with
    barcodes in file order. Rejects are added to the ``rejects`` table in ``output_dir``. To resume an interrupted
    run, call again with its ``started_at``. Lists are paginated and have a ``page_no`` column only if ``page_size``
    is set. Barcodes are inferred as numeric if all are plain integers and as strings otherwise, so ``007`` stays
    distinct from ``7``. Pass ``barcode_type`` to enforce a type instead.

    :raises InputError: before anything is written, if an input is missing, unreadable or has no rows.
    """
    validate_duplicate_policy(duplicates)
    tickets.validate_top_n(top_n)
    if page_size is not None:
        tickets.validate_page_size(page_size)
    run_at = started_at or datetime.now(UTC)
    with workspace(spark):
        # Fail fast on a missing orders file before parsing the much larger barcodes file.
        require_file(spark, orders_path)
        barcodes, orders = run_concurrently(
            spark,
            lambda: _load_export(
                spark,
                barcodes_path,
                "barcodes",
                barcode=barcode_type,
                order_id="bigint",
            ),
            lambda: _load_export(
                spark, orders_path, "orders", order_id="bigint", customer_id="bigint"
            ).drop(*FILE_ORDER_COLUMNS),
        )
        run = ReconciliationLedger.build(orders, barcodes, duplicates, page_size)

        run_id = f"{_get_file_stem(orders_path)}_{_get_file_stem(barcodes_path)}_{run_at:%Y%m%d%H%M%S}"
        lists_path = f"{output_dir}/{run_id}.csv"
        if started_at is None and exists(spark, lists_path):
            raise StorageError(
                f"Another run that started in the same second has written {lists_path}."
            )
        rejects, _, top_customer_rows, unused_count_row = run_concurrently(
            spark,
            lambda: RejectTable(spark, f"{output_dir}/rejects").add_run(
                run.rejects(), run_id, run_at
            ),
            lambda: publish(
                spark,
                lists_path,
                lambda path: write_csv(format_barcode_lists(run.order_lists()), path),
            ),
            lambda: run.top_customers(top_n).collect(),
            lambda: run.unused_count().first(),
        )
    report = RunReport(
        run_id=run_id,
        lists_path=lists_path,
        rejected_rows=dict(rejects.groupBy("rule").count().collect()),
        top_customers=[
            (row.customer_id, row.total_barcodes) for row in top_customer_rows
        ],
        unused_barcodes=unused_count_row.unused_barcodes,
    )
    _log_report(report)
    return report


def _load_export(
    spark: SparkSession, path: str | os.PathLike, label: str, **column_types: str | None
) -> DataFrame:
    df = load_columns(spark, path, column_types)
    require_non_empty(df, f"{label} file {path}")
    return df


def _get_file_stem(path: str | os.PathLike) -> str:
    return PurePosixPath(os.fspath(path)).stem


def _log_report(report: RunReport) -> None:
    for rule, row_count in sorted(report.rejected_rows.items()):
        logger.warning(
            "%s: %d rows, stored under run %s", rule, row_count, report.run_id
        )
    logger.info("Barcode lists written to %s", report.lists_path)
    for rank, (customer_id, ticket_count) in enumerate(report.top_customers, start=1):
        logger.info(
            "Top customer %d: %s with %d tickets", rank, customer_id, ticket_count
        )
    logger.info("Unused barcodes: %d", report.unused_barcodes)
