"""Reconciliation of all delivered file pairs as independent runs within one job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallygate.operators.joins import skew_join
from tallygate.operators.validation import validate_unique
from tallygate.plans.deliveries.checks import compute_drop_outcomes, parse_typed_rows
from tallygate.plans.reconciliation.rejects import build_reject_records
from tallygate.plans.reconciliation.run import format_barcode_lists
from tallygate.plans.tickets import order_lists, validate_orders
from tallygate.session import run_concurrently
from tallygate.sources.csv_files import read_written_csv, write_csv
from tallygate.sources.drops import parse_lines
from tallygate.sources.folders import materialize, workspace
from tallygate.sources.stored import publish_version

_RUN_KEYS = ("drop_id",)
_LISTS_SCHEMA = "drop_id bigint, customer_id bigint, order_id bigint, barcodes string"


def reconcile_drops(drops: DataFrame, output_dir: str) -> DataFrame:
    """Reconcile each drop independently and return the written barcode lists. Duplicates are reported but kept.

    Publishes a new version in ``output_dir`` with ``lists`` (CSV), ``stopped`` (drops that failed input validation,
    with the reason) and ``rejects`` (duplicate barcodes and orders without barcodes). All include ``drop_id``.
    """
    spark = drops.sparkSession
    with workspace(spark):
        lines = materialize(parse_lines(drops).drop("file_name", "line_text", "fields"))
        version_path = publish_version(
            spark, output_dir, lambda path: _write_results(lines, path)
        )
    return read_written_csv(spark, f"{version_path}/lists", _LISTS_SCHEMA)


def _write_results(lines: DataFrame, path: str) -> None:
    failed = materialize(
        compute_drop_outcomes(lines)
        .filter("outcome != 'ok'")
        .selectExpr(*_RUN_KEYS, "outcome AS reason")
    )
    rows = parse_typed_rows(lines)
    barcodes = rows.filter("dataset = 'barcodes'").select(
        *_RUN_KEYS, "line_no", "barcode", "order_id"
    )
    orders = rows.filter("dataset = 'orders'").select(
        *_RUN_KEYS, "order_id", "customer_id"
    )

    def exclude_failed(results: DataFrame) -> DataFrame:
        # Few drops fail, so it is cheaper to anti-join the results than the input lines.
        return skew_join(results, failed, _RUN_KEYS, "left_anti", probe=lines)

    def write_rejects() -> None:
        duplicates = validate_unique(barcodes, "barcode", within=_RUN_KEYS).rejects
        order_rejects = validate_orders(orders, barcodes, within=_RUN_KEYS).rejects
        exclude_failed(
            build_reject_records(duplicates, order_rejects, keep=_RUN_KEYS)
        ).write.parquet(f"{path}/rejects")

    def write_lists() -> None:
        barcode_lists = order_lists(
            orders, barcodes, order_by=["line_no"], within=_RUN_KEYS
        )
        write_csv(exclude_failed(format_barcode_lists(barcode_lists)), f"{path}/lists")

    run_concurrently(
        lines.sparkSession,
        write_lists,
        write_rejects,
        lambda: failed.write.parquet(f"{path}/stopped"),
    )
