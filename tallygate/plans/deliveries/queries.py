"""Jobs over the ``csv_drops`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.plans.deliveries import checks
from tallygate.plans.deliveries.run import reconcile_drops
from tallygate.plans.deliveries.trace import trace_rejects
from tallygate.sources.drops import parse_lines
from tallygate.sources.folders import materialize, new_temp_path, workspace
from tallygate.sources.stored import save_table
from tallygate.sources.tables import CSV_DROPS


def csv_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid lines of all delivered files as typed rows, each with its file and line number."""
    return checks.parse_typed_rows(parse_lines(CSV_DROPS.read(spark, data_dir)))


def csv_bad_line_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that make a file unreadable, with file name and reason, so senders can fix them."""
    malformed_lines = checks.bad_lines(parse_lines(CSV_DROPS.read(spark, data_dir)))
    return save_table(
        malformed_lines, output_dir or new_temp_path(spark, "bad-lines")
    ).drop("file_name")


def csv_drop_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which deliveries fail input validation and why, and the row counts of those that pass."""
    return checks.compute_drop_outcomes(parse_lines(CSV_DROPS.read(spark, data_dir)))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of every delivered file to reveal schema drift."""
    return checks.infer_schemas(CSV_DROPS.read(spark, data_dir))


def quarantine_on_error(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check each barcode file for duplicates, rejecting all its rows if the check cannot run.

    Writes the rows to the ``rejected`` and ``clean`` tables and returns a validation summary for each file.
    """
    output_path = output_dir or new_temp_path(spark, "checked-files")
    lines = parse_lines(CSV_DROPS.read(spark, data_dir), ["barcodes"])
    with workspace(spark) as persist_result:
        lines = materialize(
            lines.drop("file_name", "fields", "fault", "order_id", "customer_id")
        )
        clean, rejected = checks.validate_barcode_files(lines)
        save_table(rejected, f"{output_path}/rejected")
        return persist_result(
            checks.summarize_file_validation(
                lines, save_table(clean, f"{output_path}/clean")
            )
        )


def cross_drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return barcodes that occur in multiple deliveries, ignoring redeliveries of identical files."""
    return checks.cross_drop_duplicates(CSV_DROPS.read(spark, data_dir))


def reconcile_csv_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconcile each delivered file pair independently, so that an invalid pair fails only its own run."""
    return reconcile_drops(
        CSV_DROPS.read(spark, data_dir), output_dir or new_temp_path(spark, "drop-runs")
    )


def reject_source_trace(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save each delivery's rejected rows with their source lines, including any extra columns."""
    output_path = output_dir or new_temp_path(spark, "traced-rejects")
    with workspace(spark):
        return save_table(
            trace_rejects(CSV_DROPS.read(spark, data_dir)), output_path
        ).drop("barcodes_file", "orders_file")
