"""Jobs over the ``error_log`` table of a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.plans.logs import entries
from tallygate.sources.folders import new_temp_path, workspace
from tallygate.sources.stored import save_table
from tallygate.sources.tables import BARCODES, ERROR_LOG


def error_log_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the multi-line logs of previous runs and save the rejected rows as a typed table."""
    output_path = output_dir or new_temp_path(spark, "logged-rejects")
    with workspace(spark):
        return save_table(
            entries.logged_rejects(ERROR_LOG.read(spark, data_dir)), output_path
        )


def recurring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that previous runs rejected on multiple days, and whether the export still lacks their barcode."""
    rejects = entries.logged_rejects(ERROR_LOG.read(spark, data_dir))
    return entries.recurring_rejects(rejects, BARCODES.read(spark, data_dir))
