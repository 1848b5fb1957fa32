"""Loading the customer list from CSV."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallygate.sources.csv_files import load_columns
from tallygate.sources.folders import workspace
from tallygate.sources.stored import save_table

_COLUMN_TYPES = {"customer_id": "bigint", "customer_name": "string"}


def import_customers(
    spark: SparkSession, path: str | os.PathLike, output_dir: str
) -> DataFrame:
    """Load customers from a CSV file or directory, publish them as a new table version and return it.

    Names are preserved verbatim, including quoted line breaks, and empty names become null. Multiline CSV is not
    splittable, so each file is read by a single task. Supply a large list as a directory of files.

    :raises InputError: before anything is written, if the file is missing, empty or malformed.
    """
    with workspace(spark):
        return save_table(
            load_columns(spark, path, _COLUMN_TYPES, multi_line=True).select(
                *_COLUMN_TYPES
            ),
            output_dir,
        )
