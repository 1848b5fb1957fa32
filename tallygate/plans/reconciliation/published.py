"""Parse a run's published barcode lists back into one row per ticket."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.text import SEPARATOR
from tallygate.operators.joins import skew_join
from tallygate.sources.csv_files import EXTRA_FIELDS, load_columns, make_read_error
from tallygate.sources.folders import materialize, workspace
from tallygate.sources.stored import save_table

_COLUMNS = {"customer_id": "bigint", "order_id": "bigint", "barcodes": "string"}


def import_lists(
    spark: SparkSession, path: str | os.PathLike, output_dir: str
) -> DataFrame:
    """Publish and return a table with one row per entry of the lists at ``path``. The source exports are not needed.

    Each row has a 1-based ``entry_no``, its ``barcode``, and ``list_count``, the number of lists that contain that
    barcode.

    :raises InputError: before anything is written, if the lists are paginated or any is not a list of integers.
    """
    with workspace(spark):
        order_lists = load_columns(spark, path, _COLUMNS)
        if EXTRA_FIELDS in order_lists.columns:
            raise make_read_error(
                path,
                f"it has other columns than {', '.join(_COLUMNS)}, so its lists may not be whole.",
            )
        entries = materialize(_explode_barcode_lists(order_lists))
        if invalid_entry := entries.filter("barcode IS NULL").first():
            raise make_read_error(
                path,
                f"the list of order {invalid_entry.order_id} is not like [903, 901] at entry {invalid_entry.entry_no}.",
            )

        list_count = F.count_distinct(F.struct("customer_id", "order_id")).alias(
            "list_count"
        )
        shared_barcodes = materialize(
            entries.groupBy("barcode").agg(list_count).filter("list_count > 1")
        )
        entries_with_counts = skew_join(entries, shared_barcodes, ["barcode"], "left")
        return save_table(
            entries_with_counts.select(*entries.columns, "list_count").fillna(
                1, "list_count"
            ),
            output_dir,
        )


def _explode_barcode_lists(order_lists: DataFrame) -> DataFrame:
    """Explode each list into rows. ``barcode`` is null if an entry isn't a plain integer or its list lacks a bracket."""
    text = F.col("barcodes")
    inner_text = F.when(
        text.startswith("[") & text.endswith("]"),
        text.substr(F.lit(2), F.length(text) - 2),
    ).otherwise("")
    items = order_lists.select(
        "customer_id",
        "order_id",
        F.posexplode(F.split(inner_text, SEPARATOR)).alias("at", "item"),
    )
    parsed_value = F.col("item").try_cast("bigint")
    barcode = F.when(parsed_value.cast("string") == F.col("item"), parsed_value).alias(
        "barcode"
    )
    return items.select(
        "customer_id", "order_id", F.expr("at + 1L AS entry_no"), barcode
    )
