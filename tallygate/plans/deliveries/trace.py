"""Row-level lineage from a delivery's rejected rows back to their source lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.csv_text import field_value
from tallygate.functions.text import fields_to_text
from tallygate.operators.joins import skew_join
from tallygate.operators.validation import validate_unique
from tallygate.plans.deliveries.checks import compute_drop_outcomes
from tallygate.plans.tickets import validate_orders
from tallygate.sources.drops import (
    DATASETS,
    extract_file_texts,
    parse_lines,
    with_header,
)
from tallygate.sources.folders import materialize


def trace_rejects(drops: DataFrame) -> DataFrame:
    """Return the rejects of drops that pass input validation, with their source files, line numbers and all fields.

    A duplicate has only a barcode line and an unmatched order only an order line. An order joined to a null barcode
    has both.
    """
    lines = materialize(parse_lines(drops).drop("file_name", "line_text"))
    valid = lines.filter("has_columns AND is_data AND fault IS NULL").withColumn(
        "line", F.struct("line_no", "fields")
    )
    barcodes = valid.filter("dataset = 'barcodes'").selectExpr(
        "drop_id", "order_id", "barcode", "line AS barcode_line"
    )
    orders = valid.filter("dataset = 'orders'").selectExpr(
        "drop_id", "order_id", "line AS order_line"
    )
    rejects = validate_unique(
        barcodes, "barcode", within=["drop_id"]
    ).rejects.unionByName(
        validate_orders(orders, barcodes, within=["drop_id"]).rejects,
        allowMissingColumns=True,
    )

    file_metadata = F.struct("file_name", "header")
    metadata_columns = (
        F.max(F.when(F.col("dataset") == name, file_metadata)).alias(name)
        for name in DATASETS
    )
    runs = (
        with_header(extract_file_texts(drops)).groupBy("drop_id").agg(*metadata_columns)
    )
    runs = runs.join(
        compute_drop_outcomes(lines).filter("outcome = 'ok'"), "drop_id", "left_semi"
    )
    return skew_join(rejects, runs, ["drop_id"], probe=lines).select(
        "drop_id",
        "rule",
        F.col("order_line.line_no").alias("order_line_no"),
        F.col("barcode_line.line_no").alias("barcode_line_no"),
        _format_record("orders", "order_line").alias("order_record"),
        _format_record("barcodes", "barcode_line").alias("barcode_record"),
        *(F.col(f"{name}.file_name").alias(f"{name}_file") for name in DATASETS),
    )


def _format_record(dataset: str, line_column: str) -> Column:
    return fields_to_text(
        F.col(f"{dataset}.header"), F.transform(f"{line_column}.fields", field_value)
    )
