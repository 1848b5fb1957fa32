"""Profiling and validation of delivered files. ``lines`` come from ``sources.drops.parse_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions import csv_text
from tallygate.operators.validation import FAILED_CHECK_RULE, validate_unique
from tallygate.sources.drops import (
    DATASETS,
    FILE_KEY,
    extract_file_texts,
    parse_lines,
    with_header,
)

# A column is inferred as the first of these types that matches all its values.
_COLUMN_TYPES = {
    "bigint": csv_text.INTEGER,
    "double": csv_text.DOUBLE_PATTERN,
    "boolean": csv_text.BOOLEAN_PATTERN,
}


def parse_typed_rows(lines: DataFrame) -> DataFrame:
    """Return the valid data lines of files with the required columns. Malformed lines are dropped, never nulled."""
    valid_lines = lines.filter("has_columns AND is_data AND fault IS NULL")
    return valid_lines.select(
        *FILE_KEY, "line_no", "barcode", "order_id", "customer_id"
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    malformed_lines = lines.filter("fault IS NOT NULL")
    return malformed_lines.selectExpr(
        *FILE_KEY, "file_name", "line_no", "fault AS reason", "line_text"
    )


def compute_drop_outcomes(lines: DataFrame) -> DataFrame:
    """Return each drop's first failed input check, or ``ok`` and the row counts of its files."""
    aggregations = [
        F.expr("bool_and(has_columns) AS has_columns"),
        F.expr(
            "count_if(dataset = 'barcodes' AND is_data AND order_id IS NULL) AS unused_lines"
        ),
    ]
    for name in DATASETS:
        dataset_filter = f"FILTER (WHERE dataset = '{name}')"
        aggregations.append(
            F.expr(f"bool_or(is_missing) {dataset_filter} AS {name}_missing")
        )
        aggregations.append(
            F.expr(
                f"bool_or(NOT has_header OR fault IS NOT NULL) {dataset_filter} AS {name}_unreadable"
            )
        )
        aggregations.append(
            F.expr(f"count_if(is_data) {dataset_filter} AS {name}_lines")
        )
    outcome = F.expr("""CASE WHEN orders_missing THEN 'orders_missing'
                WHEN barcodes_missing THEN 'barcodes_missing'
                WHEN barcodes_unreadable THEN 'barcodes_unreadable'
                WHEN barcodes_lines = 0 THEN 'barcodes_empty'
                WHEN orders_unreadable THEN 'orders_unreadable'
                WHEN orders_lines = 0 THEN 'orders_empty'
                WHEN NOT has_columns THEN 'column_missing'
                ELSE 'ok' END""")
    outcomes = (
        lines.groupBy("drop_id").agg(*aggregations).withColumn("outcome", outcome)
    )
    return outcomes.selectExpr(
        "drop_id",
        "outcome",
        "if(outcome = 'ok', barcodes_lines, NULL) AS barcode_rows",
        "if(outcome = 'ok', orders_lines, NULL) AS order_rows",
        "if(outcome = 'ok', unused_lines, NULL) AS unused_barcodes",
    )


def infer_schemas(drops: DataFrame) -> DataFrame:
    """Infer each file's column names and types, with value and null counts, from all its well-formed lines."""
    names = with_header(extract_file_texts(drops)).select(
        *FILE_KEY, F.posexplode("header").alias("at", "column_name")
    )
    values = (
        parse_lines(drops)
        .select(
            *FILE_KEY,
            F.posexplode(F.when(F.col("is_well_formed"), F.col("fields"))).alias(
                "at", "field"
            ),
        )
        .withColumn("value", csv_text.field_value(F.col("field")))
    )
    type_checks = {
        name: F.bool_and(csv_text.matches_pattern(F.col("value"), regex))
        for name, regex in _COLUMN_TYPES.items()
    }
    profiles = values.groupBy(*FILE_KEY, "at").agg(
        F.coalesce(
            *(F.when(all_match, name) for name, all_match in type_checks.items())
        ).alias("column_type"),
        F.count("value").alias("value_count"),
        F.count_if(F.isnull("value")).alias("null_count"),
    )
    return (
        names.join(profiles, [*FILE_KEY, "at"], "left")
        .fillna({"column_type": "string", "value_count": 0, "null_count": 0})
        .selectExpr(
            *FILE_KEY,
            "at + 1 AS column_no",
            "column_name",
            "column_type",
            "value_count",
            "null_count",
        )
    )


def validate_barcode_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the clean and rejected rows of each barcode file. Without a barcode column, all its rows are rejected."""
    columns = ["drop_id", "line_no", "line_text", "barcode"]
    rows = lines.filter("dataset = 'barcodes' AND is_well_formed")
    result = validate_unique(
        rows.filter("has_barcode").select(*columns), "barcode", within=["drop_id"]
    )
    reject_reason = F.lit(f"{FAILED_CHECK_RULE}: the file has no column barcode")
    return result.clean, result.rejects.union(
        rows.filter("NOT has_barcode").select(*columns, reject_reason)
    )


def summarize_file_validation(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """Return the ``verdict`` and the total, rejected and clean row counts of each barcode file with a header."""
    files = (
        lines.filter("dataset = 'barcodes' AND has_header")
        .groupBy("drop_id")
        .agg(
            F.bool_and("has_barcode").alias("has_barcode"),
            F.count_if("is_well_formed").alias("total_rows"),
        )
    )
    clean_counts = clean.groupBy("drop_id").agg(F.count("*").alias("clean_rows"))
    counts = files.join(clean_counts, "drop_id", "left").fillna({"clean_rows": 0})
    return counts.selectExpr(
        "drop_id",
        """CASE WHEN NOT has_barcode THEN 'error'
                WHEN clean_rows < total_rows THEN 'duplicates'
                ELSE 'valid' END AS verdict""",
        "total_rows",
        "total_rows - clean_rows AS rejected_rows",
        "clean_rows",
    )


def cross_drop_duplicates(drops: DataFrame) -> DataFrame:
    """Return barcodes found in multiple drops. Identical barcode files are deduplicated, keeping the first drop."""
    # Deduplicate by hash to avoid shuffling the file contents.
    originals = drops.groupBy(F.sha2("barcodes_csv", 256)).agg(
        F.min("drop_id").alias("drop_id")
    )
    lines = parse_lines(drops.join(originals, "drop_id", "left_semi"), ["barcodes"])
    return (
        lines.filter("is_well_formed AND barcode IS NOT NULL")
        .groupBy("barcode")
        .agg(
            F.count_distinct("drop_id").alias("drop_count"),
            F.count("*").alias("line_count"),
            F.min("drop_id").alias("first_drop_id"),
            F.max("drop_id").alias("last_drop_id"),
        )
        .filter("drop_count > 1")
    )
