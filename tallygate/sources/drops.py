"""Parse delivered pairs of CSV files, stored as text in the ``csv_drops`` table, into lines and fields.

All files are parsed in one job, each with its own header. Parse errors are recorded per line instead of raised,
so a malformed file does not affect the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions import csv_text
from tallygate.functions.columns import with_columns_no_pushdown
from tallygate.operators.skew import has_only_small_sources

REQUIRED_COLUMNS = {
    "barcodes": ("barcode", "order_id"),
    "orders": ("order_id", "customer_id"),
}
DATASETS = tuple(REQUIRED_COLUMNS)
FILE_KEY = ("drop_id", "dataset")

_INTEGER_COLUMNS = ("order_id", "customer_id")
_VALUE_COLUMNS = ("barcode", *_INTEGER_COLUMNS)
_LINES_PER_BLOCK = 2_000


def extract_file_texts(
    drops: DataFrame,
    datasets: Sequence[str] = DATASETS,
    keep: Sequence[str] = ("drop_id",),
) -> DataFrame:
    """Return one row per file with its ``dataset``, ``file_name`` and normalized ``text`` (null for a missing file)."""
    file_structs = (
        F.struct(
            F.lit(name).alias("dataset"),
            F.col(f"{name}_file").alias("file_name"),
            csv_text.normalize_text(F.col(f"{name}_csv")).alias("text"),
        )
        for name in datasets
    )
    return drops.select(*keep, F.inline(F.array(*file_structs)))


def with_header(files: DataFrame) -> DataFrame:
    """Add the first non-empty line's number as ``header_no`` and its column names as ``header``.

    The header is null if there is no such line or its quoting is invalid.
    """
    stripped_text = csv_text.strip_leading_empty_lines(F.col("text"))
    files = with_columns_no_pushdown(
        files,
        header_no=F.octet_length("text") - F.octet_length(stripped_text) + 1,
        line=F.substring_index(stripped_text, "\n", 1),
    )
    column_names = F.transform(
        csv_text.split_raw_fields(F.col("line")), csv_text.unquote
    )
    return with_columns_no_pushdown(
        files, header=F.when(F.col("line") != "", column_names)
    ).drop("line")


def split_lines(files: DataFrame, file_key: Sequence[str] = FILE_KEY) -> DataFrame:
    """Explode ``text`` into one row per line, with a 1-based ``line_no`` and ``line_text``.

    A missing file yields one row. Each file's first block of lines, usually its only block, stays in its input
    partition. The remaining blocks are shuffled to distribute very large files across tasks.
    """
    other_columns = [name for name in files.columns if name != "text"]

    def split_into_blocks(df: DataFrame) -> DataFrame:
        lines = df.select(
            *other_columns, F.split(F.coalesce("text", F.lit("")), "\n").alias("lines")
        )
        offsets = F.sequence(F.lit(0), F.size("lines") - 1, F.lit(_LINES_PER_BLOCK))
        blocks = F.transform(
            offsets, lambda offset: F.slice("lines", offset + 1, _LINES_PER_BLOCK)
        )
        return lines.select(
            *other_columns, F.posexplode(blocks).alias("block_no", "block")
        )

    if files.isStreaming or has_only_small_sources(files):
        # Shuffle all blocks: a small table is read by one task, and reading a stream twice would duplicate its state.
        blocks = split_into_blocks(files).repartition(*file_key, "block_no")
    else:
        remaining_blocks = split_into_blocks(
            files.filter(F.octet_length("text") >= _LINES_PER_BLOCK)
        ).filter("block_no > 0")
        blocks = (
            split_into_blocks(files)
            .filter("block_no = 0")
            .union(remaining_blocks.repartition(*file_key, "block_no"))
        )
    lines = blocks.select(
        *other_columns, "block_no", F.posexplode_outer("block").alias("at", "line_text")
    )
    return lines.selectExpr(
        *other_columns,
        f"bigint(block_no) * {_LINES_PER_BLOCK} + at + 1 AS line_no",
        "line_text",
    )


def parse_lines(drops: DataFrame, datasets: Sequence[str] = DATASETS) -> DataFrame:
    """Parse every file into one row per line, with at least one row per file.

    File-level columns: ``is_missing``, ``has_header``, ``has_columns`` (all required ones) and ``has_barcode``.
    Line-level columns: ``is_data``, ``is_well_formed``, the raw ``fields``, and ``fault``, the error code of an
    invalid data line (``quoting``, ``field_count`` or ``not_integer``). ``barcode``, ``order_id`` and
    ``customer_id`` hold the values of the file's required columns; barcodes remain strings.
    """
    files = with_header(extract_file_texts(drops, datasets)).select(
        *FILE_KEY,
        "file_name",
        "text",
        "header_no",
        F.isnull("text").alias("is_missing"),
        F.array_size("header").alias("width"),
        *(_find_header_position(name).alias(f"{name}_at") for name in _VALUE_COLUMNS),
    )
    lines = split_lines(files).selectExpr(
        "*", "width IS NOT NULL AND line_no > header_no AND line_text != '' AS is_data"
    )
    lines = with_columns_no_pushdown(
        lines,
        fields=F.when(F.col("is_data"), csv_text.split_raw_fields(F.col("line_text"))),
    )
    field_values = {
        name: csv_text.field_value(F.expr(f"get(fields, {name}_at - 1)"))
        for name in _VALUE_COLUMNS
    }
    parsed_integers = {
        f"{name}_number": csv_text.parse_integer(F.col(name))
        for name in _INTEGER_COLUMNS
    }
    lines = with_columns_no_pushdown(
        with_columns_no_pushdown(lines, **field_values), **parsed_integers
    )
    return lines.selectExpr(
        *FILE_KEY,
        "file_name",
        "is_missing",
        "width IS NOT NULL AS has_header",
        "order_id_at > 0 AND greatest(barcode_at, customer_id_at) > 0 AS has_columns",
        "barcode_at > 0 AS has_barcode",
        "line_no",
        "line_text",
        "is_data",
        "is_data AND array_size(fields) <=> width AS is_well_formed",
        "fields",
        """CASE WHEN NOT is_data THEN NULL
                WHEN fields IS NULL THEN 'quoting'
                WHEN size(fields) != width THEN 'field_count'
                WHEN order_id IS NOT NULL AND order_id_number IS NULL
                  OR customer_id IS NOT NULL AND customer_id_number IS NULL THEN 'not_integer' END AS fault""",
        "barcode",
        "order_id_number AS order_id",
        "customer_id_number AS customer_id",
    )


def _find_header_position(name: str) -> Column:
    """Return a column's first 1-based position in the header, or 0 if it is absent or not required by the dataset."""
    applicable_datasets = [
        dataset
        for dataset, required_columns in REQUIRED_COLUMNS.items()
        if name in required_columns
    ]
    position = F.when(
        F.col("dataset").isin(applicable_datasets), F.array_position("header", name)
    )
    return F.coalesce(position, F.lit(0)).cast("int")
