"""Format lists and rows as strings for output files and rejected records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygate.functions.columns import named

# Null placeholder and item separator used in formatted output.
NULL_TEXT = "None"
SEPARATOR = ", "


def list_to_text(column: str, quoted: bool = False) -> Column:
    """Format an array as ``[903, None, 901]``, or as ``['A7', '007']`` if ``quoted``. A null array stays null.

    Single quotes and backslashes in quoted items are escaped with a backslash.
    """
    items = F.col(column).cast("array<string>")
    if quoted:
        items = F.transform(items, _quote)
    return F.concat(F.lit("["), F.array_join(items, SEPARATOR, NULL_TEXT), F.lit("]"))


def _quote(item: Column) -> Column:
    return F.concat(F.lit("'"), F.regexp_replace(item, r"['\\]", r"\\$0"), F.lit("'"))


def row_to_text(columns: Sequence[str]) -> Column:
    """Some columns of a row as ``"barcode": 41, "order_id": None``: no braces, and values unquoted."""
    fields = (
        F.concat(
            F.lit(f'"{name}": '),
            F.coalesce(named(name).cast("string"), F.lit(NULL_TEXT)),
        )
        for name in columns
    )
    return F.concat_ws(SEPARATOR, *fields)


def fields_to_text(names: Column, values: Column) -> Column:
    """Like :func:`row_to_text`, for per-row string arrays of names and values. Return null if either array is null."""

    def format_field(name: Column, value: Column) -> Column:
        return F.concat(
            F.lit('"'), name, F.lit('": '), F.coalesce(value, F.lit(NULL_TEXT))
        )

    return F.array_join(F.zip_with(names, values, format_field), SEPARATOR)
