"""Helpers for referencing columns, replicating rows and adding expensive columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping it because file headers may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def repeated(rows: DataFrame, num_copies: Column, name: str) -> DataFrame:
    """Replicate each row ``num_copies`` times (must be positive), with a zero-based index in column ``name``.

    Explodes in two steps to avoid building a single array of ``num_copies`` elements for large counts.
    """
    block_size = 1 << 16
    blocks_df = rows.withColumn(
        name, F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(block_size)))
    )
    return blocks_df.withColumn(
        name,
        F.explode(F.sequence(name, F.least(F.col(name) + block_size, num_copies) - 1)),
    )


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, blocking predicate pushdown so their expressions are not re-evaluated.

    Spark pushes a filter below a projection by inlining the expressions once per reference, which compounds
    across chained parsing steps. It does not push a filter below a generator that the filter depends on.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )
