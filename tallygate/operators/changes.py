"""Change data capture (CDC). A change has a key, its new values, ``is_deleted``, ``changed_at`` and ``change_id``.

Changes may arrive late or be duplicated; only their timestamp and ID determine which one is the latest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.operators.ordered import with_window_columns, last_non_null

CHANGE_ORDER = ("changed_at", "change_id")


def get_latest_changes(changes: DataFrame, *keys: str) -> DataFrame:
    """Return the latest change for each key. Uses an aggregation so that hot keys are reduced map-side."""
    value_cols = [
        name for name in changes.columns if name not in (*keys, *CHANGE_ORDER)
    ]
    latest = changes.groupBy(*keys).agg(
        F.max(F.struct(*CHANGE_ORDER, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*changes.columns)


def to_initial_changes(df: DataFrame) -> DataFrame:
    """Convert rows to changes with a null timestamp and ID, so that they sort before every real change."""
    return df.selectExpr(
        "*",
        "false AS is_deleted",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS change_id",
    )


def as_of_join(
    df: DataFrame,
    changes: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the struct ``output_col`` with the ``value_cols`` of the key's latest change at or before ``time_col``.

    Rows and changes are unioned and sorted into one timeline per key, which avoids a per-key Cartesian product.
    """
    queries = df.select(
        key,
        F.col(time_col).alias("changed_at"),
        F.lit(True).alias("_asks"),
        F.struct("*").alias("_row"),
    )
    history = changes.select(
        key,
        *CHANGE_ORDER,
        F.lit(False).alias("_asks"),
        F.struct(*value_cols).alias("_change"),
    )
    timeline = queries.unionByName(
        history.filter(F.isnotnull(key)), allowMissingColumns=True
    )
    filled = with_window_columns(
        timeline,
        [key],
        ["changed_at", "_asks", "change_id"],
        _state=last_non_null("_change"),
    )
    return filled.filter("_asks").select("_row.*", F.col("_state").alias(output_col))
