"""Detect hot keys, which have too many rows for a single task.

Operators check for skew before building a plan. Without hot keys they use a regular join, window or list
aggregation; otherwise they spread those keys across tasks. Detection affects only the plan, never the result.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from tallygate.functions.columns import named

HOT_KEY_ROWS_SETTING = "spark.tallygate.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

TASK_BYTES_SETTING = "spark.tallygate.taskBytes"
DEFAULT_TASK_BYTES = 8 << 20

_MAX_TASKS = 50_000
_UNKNOWN_BYTES = 1 << 50

# Expected number of sampled rows for a key exactly at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 100


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark estimates ``rows`` to be small enough for a broadcast join, which avoids a shuffle."""
    return (
        rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _get_broadcast_threshold(rows)
    )


def source_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest source of ``rows``, or a very large value if it is unknown."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def has_only_small_sources(rows: DataFrame) -> bool:
    """Return whether every source of ``rows`` is within the broadcast threshold.

    Uses full source sizes, because Spark badly underestimates a projection of a few well-compressed key columns.
    """
    return source_bytes(rows) <= _get_broadcast_threshold(rows)


def estimate_task_count(*dfs: DataFrame, growth: float = 1) -> int | None:
    """Estimate the task count for the largest source of ``dfs``, given ``growth`` output rows per input row.

    Returns ``None`` to defer to Spark when one task per core is enough or the size is unknown.
    """
    spark = dfs[0].sparkSession
    size_bytes = max(map(source_bytes, dfs))
    num_tasks = math.ceil(
        size_bytes
        * growth
        / int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    )
    if (
        size_bytes >= _UNKNOWN_BYTES
        or num_tasks <= spark.sparkContext.defaultParallelism
    ):
        return None
    return min(num_tasks, _MAX_TASKS)


def _get_hot_key_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )


def max_skew_splits(rows: DataFrame) -> int:
    """Return the limit on both splits per hot key and the number of hot keys: four per shuffle partition.

    A key ranked below this many others fills under a quarter of an average partition, so it cannot overload a task.
    """
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def detect_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Sample ``rows`` and return a non-null predicate matching the hot keys, or ``None`` if there are none.

    The predicate references only the key columns, so it applies to any DataFrame that has them. For composite
    keys it also matches other combinations of the same values, which is cheap and does not affect results.
    """
    if has_only_small_sources(rows):
        return None
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / _get_hot_key_threshold(rows))
    sample_df = rows.sample(fraction, seed=0)
    num_tasks = estimate_task_count(rows, growth=fraction)
    if num_tasks and num_tasks > max_skew_splits(rows):
        # Repartitioning skips map-side aggregation, so reserve it for samples far too large for the shuffle partitions.
        sample_df = sample_df.repartition(num_tasks, *map(named, keys))
    grouped = sample_df.groupBy(*map(named, keys))
    return detect_hot_keys_from_counts(
        rows, grouped.agg((F.count("*") / fraction).alias("_rows")), keys, "_rows"
    )


def detect_hot_keys_from_counts(
    rows: DataFrame, counts: DataFrame, keys: Sequence[str], count_col: str
) -> Column | None:
    """Like :func:`detect_hot_keys`, but use precomputed ``counts`` of frequent keys instead of sampling ``rows``."""
    if has_only_small_sources(rows):
        return None
    hot_keys = (
        counts.filter(F.col(count_col) >= _get_hot_key_threshold(rows))
        .orderBy(F.desc(count_col))
        .take(max_skew_splits(rows))
    )
    if not hot_keys:
        return None
    return reduce(
        operator.and_,
        (
            _null_safe_isin(rows.schema[key], {row[key] for row in hot_keys})
            for key in keys
        ),
    )


def _null_safe_isin(field: StructField, values: set) -> Column:
    non_null_values = values - {None}
    if isinstance(field.dataType, TimestampNTZType):
        # A plain datetime literal would be interpreted in the local time zone.
        non_null_values = [
            F.lit(value.isoformat()).cast(field.dataType) for value in non_null_values
        ]
    return F.when(named(field.name).isNull(), None in values).otherwise(
        named(field.name).isin(*non_null_values)
    )
