"""Window functions and ordered lists for groups too large for a single task.

A window or ``collect_list`` processes a whole group in one task. Here a hot group, or a whole table, is
range-partitioned into consecutive slices. Each slice is processed independently, and values that cross slice
boundaries come from a summary with one row per slice.

Sorting is ascending with nulls first; negate a column to sort descending. The sort columns should break any
ties that affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallygate.operators.joins import join_on, skew_join
from tallygate.operators.sizing import partition_by
from tallygate.operators.skew import detect_hot_keys
from tallygate.sources.folders import materialize

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowExpression:
    """A window expression and the rules for combining its results across the slices of a group."""

    within: Callable[[WindowSpec], Column]
    """Compute the local value from the rows of a single slice."""
    summary: Callable[[Column], Column]
    """Aggregate a slice into the value that other slices need, given each row's sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute the value carried into a slice from its group's summaries, in slice order."""
    merge: Callable[[Column, Column], Column]
    """Combine the local and carried values into the final result."""


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column | str) -> WindowExpression:
    """Return the sum of a non-null value up to and including the current row."""
    return WindowExpression(
        within=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda total, slice_window: F.coalesce(
            F.sum(total).over(_preceding_frame(slice_window)), F.lit(0)
        ),
        merge=lambda local, carried: local + carried,
    )


def long_row_number() -> WindowExpression:
    """Return the 1-based row number within the group as a 64-bit integer."""
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> WindowExpression:
    """Return the sum of a value over the whole group."""
    return WindowExpression(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.sum(value),
        carry=lambda total, slice_window: F.sum(total).over(
            _unbounded_frame(slice_window)
        ),
        merge=lambda local, carried: carried,
    )


def last_non_null(value: Column | str) -> WindowExpression:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowExpression(
        within=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(F.isnotnull(value), sort_key)),
        carry=lambda latest, slice_window: F.last(latest, ignorenulls=True).over(
            _preceding_frame(slice_window)
        ),
        merge=F.coalesce,
    )


def lag_value(value: Column | str) -> WindowExpression:
    """Return the previous row's value, which must be non-null. Wrap nullable values in a struct."""
    return WindowExpression(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_key: F.max_by(value, sort_key),
        carry=lambda last, slice_window: F.lag(last).over(slice_window),
        merge=F.coalesce,
    )


def lead_value(value: Column | str) -> WindowExpression:
    """Return the next row's value. ``value`` may be null only in a group's first row."""
    return WindowExpression(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda first, slice_window: F.lead(first).over(slice_window),
        merge=F.coalesce,
    )


def with_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    probe: DataFrame | None = None,
    **columns: WindowExpression,
) -> DataFrame:
    """Add window ``columns`` partitioned by ``keys``, or computed over the whole table if ``keys`` is empty.

    If ``rows`` is expensive to compute, pass a cheap DataFrame with the same hot keys as ``probe``.
    """
    if not keys:
        return _apply_window_by_slice(rows, keys, order_by, columns)
    is_hot = detect_hot_keys(rows if probe is None else probe, keys)
    if is_hot is None:
        return _apply_window_by_group(rows, keys, order_by, columns)
    if probe is not None:
        rows = materialize(rows)
    non_skewed = _apply_window_by_group(rows.filter(~is_hot), keys, order_by, columns)
    return non_skewed.unionByName(
        _apply_window_by_slice(rows.filter(is_hot), keys, order_by, columns)
    )


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    return rows.repartitionByRange(*keys, *order_by).withColumn(
        _SLICE_COLUMN, F.spark_partition_id()
    )


def _apply_window_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, WindowExpression],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {name: expr.within(window) for name, expr in columns.items()}
    )


def _apply_window_by_slice(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Mapping[str, WindowExpression],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both reads.
    sliced = materialize(_range_partition(rows, keys, order_by))
    slice_keys = [*keys, _SLICE_COLUMN]
    sort_key = F.struct(*order_by)
    slice_window = Window.partitionBy(*keys).orderBy(_SLICE_COLUMN)
    carried = (
        sliced.groupBy(*slice_keys)
        .agg(*(expr.summary(sort_key).alias(name) for name, expr in columns.items()))
        .select(
            *slice_keys,
            F.struct(
                *(
                    expr.carry(F.col(name), slice_window).alias(name)
                    for name, expr in columns.items()
                )
            ).alias("_received"),
        )
    )
    # Safe to broadcast: at most one row per shuffle partition plus one per hot key, regardless of table size.
    joined = join_on(
        _apply_window_by_group(sliced, slice_keys, order_by, columns),
        F.broadcast(carried),
        slice_keys,
        null_safe=True,
    )
    merged = {
        name: expr.merge(F.col(name), F.col("_received")[name])
        for name, expr in columns.items()
    }
    return joined.withColumns(merged).drop(_SLICE_COLUMN, "_received")


def collect_ordered_lists(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_by: Sequence[str],
    output_col: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Collect each key's values into an ordered array, keeping nulls and duplicates and breaking ties by value.

    A hot group is sorted and collected per slice, so its final task only concatenates the partial lists. The
    array must still fit in a single value. If a group can exceed that, number the rows with
    :func:`with_window_columns` and add a page number to the keys.
    """
    is_hot = detect_hot_keys(rows if probe is None else probe, keys)
    if is_hot is None:
        return _collect_sorted(rows, keys, value_col, order_by, output_col)
    rows = rows.select(*dict.fromkeys([*keys, *order_by, value_col]))
    if probe is not None:
        rows = materialize(rows)
    sliced = _range_partition(rows.filter(is_hot), keys, [*order_by, value_col])
    partials = _collect_sorted(
        sliced, [*keys, _SLICE_COLUMN], value_col, order_by, output_col
    )
    hot_lists = _collect_sorted(
        partials, keys, output_col, [_SLICE_COLUMN], output_col
    ).withColumn(output_col, F.flatten(output_col))
    return _collect_sorted(
        rows.filter(~is_hot), keys, value_col, order_by, output_col
    ).unionByName(hot_lists)


def _collect_sorted(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    entries = F.sort_array(
        F.collect_list(F.struct(*order_by, F.col(value_col).alias("_value")))
    )
    # Repartition first: map-side aggregation would add a sort without reducing the shuffle size.
    return (
        partition_by(rows, *keys)
        .groupBy(*keys)
        .agg(entries["_value"].alias(output_col))
    )


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number as ``place``.

    Spark reduces each partition to ``limit`` rows per group before the shuffle (for limits up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_rank(rows: DataFrame, **ranks: str) -> DataFrame:
    """Add descending ranks by non-null numeric columns. Tied values share a rank.

    Only the distinct values are sorted. Each rank rescans ``rows``, so it should be materialized.
    """
    ranked = rows
    for name, column in ranks.items():
        histogram = (
            rows.groupBy(column)
            .agg(F.count("*").alias("_rows"))
            .withColumn("_fall", -F.col(column))
        )
        cumulative = with_window_columns(
            histogram, [], ["_fall"], _through=running_sum("_rows")
        )
        rank_lookup = cumulative.select(
            column, (F.col("_through") - F.col("_rows") + 1).alias(name)
        )
        ranked = skew_join(ranked, rank_lookup, [column], probe=rows)
    return ranked.select(*rows.columns, *ranks)
