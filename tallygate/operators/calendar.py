"""Time series with one row per calendar day.

These windows run in a single partition. That is safe because their input is already aggregated to one row
per day, so its size is bounded by the date range regardless of the source size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_totals(date_col: str, *dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` and sum all other columns by ``date_col``, treating missing values as 0."""
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in combined.columns
        if name != date_col
    ]
    return combined.groupBy(date_col).agg(*sums)


def fill_missing_days(daily: DataFrame, date_col: str) -> DataFrame:
    """Add a row of zeros for each missing day between the first and last dates."""
    gap_end = F.coalesce(
        F.date_sub(F.lead(date_col).over(Window.orderBy(date_col)), 1), date_col
    )
    expanded = daily.withColumn("_until", gap_end).withColumn(
        "_day", F.explode(F.sequence(date_col, "_until"))
    )
    is_original = F.col("_day") == F.col(date_col)
    metrics = [
        F.when(is_original, F.col(name)).otherwise(0).alias(name)
        for name in daily.columns
        if name != date_col
    ]
    return expanded.select(F.col("_day").alias(date_col), *metrics)


def cumulative_sum(value: Column | str, date_col: str) -> Column:
    return F.sum(value).over(Window.orderBy(date_col))


def trailing_sum(value: Column | str, date_col: str, days: int) -> Column:
    """Sum over the previous ``days`` calendar days, excluding the current day. An empty window sums to 0."""
    return F.coalesce(
        F.sum(value).over(
            Window.orderBy(F.unix_date(date_col)).rangeBetween(-days, -1)
        ),
        F.lit(0),
    )
