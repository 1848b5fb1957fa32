"""Uniqueness, completeness and key constraint checks.

All checks treat null keys as equal and reject every row with a duplicate key, including the first occurrence.
``dropDuplicates`` is not used because it would keep one row. Keys are counted with an aggregation rather than
a window, so even a heavily skewed key is reduced to one row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallygate.errors import EmptyInputError
from tallygate.functions import bitsets
from tallygate.functions.columns import named
from tallygate.operators.joins import skew_join
from tallygate.operators.sizing import aggregate_by
from tallygate.operators.skew import has_only_small_sources
from tallygate.sources.folders import materialize

# Rejection reasons used when storing and logging invalid rows.
DUPLICATE_RULE = "Duplicate barcodes found"
NO_BARCODE_RULE = "Orders without barcodes found"
FAILED_CHECK_RULE = "Error occurred during validation"

_COPIES_COLUMN = "_copies"

DataFrameFactory = Callable[[], DataFrame]


class Validation:
    """A validation result, split into clean and rejected rows. Each DataFrame is built lazily on first access.

    ``counts`` provides row counts without building either one: its ``rows`` column sums to the total row count,
    and its ``clean`` column to the clean row count.
    """

    def __init__(
        self,
        clean: DataFrameFactory,
        rejects: DataFrameFactory,
        counts: DataFrameFactory,
        rule: str,
    ):
        self._clean = clean
        self._faulty = rejects
        self._tally = counts
        self.rule = rule

    @cached_property
    def clean(self) -> DataFrame:
        return self._clean()

    @cached_property
    def rejects(self) -> DataFrame:
        """The rejected rows, with a ``rule`` column naming the violated rule."""
        return self._faulty().withColumn("rule", F.lit(self.rule))

    def is_valid(self) -> bool:
        return self.rejects.isEmpty()

    def summary(self) -> DataFrame:
        """Return a single row with ``is_valid``, ``total_rows``, ``rejected_rows`` and ``clean_rows``."""
        totals = self._tally().selectExpr(
            "coalesce(sum(rows), 0) AS rows", "coalesce(sum(clean), 0) AS clean"
        )
        return totals.selectExpr(
            "rows = clean AS is_valid",
            "rows AS total_rows",
            "rows - clean AS rejected_rows",
            "clean AS clean_rows",
        )


def require_non_empty(df: DataFrame, label: str) -> None:
    if df.isEmpty():
        raise EmptyInputError(f"No data row in {label}.")


def null_rows(df: DataFrame, column: str) -> DataFrame:
    return df.filter(named(column).isNull())


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null. NaN values and nulls in other columns are kept."""
    return df.filter(named(column).isNotNull())


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    duplicate_keys = aggregate_by(df, keys, F.count("*").alias(_COPIES_COLUMN)).filter(
        F.col(_COPIES_COLUMN) > 1
    )
    # Duplicate keys are usually rare. Materializing gives Spark their true size, so the join can avoid a shuffle.
    return duplicate_keys if has_only_small_sources(df) else materialize(duplicate_keys)


def unique_rows(df: DataFrame, *keys: str, ranged: bool = False) -> DataFrame:
    """Return the rows whose key occurs exactly once, using a single aggregation that keeps one-row groups.

    If ``ranged`` is set, the result is range-partitioned by key.
    """
    non_key_aggs = [
        F.first(named(name)).alias(name) for name in df.columns if name not in keys
    ]
    groups = aggregate_by(
        df, keys, F.count("*").alias(_COPIES_COLUMN), *non_key_aggs, ranged=ranged
    )
    return groups.filter(F.col(_COPIES_COLUMN) == 1).select(*map(named, df.columns))


def filter_valid_keys(df: DataFrame, key: str, ranged: bool = False) -> DataFrame:
    """Return the rows that satisfy a primary key constraint on ``key``: non-null and unique."""
    return unique_rows(drop_null_rows(df, key), key, ranged=ranged)


def duplicate_rows(df: DataFrame, *keys: str) -> DataFrame:
    """Return every row whose key occurs more than once."""
    return skew_join(
        df,
        _find_duplicate_keys(df, keys).drop(_COPIES_COLUMN),
        keys,
        "left_semi",
        null_safe=True,
        sized=True,
    )


def with_key_count(df: DataFrame, *keys: str) -> DataFrame:
    """Add a ``copies`` column with the total number of rows that have each row's key."""
    counted = skew_join(
        df, _find_duplicate_keys(df, keys), keys, "left", null_safe=True, sized=True
    )
    return counted.withColumn("copies", F.coalesce(_COPIES_COLUMN, F.lit(1))).drop(
        _COPIES_COLUMN
    )


def flag_duplicates(
    df: DataFrame, column: str, rule: str = DUPLICATE_RULE
) -> DataFrame:
    """Like :func:`validate_unique`, but return a single DataFrame in which ``rule`` is null for clean rows."""
    return with_key_count(df, column).withColumn(
        "rule", F.when(F.col("copies") > 1, rule)
    )


def validate_unique(
    df: DataFrame, column: str, rule: str = DUPLICATE_RULE, within: Sequence[str] = ()
) -> Validation:
    """Reject every row with a duplicate value in ``column``, optionally scoped to groups defined by ``within``.

    If the check cannot run, for example because the column is missing, all rows are rejected and the error
    message is included in their rule.
    """
    keys = [*within, column]
    try:
        # Triggers analysis only, which catches missing columns and ungroupable types without running a job.
        key_counts = df.groupBy(*map(named, keys)).agg(
            F.count("*").alias(_COPIES_COLUMN)
        )
    except AnalysisException as error:
        cause = error.getMessage().splitlines()[0]
        return _split_by_condition(df, F.lit(False), f"{FAILED_CHECK_RULE}: {cause}")
    counts = key_counts.selectExpr(
        f"{_COPIES_COLUMN} AS rows", f"int({_COPIES_COLUMN} = 1) AS clean"
    )
    return Validation(
        lambda: unique_rows(df, *keys),
        lambda: duplicate_rows(df, *keys),
        lambda: counts,
        rule,
    )


def validate_not_null(
    df: DataFrame, column: str, rule: str = NO_BARCODE_RULE
) -> Validation:
    """Reject every row with a null in ``column``."""
    return _split_by_condition(df, named(column).isNotNull(), rule)


def _split_by_condition(df: DataFrame, is_clean: Column, rule: str) -> Validation:
    def build_counts() -> DataFrame:
        return df.select(F.lit(1).alias("rows"), is_clean.cast("int").alias("clean"))

    return Validation(
        lambda: df.filter(is_clean), lambda: df.filter(~is_clean), build_counts, rule
    )


def profile_column(df: DataFrame, column: str) -> DataFrame:
    """Return a single row with ``row_count``, ``has_null`` and ``has_duplicate``, even for empty input."""
    value = named(column)
    if isinstance(df.select(value).schema[0].dataType, IntegralType):
        group_key = bitsets.word_index(value)
        distinct_count = F.bit_count(F.bit_or(bitsets.bit_mask(value)))
    else:
        group_key, distinct_count = value, F.lit(1)
    groups = df.groupBy(group_key.alias("key")).agg(
        F.count("*").alias("size"), distinct_count.alias("different")
    )
    return groups.selectExpr(
        "coalesce(sum(size), 0) AS row_count",
        "count_if(key IS NULL) > 0 AS has_null",
        "count_if(size > coalesce(different, 1)) > 0 AS has_duplicate",
    )


def find_key_violations(
    df: DataFrame, primary_key: str, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Return one row per input row and violated constraint, with ``violation`` and ``bad_value`` columns.

    Null foreign keys are allowed. The referenced column in ``parent_df`` must have the same name as the foreign key.
    """

    def with_violation(invalid_df: DataFrame, violation: str, column: str) -> DataFrame:
        return invalid_df.withColumns(
            {"violation": F.lit(violation), "bad_value": named(column)}
        )

    duplicates = duplicate_rows(drop_null_rows(df, primary_key), primary_key)
    parent_keys = aggregate_by(parent_df, [foreign_key])
    orphans = skew_join(
        drop_null_rows(df, foreign_key),
        parent_keys,
        [foreign_key],
        "left_anti",
        sized=True,
    )
    return (
        with_violation(null_rows(df, primary_key), "null_key", primary_key)
        .unionByName(with_violation(duplicates, "repeated_key", primary_key))
        .unionByName(with_violation(orphans, "missing_parent", foreign_key))
    )
