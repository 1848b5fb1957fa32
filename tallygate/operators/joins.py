"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallygate.errors import InputError
from tallygate.functions.columns import named
from tallygate.operators.skew import (
    is_broadcastable,
    detect_hot_keys,
    has_only_small_sources,
    max_skew_splits,
    estimate_task_count,
)

_SALT_COLUMN = "_salt"
_LEFT_PRESERVING_JOINS = ("left", "left_anti")


def require_columns(df: DataFrame, columns: Sequence[str], label: str) -> None:
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise InputError(
            f"The {label} input lacks column {', '.join(missing)}; it has {df.columns}."
        )


def require_compatible_key_types(left: DataFrame, right: DataFrame, key: str) -> None:
    """Reject joining a string key to a non-string key. Spark would cast implicitly and fail only on a bad value."""
    types = [side.schema[key].dataType for side in (left, right)]
    if isinstance(types[0], StringType) != isinstance(types[1], StringType):
        raise InputError(
            f"Unable to join on {key}: {types[0].simpleString()} against {types[1].simpleString()}."
        )


def _filter_joinable_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    for key in keys:
        df = df.filter(named(key).isNotNull())
    return df


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    sized: bool = False,
) -> DataFrame:
    """Join on ``keys``, keeping one copy of each key column. With ``null_safe``, null keys match each other.

    With ``sized``, large inputs use a shuffle hash join with a partition count based on their size, so ``left`` is
    not sorted. ``right`` is the build side: it must have few rows per key and be no larger than its sources.
    """
    aliases = {key: f"_other_{key}" for key in keys}
    num_partitions = estimate_task_count(left, right) if sized else None
    if num_partitions and not is_broadcastable(right):
        # Spark shuffles the left side to match the right side's partitioning.
        if not null_safe:
            return left.join(
                right.repartition(num_partitions, *map(named, keys)).hint(
                    "shuffle_hash"
                ),
                list(keys),
                how,
            )
        # Wrap the keys in arrays, because array equality treats null elements as equal.
        left_keys, right_keys = (
            [F.array(named(name)) for name in names]
            for names in (keys, aliases.values())
        )
        build_side = (
            right.withColumnsRenamed(aliases)
            .repartition(num_partitions, *right_keys)
            .hint("shuffle_hash")
        )
        array_conditions = [
            left_key == right_key
            for left_key, right_key in zip(left_keys, right_keys, strict=True)
        ]
        return left.join(build_side, array_conditions, how).drop(*aliases.values())
    if not null_safe:
        return left.join(right, list(keys), how)
    conditions = [named(key).eqNullSafe(named(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
    probe: DataFrame | None = None,
    sized: bool = False,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a ``lookup`` table with few rows per key.

    Rows with hot keys are salted with their partition ID. This preserves their existing distribution, even
    for identical rows, and is deterministic across task retries. Only lookup rows with hot keys are
    replicated for every salt value.

    ``how`` is inner, left, left_semi or left_anti. If ``df`` is expensive to compute, pass a cheap
    DataFrame with the same hot keys as ``probe``, such as the one it was derived from. For ``sized``, see
    :func:`join_on`.
    """
    probe = df if probe is None else probe
    is_hot = None
    if not has_only_small_sources(probe) and not is_broadcastable(lookup):
        is_hot = detect_hot_keys(
            (
                probe
                if null_safe or how in _LEFT_PRESERVING_JOINS
                else _filter_joinable_rows(probe, keys)
            ),
            keys,
        )
    return salted_join(df, lookup, keys, is_hot, how, null_safe, sized)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: str = "inner",
    null_safe: bool = False,
    sized: bool = False,
) -> DataFrame:
    """Join like :func:`skew_join` with a precomputed ``is_hot`` predicate, such as one reused in a loop."""
    if is_hot is None or is_broadcastable(lookup):
        return join_on(df, lookup, keys, how, null_safe, sized)
    num_salts = max_skew_splits(df)
    salted = df.withColumn(
        _SALT_COLUMN, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = lookup.withColumn(
        _SALT_COLUMN,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return join_on(
        salted, replicated, [*keys, _SALT_COLUMN], how, null_safe, sized
    ).drop(_SALT_COLUMN)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join where either side may have duplicate or hot keys.

    Keys that are hot on the right, detected from ``probe`` if given, are joined with the sides swapped.
    """
    is_hot = detect_hot_keys(
        _filter_joinable_rows(right if probe is None else probe, keys), keys
    )
    if is_hot is None:
        return skew_join(left, right, keys, how)
    hot_left = left.filter(is_hot)
    hot_right = right.filter(is_hot)
    non_skewed = skew_join(left.filter(~is_hot), right.filter(~is_hot), keys, how)
    joined = non_skewed.unionByName(skew_join(hot_right, hot_left, keys))
    if how == "inner":
        return joined
    unmatched = skew_join(
        hot_left, hot_right.select(*keys).distinct(), keys, "left_anti"
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)
