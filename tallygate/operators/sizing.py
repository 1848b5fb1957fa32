"""Shuffles whose partition count scales with the input size.

Spark caps the task count at the session's shuffle partition count and coalesces partitions by compressed size. IDs
compress so well that one task ends up hashing or sorting millions of them. Here each task gets a fixed amount of
input instead. Like hot key detection, this affects only the execution plan, not the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tallygate.functions.columns import named
from tallygate.operators.skew import (
    detect_hot_keys,
    has_only_small_sources,
    estimate_task_count,
)

# An aggregation does not buffer a key's rows, so only keys that are hot in this sample fraction are handled separately.
_PROBE_FRACTION = 0.1


def partition_by(
    df: DataFrame, *keys: Column | str, ranged: bool = False, growth: int = 1
) -> DataFrame:
    """Repartition into :func:`estimate_task_count` partitions by key hash or, if ``ranged``, by key range."""
    repartition = df.repartitionByRange if ranged else df.repartition
    num_partitions = estimate_task_count(df, growth=growth)
    return repartition(num_partitions, *keys) if num_partitions else repartition(*keys)


def aggregate_by(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    probe: DataFrame | None = None,
    ranged: bool = False,
) -> DataFrame:
    """Aggregate by high-cardinality, nearly unique keys. Without ``aggregates``, return the distinct keys.

    Map-side aggregation of such rows would hold a whole file split in memory, so on large inputs it is used
    only for hot keys. With ``ranged``, the output for the other keys is range-partitioned.

    If ``df`` is expensive to compute, pass a cheap ``probe`` DataFrame with some of the keys and the same hot values.
    """
    key_cols = [named(key) for key in keys]

    def aggregate(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy(*key_cols).agg(*aggregates)
            if aggregates
            else subset.select(*key_cols).distinct()
        )

    if estimate_task_count(df) is None:
        return (
            aggregate(df).repartitionByRange(*key_cols)
            if ranged and not has_only_small_sources(df)
            else aggregate(df)
        )
    probe = df if probe is None else probe
    probe_keys = [key for key in keys if key in probe.columns] or keys
    is_hot = detect_hot_keys(
        probe.select(*map(named, probe_keys)).sample(_PROBE_FRACTION, seed=1),
        probe_keys,
    )
    if is_hot is None:
        return aggregate(partition_by(df, *key_cols, ranged=ranged))
    return aggregate(partition_by(df.filter(~is_hot), *key_cols, ranged=ranged)).union(
        aggregate(df.filter(is_hot))
    )
