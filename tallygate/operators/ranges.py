"""Represent sets of integers as ranges."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.operators.ordered import with_window_columns, running_sum
from tallygate.sources.folders import materialize

_MAX_BLOCKS = 10_000
_MAX_RANGES = 1_024
# With many more ranges, the generated scan method exceeds the JVM's JIT size limit and runs far slower.
_RANGES_PER_FILTER = 32


def find_consecutive_ranges(
    df: DataFrame, column: str, block_bits: int = 16
) -> DataFrame:
    """Return ``first``, ``last`` and ``length`` for each maximal consecutive run in distinct, non-null integers.

    Uses gaps and islands: within a run, a value minus its row number is constant. Runs are first found within
    blocks of ``2 ** block_bits`` integers, and only those that touch a block boundary are sorted globally.
    """
    block = F.shiftright(column, block_bits)
    last_offset = (1 << block_bits) - 1
    run_id = F.col(column).bitwiseAND(last_offset) - F.row_number().over(
        Window.partitionBy("_block").orderBy(column)
    )
    block_runs = materialize(
        df.select(column, block.alias("_block"))
        .withColumn("_run", run_id)
        .groupBy("_block", "_run")
        .agg(
            F.min(column).alias("first"),
            F.max(column).alias("last"),
            F.count("*").alias("length"),
        )
        .drop("_block", "_run")
    )
    at_boundary = F.expr(
        f"first & {last_offset} = 0 OR last & {last_offset} = {last_offset}"
    )
    merged_runs = (
        with_window_columns(
            block_runs.filter(at_boundary),
            [],
            ["first"],
            _through=running_sum("length"),
        )
        .groupBy(
            (F.col("last").cast("decimal(20,0)") - F.col("_through")).alias("_run")
        )
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
        )
    )
    return block_runs.filter(~at_boundary).unionByName(merged_runs.drop("_run"))


def build_range_filters(
    df: DataFrame, column: str, max_ranges: int = _MAX_RANGES
) -> list[Column]:
    """Build disjoint predicates that together cover every integer in ``column``, and null if present.

    They may match other values too, but unlike a join they are pushed down to the file scan. The values are
    grouped into a bounded number of blocks, and the ranges exclude the widest gaps between those blocks.
    """
    for block_bits in range(8, 64, 8):
        blocks = (
            df.groupBy(F.shiftright(column, block_bits))
            .agg(F.min(column), F.max(column))
            .take(_MAX_BLOCKS)
        )
        if len(blocks) < _MAX_BLOCKS:
            break
    spans = sorted((low, high) for _, low, high in blocks if low is not None)
    predicates = [f"{column} IS NULL"] if len(spans) < len(blocks) else []
    if spans:
        gaps = {i: spans[i][0] - spans[i - 1][1] for i in range(1, len(spans))}
        widest_gaps = sorted(
            (i for i in gaps if gaps[i] > 1 << block_bits), key=gaps.get, reverse=True
        )
        splits = [0, *sorted(widest_gaps[: max_ranges - 1]), len(spans)]
        predicates += (
            f"{column} >= {spans[i][0]}L AND {column} <= {spans[end - 1][1]}L"
            for i, end in pairwise(splits)
        )
    batches = (
        predicates[i : i + _RANGES_PER_FILTER]
        for i in range(0, len(predicates), _RANGES_PER_FILTER)
    )
    return [F.expr(" OR ".join(batch)) for batch in batches]
