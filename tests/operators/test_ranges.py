from functools import reduce
from random import Random

import pytest
from pyspark.sql import DataFrame

from tallygate.operators.ranges import find_consecutive_ranges, build_range_filters
from tallygate.sources.folders import materialize
from tests.support import assert_rows, get_physical_plan

LOWEST, HIGHEST = -(2**63), 2**63 - 1


def numbers(spark, values):
    return spark.createDataFrame([(value,) for value in values], "code bigint")


@pytest.mark.parametrize("block_bits", [0, 2, 16])
def test_consecutive_ranges_merge_across_blocks(cluster_like, block_bits):
    ranges = [
        (LOWEST, LOWEST + 1),
        (-9, 13),
        (15, 15),
        (17, 18),
        (20, 23),
        (28, 31),
        (HIGHEST - 5, HIGHEST),
    ]
    values = [value for first, last in ranges for value in range(first, last + 1)]
    Random(0).shuffle(values)
    result_df = find_consecutive_ranges(
        numbers(cluster_like, values), "code", block_bits
    )
    assert_rows(result_df, [(first, last, last - first + 1) for first, last in ranges])


def test_range_filters_exclude_largest_gaps(spark):
    (range_filter,) = build_range_filters(
        numbers(spark, [LOWEST, 1_000, 3_000, 900_000, None]), "code", max_ranges=3
    )
    filtered_df = numbers(
        spark, [LOWEST, -5, 1_000, 2_000, 3_000, 4_000, 900_000, HIGHEST, None]
    ).filter(range_filter)
    assert_rows(
        filtered_df, [(LOWEST,), (1_000,), (2_000,), (3_000,), (900_000,), (None,)]
    )


def test_sparse_values_each_match_exactly_one_range_filter(spark):
    sparse_df = spark.range(30_000).selectExpr("xxhash64(id) AS code")
    matched_df = reduce(
        DataFrame.union,
        map(sparse_df.filter, build_range_filters(sparse_df, "code", max_ranges=100)),
    )
    assert_rows(matched_df, sparse_df)
    assert build_range_filters(numbers(spark, []), "code") == []


def test_range_filter_is_pushed_down_to_file_scan(spark):
    filtered_df = materialize(spark.range(1_000)).filter(
        *build_range_filters(spark.range(70, 80), "id")
    )
    assert (
        "PushedFilters: [IsNotNull(id), GreaterThanOrEqual(id,70), LessThanOrEqual(id,79)]"
        in get_physical_plan(filtered_df)
    )
