import pytest
from pyspark.sql import functions as F

from tallygate.operators.joins import join_on, many_to_many_join, skew_join
from tallygate.operators.skew import HOT_KEY_ROWS_SETTING, detect_hot_keys
from tests.support import assert_rows, get_largest_task_share, settings


def make_keyed_df(spark, keys, value_col):
    return spark.createDataFrame(
        [(key, i) for i, key in enumerate(keys)], f"key bigint, {value_col} int"
    )


def test_detects_hot_keys_by_sampling(cluster_like):
    df = cluster_like.range(30_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    with settings(cluster_like, {HOT_KEY_ROWS_SETTING: "2000"}):
        assert_rows(
            df.filter(detect_hot_keys(df, ["key"])).distinct(), [(-1,), (None,)]
        )
        assert detect_hot_keys(df.filter("key > 0"), ["key"]) is None


@pytest.mark.parametrize(
    "value",
    ["'A7'", "DATE '2024-03-10'", "TIMESTAMP_NTZ '2024-03-10 02:30:00'", "int(NULL)"],
)
def test_detects_composite_hot_keys_across_data_types(cluster_like, value):
    df = cluster_like.range(60).selectExpr(
        f"{value} AS one", "greatest(id, 39) AS other"
    )
    assert df.filter(detect_hot_keys(df, ["one", "other"])).count() == 40


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(cluster_like, how, null_safe):
    df = make_keyed_df(cluster_like, [1] * 20 + [None] * 20 + [9] * 20 + [2, 3], "own")
    lookup_df = make_keyed_df(cluster_like, [1, 1, None, 2, 4], "found").withColumn(
        "key", F.col("key").cast("int")
    )
    assert_rows(
        skew_join(df, lookup_df, ["key"], how, null_safe),
        join_on(df, lookup_df, ["key"], how, null_safe),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_many_to_many_join_handles_skew_on_either_or_both_sides(cluster_like, how):
    left_df = make_keyed_df(
        cluster_like, [1] * 15 + [3] * 12 + [None] * 12 + [2, 5, 7], "own"
    )
    right_df = make_keyed_df(
        cluster_like, [2] * 15 + [3] * 12 + [None] * 12 + [4] * 12 + [1, 5, 6], "found"
    )
    inaccurate_probe_df = right_df.union(make_keyed_df(cluster_like, [7] * 20, "found"))
    for probe_df in (None, inaccurate_probe_df):
        assert_rows(
            many_to_many_join(left_df, right_df, ["key"], how, probe_df),
            left_df.join(right_df, "key", how),
        )


def test_identical_hot_key_rows_are_distributed_across_tasks(cluster_like):
    df = cluster_like.range(0, 30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    lookup_df = cluster_like.range(30_000).selectExpr("id AS key", "-id AS found")
    with settings(cluster_like, {"spark.sql.shuffle.partitions": "16"}):
        assert get_largest_task_share(join_on(df, lookup_df, ["key"], "left")) > 0.33
        assert get_largest_task_share(skew_join(df, lookup_df, ["key"], "left")) < 0.12
        assert (
            get_largest_task_share(many_to_many_join(lookup_df, df, ["key"], "left"))
            < 0.12
        )
