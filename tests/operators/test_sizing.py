import pytest
from pyspark.sql import functions as F

from tallygate.operators.joins import join_on
from tallygate.operators.sizing import aggregate_by
from tallygate.operators.skew import TASK_BYTES_SETTING, estimate_task_count
from tallygate.sources.folders import materialize
from tests.support import assert_rows, get_physical_plan, settings


@pytest.fixture
def rows(cluster_like):
    """Yield a skewed DataFrame where a third of the keys are null, a third are 1, and the rest are unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 1 ELSE id END AS key"
    with settings(cluster_like, {TASK_BYTES_SETTING: "2000"}):
        yield materialize(cluster_like.range(3_000).selectExpr(key_expr, "id"))


def test_task_count_scales_with_input_size_when_known(spark, rows):
    assert estimate_task_count(rows, growth=10) > 9 * estimate_task_count(rows)
    assert estimate_task_count(spark.range(3)) is None
    assert (
        estimate_task_count(rows, spark.createDataFrame([(1,)], "key bigint")) is None
    )


@pytest.mark.parametrize("ranged", [False, True])
def test_aggregate_by_matches_group_by_on_skewed_data(rows, ranged):
    assert_rows(
        aggregate_by(rows, ["key"], F.sum("id"), ranged=ranged),
        rows.groupBy("key").sum("id"),
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_sized_join_shuffles_each_side_once_without_sorting(rows, how, null_safe):
    lookup_df = rows.filter("id < 3").withColumnRenamed("id", "found")
    joined_df = join_on(rows, lookup_df, ["key"], how, null_safe, sized=True)
    assert get_physical_plan(joined_df).count(
        "Exchange"
    ) == 2 and "Sort" not in get_physical_plan(joined_df)
    assert_rows(joined_df, join_on(rows, lookup_df, ["key"], how, null_safe))
