from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallygate.operators import ordered
from tests.support import assert_rows, get_largest_task_share, settings

SCHEMA = "key string, at int, amount int, note string"


@pytest.fixture(scope="module")
def groups():
    rng = Random(1)
    sizes = {"hot": 90, None: 40, "cold": 4, "single": 1}
    return {
        key: [
            (key, i, rng.randint(-5, 5), f"note {i}" if i in (3, 70) else None)
            for i in range(size)
        ]
        for key, size in sizes.items()
    }


def make_shuffled_df(spark, groups):
    rows = [row for group in groups.values() for row in group]
    Random(2).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def reference_running_aggregates(group):
    amounts = [row[2] for row in group]
    last_note = None
    for row_number, row in enumerate(group, start=1):
        last_note = row[3] or last_note
        lag_and_lead = [None, *amounts][row_number - 1], [*amounts, None][row_number]
        yield *row, row_number, sum(amounts[:row_number]), sum(
            amounts
        ), last_note, *lag_and_lead


def compute_running_aggregates(df, keys):
    return ordered.with_window_columns(
        df,
        keys,
        ["at"],
        place=ordered.long_row_number(),
        so_far=ordered.running_sum("amount"),
        total=ordered.group_sum("amount"),
        last_note=ordered.last_non_null("note"),
        before=ordered.lag_value("amount"),
        after=ordered.lead_value("amount"),
    )


def test_running_aggregates_within_groups(any_route, groups):
    expected = [
        row for group in groups.values() for row in reference_running_aggregates(group)
    ]
    assert_rows(
        compute_running_aggregates(make_shuffled_df(any_route, groups), ["key"]),
        expected,
    )


def test_running_aggregates_without_partition_keys(any_route, groups):
    assert_rows(
        compute_running_aggregates(
            make_shuffled_df(any_route, {"hot": groups["hot"]}), []
        ),
        reference_running_aggregates(groups["hot"]),
    )


def test_collected_lists_preserve_order_nulls_and_duplicates(any_route, groups):
    lists_df = ordered.collect_ordered_lists(
        make_shuffled_df(any_route, groups), ["key"], "note", ["at"], "notes"
    )
    assert_rows(
        lists_df, [(key, [row[3] for row in group]) for key, group in groups.items()]
    )


def test_ties_have_equal_rank(any_route, groups):
    df = make_shuffled_df(any_route, groups)
    expected_df = df.withColumn("rank", F.rank().over(Window.orderBy(F.desc("amount"))))
    assert_rows(ordered.with_rank(df, rank="amount"), expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_skewed_group_is_split_across_tasks(cluster_like, keys):
    df = cluster_like.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    with settings(cluster_like, {"spark.sql.shuffle.partitions": "32"}):
        assert (
            get_largest_task_share(
                ordered.with_window_columns(
                    df, keys, ["id"], place=ordered.long_row_number()
                )
            )
            < 0.2
        )
