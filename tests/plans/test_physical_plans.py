"""Check the physical plan properties that the jobs rely on for performance at scale."""

import pytest

from tallygate.catalog import discover_jobs
from tallygate.operators.ordered import top_per_group
from tallygate.operators.skew import HOT_KEY_ROWS_SETTING
from tallygate.sources.tables import ORDERS
from tests.support import get_physical_plan, settings


@pytest.fixture
def plan_of(cluster_like, small_dir):
    with settings(
        cluster_like,
        {HOT_KEY_ROWS_SETTING: "1000000", "spark.sql.maxMetadataStringLength": "1000"},
    ):
        yield lambda name: get_physical_plan(
            discover_jobs()[name](cluster_like, small_dir)
        )


@pytest.mark.parametrize(
    "name",
    [
        "valid_order_lists",
        "validate_unique_barcodes",
        "orders_without_barcodes",
        "key_audit",
        "csv_read_by_header",
    ],
)
def test_row_level_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    plan_of, name
):
    plan = plan_of(name)
    assert not [
        node
        for node in ("Python", "Pandas", "Cartesian", "NestedLoop", "SinglePartition")
        if node in plan
    ]


def test_top_customers_prunes_columns_and_avoids_global_sort(plan_of):
    plan = plan_of("top_customers")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert "ReadSchema: struct<barcode:bigint,order_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(barcode), IsNotNull(order_id)]" in plan


def test_dropping_duplicates_uses_one_shuffle_and_no_window(plan_of):
    plan = plan_of("unique_barcode_rows")
    assert (
        plan.count("Exchange") == 1 and "partial_count" in plan and "Window" not in plan
    )


def test_sold_barcodes_uses_inner_join(plan_of):
    assert "LeftOuter" not in plan_of("sold_barcodes")


def test_filters_do_not_duplicate_csv_parsing(plan_of):
    lines_plan, blocks_plan = plan_of("csv_read_by_header").split("Union")
    first_blocks_plan, remaining_blocks_plan, _ = blocks_plan.split("FileScan")
    # Each line is parsed once, and each scan parses the headers once.
    assert [
        subplan.count("regexp_extract_all")
        for subplan in (lines_plan, first_blocks_plan, remaining_blocks_plan)
    ] == [1, 1, 1]
    assert [
        "Exchange" in subplan
        for subplan in (lines_plan, first_blocks_plan, remaining_blocks_plan)
    ] == [False, False, True]


def test_top_per_group_applies_limit_before_shuffle(spark, small_dir):
    orders = ORDERS.read(spark, small_dir)
    assert "row_number(), 5, Partial" in get_physical_plan(
        top_per_group(orders, ["customer_id"], [orders.seq], 5)
    )
