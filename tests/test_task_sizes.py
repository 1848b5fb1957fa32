"""No single task may process a large share of the input, even when the session has few shuffle partitions."""

from datetime import datetime

import pytest

from tallygate.catalog import discover_jobs
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    settings,
    collect_task_metrics,
    write_tables,
)
from tests.test_expected_results import get_expected_sql

SMALL_TASK_SETTINGS = CLUSTER_LIKE_SETTINGS | {
    "spark.sql.shuffle.partitions": "2",
    "spark.tallygate.taskBytes": "16000",
}
NOON = datetime(2024, 1, 5, 12)
IDS = range(10**6, 10**6 + 16_000)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory) -> str:
    """Write the edge-case tables plus many orders with up to eight barcode rows each.

    The hot keys are one heavily duplicated barcode and the null order ID of unused barcodes.
    """
    tables = generate_edge_case_tables()
    barcodes = [
        (i, i if i % 17 else IDS[0], i - i % 8 if i % 19 else None, NOON, NOON)
        for i in IDS
    ]
    orders = [(i, i, i % 7, NOON, NOON) for i in IDS[::8]]
    tables |= {
        "barcodes": [*tables["barcodes"], *barcodes],
        "ticket_orders": [*tables["ticket_orders"], *orders],
    }
    return write_tables(tmp_path_factory.mktemp("busy"), tables)


def measure_shuffle_rows_per_task(
    spark, run_dir, data_dir: str, name: str
) -> list[int]:
    """Run a job, verify its result, and return the number of shuffle records each task read."""
    out_dir = str(run_dir / "result")
    with settings(spark, SMALL_TASK_SETTINGS):
        tasks = collect_task_metrics(
            spark,
            run_dir / "log",
            lambda: discover_jobs()[name](spark, data_dir).write.parquet(out_dir),
        )
    assert_matches_sql(spark.read.parquet(out_dir), get_expected_sql(name), data_dir)
    return [task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks]


def test_weekly_ranking_tasks_each_read_under_a_quarter_of_customers(spark, tmp_path):
    rows = [(i, i, i, NOON, NOON) for i in IDS]
    data_dir = write_tables(
        tmp_path / "data", {"ticket_orders": rows, "barcodes": rows}
    )
    assert (
        max(
            measure_shuffle_rows_per_task(
                spark, tmp_path, data_dir, "stream_top_customers"
            )
        )
        < len(IDS) / 4
    )


def test_refresh_has_bounded_per_task_and_total_shuffle_reads(
    spark, tmp_path, busy_dir
):
    rows_per_task = measure_shuffle_rows_per_task(
        spark, tmp_path, busy_dir, "order_list_refresh"
    )
    assert max(rows_per_task) < len(IDS) / 4 and sum(rows_per_task) < 5 * len(IDS)
