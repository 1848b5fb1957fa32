"""The cost of a micro-batch must scale with the rows it affects, not with the size of the history."""

from datetime import datetime, timedelta

import pytest

from tallygate.streaming import queries, sql
from tests.support import assert_matches_sql, count_rows_read, settings, write_tables

# The broadcast threshold is low enough that the test histories use the large-table lookup path.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "8k",
    "spark.sql.shuffle.partitions": "2",
}
AGENCY_CUSTOMER_ID = 0


def at(order_id: int) -> datetime:
    return datetime(2024, 1, 1) + timedelta(minutes=5 * order_id)


def sales(order_ids: range) -> dict[str, list[tuple]]:
    """Generate order and barcode rows.

    Every other order belongs to the agency, forming one continuous burst. Two in three orders have a barcode.
    """
    return {
        "ticket_orders": [
            (i, i, i if i % 2 else AGENCY_CUSTOMER_ID, at(i), at(i)) for i in order_ids
        ],
        "barcodes": [(i, 10**9 + i, i, at(i), at(i)) for i in order_ids if i % 3],
    }


def next_batch(history_size: int) -> dict[str, list[tuple]]:
    """Generate 60 new orders, plus late-arriving orders, barcodes and barcode changes for the oldest day."""
    batch = sales(range(history_size, history_size + 60))
    now = at(history_size)
    batch["ticket_orders"] += [
        (-1, -1, AGENCY_CUSTOMER_ID, at(8), now),
        (-2, 7, 99, at(7), now),
    ]
    batch["barcodes"] += [(-1, 10**9 + 4, 5, at(5), now), (-2, 1, 6, at(6), now)]
    batch["barcode_changes"] = [
        (order_id, 10**9 + order_id, None, False, now)
        for order_id in (1, history_size - 1)
    ]
    return batch


@pytest.mark.parametrize(
    "name",
    [
        "stream_reconcile_order_lists",
        "stream_duplicate_alerts",
        "stream_overdue_orders",
        "stream_top_customers",
        "stream_order_bursts",
        "stream_stock_and_order_counts",
    ],
)
def test_rows_read_stay_bounded_as_history_grows_tenfold(spark, tmp_path, name):
    def measure_rows_read(history_size: int) -> int:
        run_dir = tmp_path / str(history_size)
        job = getattr(queries, name)
        batch = next_batch(history_size)
        data_dir = write_tables(run_dir / "data", sales(range(history_size)))
        job(spark, data_dir, str(run_dir / "job"))
        if name == "stream_stock_and_order_counts":
            del batch["barcodes"]
        write_tables(run_dir / "data", batch, part=1)
        results = []
        rows_read = count_rows_read(
            spark,
            run_dir / "log",
            lambda: results.append(job(spark, data_dir, str(run_dir / "job"))),
        )
        assert_matches_sql(results[0], getattr(sql, name.upper()), data_dir)
        return rows_read

    with settings(spark, LARGE_TABLE_SETTINGS):
        small_history_reads = measure_rows_read(7_680)
        large_history_reads = measure_rows_read(76_800)
    assert large_history_reads <= 1.5 * small_history_reads, (
        small_history_reads,
        large_history_reads,
    )
