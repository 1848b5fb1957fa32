"""Streaming results must match batch results regardless of micro-batch boundaries, failures and restarts."""

import os
from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tallygate.sources.tables import BARCODES, ORDERS
from tallygate.streaming import queries, sql
from tallygate.streaming.drop_ingest import DropIngest
from tallygate.streaming.hourly_counts import HourlyCounts
from tallygate.streaming.overdue_orders import OverdueOrders
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    CLUSTER_LIKE_SETTINGS,
    assert_matches_sql,
    assert_rows,
    settings,
    write_tables,
)

# Number of table writes in a micro-batch that succeed before the injected failure.
WRITES_BEFORE_FAILURE = {
    "stream_reconcile_order_lists": 2,
    "stream_csv_drop_ingest": 0,
    "stream_duplicate_alerts": 0,
    "stream_overdue_orders": 0,
    "stream_top_customers": 2,
    "stream_hourly_barcode_counts": 0,
    "stream_order_bursts": 2,
    "stream_stock_and_order_counts": 2,
}


def at(minutes: float) -> datetime:
    return datetime(2024, 1, 5, 12) + timedelta(minutes=minutes)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends files to the input tables, runs a job on them and returns its result."""
    part_numbers = count()

    def append_and_run(job, **tables):
        return job(
            spark,
            write_tables(tmp_path / "data", tables, next(part_numbers)),
            str(tmp_path / "job"),
        )

    return append_and_run


@pytest.mark.parametrize("name", WRITES_BEFORE_FAILURE)
def test_out_of_order_batches_match_sql_after_restart(
    spark, deliver, stopper, tmp_path, name
):
    job = getattr(queries, name)
    tables = generate_edge_case_tables(seed=1)
    batches = [
        {table: rows[offset::3] for table, rows in tables.items()}
        for offset in range(3)
    ]
    if name == "stream_stock_and_order_counts":
        for batch, barcode_rows in zip(
            batches, (tables["barcodes"], [], []), strict=True
        ):
            batch["barcodes"] = barcode_rows

    deliver(job, **batches[0])
    stopper.stop_after(WRITES_BEFORE_FAILURE[name])
    with pytest.raises(StreamingQueryException, match="Stopped while writing"):
        deliver(job, **batches[1])
    with settings(spark, CLUSTER_LIKE_SETTINGS):
        assert_matches_sql(
            deliver(job, **batches[2]),
            getattr(sql, name.upper()),
            str(tmp_path / "data"),
        )


def test_barcode_is_retracted_when_duplicate_arrives(deliver):
    job = queries.stream_reconcile_order_lists
    assert deliver(job, barcodes=[(5, 901, 1, None, at(0))]).isEmpty()
    assert_rows(
        deliver(job, ticket_orders=[(1, 1, 10, None, at(1))]),
        [(10, 1, "ready", 1, "[901]")],
    )
    assert_rows(
        deliver(job, barcodes=[(2, 901, None, None, at(2))]),
        [(10, 1, "waiting", 0, None)],
    )


def test_late_order_merges_two_bursts(deliver):
    def make_orders(*minutes):
        return [(minute, minute, 10, at(minute), at(99)) for minute in minutes]

    bursts_df = deliver(
        queries.stream_order_bursts, ticket_orders=make_orders(0, 1, 2, 22, 23, 24)
    )
    assert_rows(bursts_df, [(10, at(0), at(2), 3), (10, at(22), at(24), 3)])
    assert_rows(
        deliver(queries.stream_order_bursts, ticket_orders=make_orders(12, 23)),
        [(10, at(0), at(24), 7)],
    )
    assert_rows(
        deliver(queries.stream_order_bursts, ticket_orders=make_orders(34, 45)),
        [(10, at(0), at(34), 8)],
    )


def test_order_shared_by_merged_bursts_is_counted_once(deliver):
    def make_orders(ids_by_minute):
        return [
            (minute, order_id, 10, at(700 + minute), at(999))
            for minute, order_id in ids_by_minute.items()
        ]

    deliver(
        queries.stream_order_bursts,
        ticket_orders=make_orders({0: 1, 1: 2, 19: 2, 21: 3, 22: 4, 60: 5}),
    )
    across_midnight_df = deliver(
        queries.stream_order_bursts, ticket_orders=make_orders({10: 5, 11: 1})
    )
    assert_rows(across_midnight_df, [(10, at(700), at(722), 5)])


def test_barcode_issued_on_time_clears_alert(spark, deliver, tmp_path):
    job = queries.stream_overdue_orders
    assert (
        deliver(job, ticket_orders=[(1, 1, 10, at(0), at(0))]).first().status
        == "missing"
    )
    alerts = OverdueOrders(spark, str(tmp_path / "job"))
    assert [alerts.read(as_of=at(minutes)).count() for minutes in (60, 61)] == [0, 1]
    assert (
        deliver(job, barcodes=[(1, 901, 1, at(60.5), at(61))]).first().status == "late"
    )
    assert deliver(job, barcodes=[(2, 902, 1, at(60), at(5_000))]).isEmpty()


def test_late_rows_are_quarantined_once(spark, deliver, tmp_path):
    job = queries.stream_hourly_barcode_counts
    one_day = 24 * 60
    deliver(
        job,
        barcodes=[(1, 901, 1, at(0), at(one_day)), (2, 902, 1, at(0), at(one_day + 1))],
    )
    assert_rows(
        deliver(
            job, barcodes=[(3, 903, 1, None, at(0)), (4, 904, None, at(59), at(0))]
        ),
        [(at(0), 1, 1, 1)],
    )
    quarantined_df = HourlyCounts(spark, str(tmp_path / "job")).set_aside()
    assert_rows(
        quarantined_df.select("seq", "reason"), [(2, "late"), (3, "no_issue_time")]
    )


def test_redelivered_drop_lines_are_deduplicated(spark, deliver, tmp_path):
    def make_drop(drop_id, text):
        return drop_id, at(-drop_id), f"{drop_id}.csv", text, "orders.csv", None

    deliver(
        queries.stream_csv_drop_ingest,
        csv_drops=[make_drop(1, "h\r\n\nA"), make_drop(2, "h\r\n\nA")],
    )
    registry_df = deliver(
        queries.stream_csv_drop_ingest,
        csv_drops=[make_drop(3, "h\r\n\nA"), make_drop(4, "other")],
    )
    assert_rows(
        registry_df.select("drop_id", "copies", "barcode_lines"), [(3, 3, 1), (4, 1, 0)]
    )
    lines_df = DropIngest(spark, str(tmp_path / "job")).lines()
    assert_rows(
        lines_df.select("line_no", "line_text"), [(1, "h"), (3, "A"), (1, "other")]
    )


def test_file_with_old_modification_time_is_processed(spark, deliver, tmp_path):
    deliver(queries.stream_duplicate_alerts, barcodes=[(1, 901, 1, None, at(0))])
    data_dir = write_tables(
        tmp_path / "data", {"barcodes": [(2, 901, 2, None, at(1))]}, part=7
    )
    os.utime(f"{data_dir}/barcodes.parquet/part-7.parquet", (1e9, 1e9))
    assert (
        queries.stream_duplicate_alerts(spark, data_dir, str(tmp_path / "job"))
        .first()
        .copies
        == 2
    )


def test_job_with_trigger_interval_stays_active(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", {"ticket_orders": [(1, 1, 10, at(0), at(0))]}
    )
    job = OverdueOrders(spark, str(tmp_path / "job"), interval="1 second")
    (query,) = job.start(
        ORDERS.stream(spark, data_dir, maxFilesPerTrigger=1),
        BARCODES.stream(spark, data_dir),
    )
    try:
        query.processAllAvailable()
        assert query.isActive and job.read().count() == 1
    finally:
        query.stop()
