"""Streaming jobs that track every barcode or order must persist that state in tables, not in executor memory."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tallygate import StorageError
from tallygate.streaming import queries, sql
from tallygate.streaming.sightings import BarcodeOccurrences
from tests.support import assert_matches_sql, write_tables

NOON = datetime(2024, 1, 5, 12)
TABLES_PER_JOB = [
    ("stream_reconcile_order_lists", 4),
    ("stream_top_customers", 4),
    ("stream_duplicate_alerts", 2),
]


@pytest.mark.parametrize(("name", "tables"), TABLES_PER_JOB)
def test_job_recovers_from_failed_last_write_without_state_store(
    spark, stopper, tmp_path, name, tables
):
    def append_and_run(part, **rows_by_table):
        timestamped = {
            table: [(*row, NOON, NOON) for row in rows_by_table[table]]
            for table in rows_by_table
        }
        return getattr(queries, name)(
            spark,
            write_tables(tmp_path / "data", timestamped, part),
            str(tmp_path / "job"),
        )

    append_and_run(
        0,
        ticket_orders=[(1, 1, 10)],
        barcodes=[(5, 901, 1), (6, 902, 2), (7, 903, None)],
    )
    stopper.stop_after(tables - 1)
    with pytest.raises(StreamingQueryException, match="Stopped while writing"):
        append_and_run(
            1,
            ticket_orders=[(2, 2, 20)],
            barcodes=[(1, 901, 2), (8, 903, 1), (9, 904, 1)],
        )
    resumed_df = getattr(queries, name)(
        spark, str(tmp_path / "data"), str(tmp_path / "job")
    )
    assert_matches_sql(resumed_df, getattr(sql, name.upper()), str(tmp_path / "data"))
    assert not list((tmp_path / "job").rglob("*.delta"))


def test_missing_previous_occurrences_batch_raises(spark, tmp_path):
    with pytest.raises(StorageError, match="lacks batch 2"):
        BarcodeOccurrences(spark, str(tmp_path), []).record(
            spark.range(1).toDF("barcode"), 3
        )
