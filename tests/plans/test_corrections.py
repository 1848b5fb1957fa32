"""Merged tables must not depend on change feed batch boundaries, batch order, or interruptions."""

import pytest
from pyspark.sql import functions as F

from tallygate import StorageError
from tallygate.plans.corrections import sql
from tallygate.plans.corrections.lists import PublishedLists
from tallygate.plans.corrections.releases import TicketStore
from tallygate.plans.corrections.tables import barcode_table
from tallygate.sources.tables import BARCODE_CHANGES, BARCODES, ORDER_CHANGES, ORDERS
from tests.support import Stopped, assert_matches_sql, assert_rows


def split_changes_newest_first(changes):
    is_newer = F.expr("changed_at > TIMESTAMP_NTZ '2024-03-01 02:00:00'")
    return changes.filter(is_newer), changes.filter(~is_newer)


def test_barcode_upsert_handles_out_of_order_and_replayed_changes(
    spark, awkward_dir, tmp_path, stopper
):
    table = barcode_table(spark, str(tmp_path))
    changes = BARCODE_CHANGES.read(spark, awkward_dir)
    with pytest.raises(StorageError):
        table.merge(changes)
    table.start(BARCODES.read(spark, awkward_dir))
    stopper.stop_after(1)
    with pytest.raises(Stopped):
        table.merge(changes)
    for batch_df in split_changes_newest_first(changes):
        table.merge(batch_df)

    assert table.merge(changes).isEmpty()
    assert_matches_sql(table.current(), sql.BARCODE_UPSERT, awkward_dir)
    null_key_df = changes.filter("barcode IS NULL").distinct()
    assert_rows(table.quarantine.read().select(*changes.columns), null_key_df)


def test_ticket_store_applies_order_changes_merged_before_interruption(
    spark, awkward_dir, tmp_path, stopper
):
    store = TicketStore(spark, str(tmp_path))
    exports = ORDERS.read(spark, awkward_dir), BARCODES.read(spark, awkward_dir)
    newer_changes, older_changes = split_changes_newest_first(
        ORDER_CHANGES.read(spark, awkward_dir)
    )
    store.start(*exports)
    store.merge(older_changes)
    stopper.stop_after(2)
    with pytest.raises(Stopped, match="barcodes"):
        store.merge(newer_changes)

    store.start(*exports)
    store.merge(older_changes)
    assert_matches_sql(store.read(), sql.ORDER_UPSERT_WITH_RELEASE, awkward_dir)


def test_incremental_refresh_matches_full_rebuild(
    spark, awkward_dir, tmp_path, stopper
):
    lists = PublishedLists(spark, str(tmp_path / "refreshed"))
    feeds = (
        split_changes_newest_first(feed.read(spark, awkward_dir))
        for feed in (ORDER_CHANGES, BARCODE_CHANGES)
    )
    newer_changes, older_changes = zip(*feeds, strict=True)
    lists.start(ORDERS.read(spark, awkward_dir), BARCODES.read(spark, awkward_dir))
    lists.refresh(*older_changes)
    stopper.stop_after(4)
    with pytest.raises(Stopped, match="lists"):
        lists.refresh(*newer_changes)
    assert not lists.refresh(*older_changes).isEmpty()
    assert lists.refresh(*newer_changes).isEmpty()

    rebuilt = PublishedLists(spark, str(tmp_path / "rebuilt"))
    rebuilt.start(lists.orders.current(), lists.barcodes.current())
    assert_rows(lists.read(), rebuilt.read())
