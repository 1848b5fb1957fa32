"""Tests for the tables that jobs persist alongside their results. All CSV data is synthetic."""

import json
from datetime import datetime

from tallygate.operators.validation import DUPLICATE_RULE, NO_BARCODE_RULE
from tallygate.plans.deliveries import queries as deliveries
from tallygate.plans.quality import queries as quality
from tallygate.plans.quality.relational import RelationalStore
from tallygate.plans.sales import queries as sales
from tallygate.plans.sales.holders import HolderTable
from tallygate.sources.stored import get_latest_version_path
from tallygate.sources.tables import BARCODES, CUSTOMERS, ORDERS
from tests.support import assert_rows, fetch_rows, write_tables

DROPS = [
    (1, "barcode,order_id\nB,1\nA,1\nB,\n", "customer_id,order_id\n9,1\n8,2\n"),
    (2, "barcode,order_id\nA,1\nC,one\n", "order_id,customer_id\n1,7\n"),
    (3, "code,order_id\nA,1\n", "order_id,customer_id\n1,7\n"),
]


def drops_dir(tmp_path):
    rows = [
        (drop_id, datetime(2024, 1, 1), f"b{drop_id}.csv", barcodes, "o.csv", orders)
        for drop_id, barcodes, orders in DROPS
    ]
    return write_tables(tmp_path / "data", {"csv_drops": rows})


def read_latest_table(spark, base_dir, table=""):
    return spark.read.parquet(
        f"{get_latest_version_path(spark, str(base_dir))}/{table}"
    )


def test_failures_and_rejects_are_recorded_per_drop(spark, tmp_path):
    order_lists_df = deliveries.reconcile_csv_drops(
        spark, drops_dir(tmp_path), str(tmp_path)
    )
    assert_rows(order_lists_df, [(1, 9, 1, "['B', 'A']")])
    assert_rows(
        read_latest_table(spark, tmp_path, "stopped"),
        [(2, "barcodes_unreadable"), (3, "column_missing")],
    )
    assert_rows(
        read_latest_table(spark, tmp_path, "rejects"),
        [
            (1, DUPLICATE_RULE, '"barcode": B, "order_id": 1'),
            (1, DUPLICATE_RULE, '"barcode": B, "order_id": None'),
            (1, NO_BARCODE_RULE, '"order_id": 2, "customer_id": 8, "barcode": None'),
        ],
    )


def test_quarantined_lines_include_source_file(spark, tmp_path):
    deliveries.csv_bad_line_quarantine(spark, drops_dir(tmp_path), str(tmp_path))
    assert_rows(
        read_latest_table(spark, tmp_path),
        [(2, "barcodes", "b2.csv", 3, "not_integer", "C,one")],
    )


def test_file_validation_error_rejects_only_that_file(spark, tmp_path):
    deliveries.quarantine_on_error(spark, drops_dir(tmp_path), str(tmp_path))
    rejected_df = read_latest_table(spark, tmp_path / "rejected").selectExpr(
        "drop_id", "line_no", "left(rule, 5)"
    )
    assert_rows(rejected_df, [(1, 2, "Dupli"), (1, 4, "Dupli"), (3, 2, "Error")])
    assert_rows(
        read_latest_table(spark, tmp_path / "clean").select("drop_id", "barcode"),
        [(1, "A"), (2, "A"), (2, "C")],
    )


def test_relational_store_satisfies_key_constraints_after_reload(
    spark, small_dir, tmp_path
):
    first_load_df = quality.relational_store_load(spark, small_dir, str(tmp_path))
    assert_rows(
        quality.relational_store_load(spark, small_dir, str(tmp_path)), first_load_df
    )

    store = RelationalStore(spark, str(tmp_path))
    customers, orders, barcodes = (
        store.table(table.name).collect() for table in (CUSTOMERS, ORDERS, BARCODES)
    )
    assert set(customers) == set(fetch_rows(small_dir, "FROM ticket_customers"))
    assert len({row.order_id for row in orders} - {None}) == len(orders)
    assert len({row.barcode for row in barcodes} - {None}) == len(barcodes)
    assert {row.customer_id for row in orders} <= {
        None,
        *(row.customer_id for row in customers),
    }
    assert {row.order_id for row in barcodes} <= {
        None,
        *(row.order_id for row in orders),
    }
    assert (
        store.quarantine().count()
        == first_load_df.count() - len(customers) - len(orders) - len(barcodes)
        > 0
    )


def test_resolved_table_has_one_row_per_barcode(spark, awkward_dir, tmp_path):
    quality.first_claim_resolution(spark, awkward_dir, str(tmp_path))
    expected = fetch_rows(
        awkward_dir, "SELECT DISTINCT barcode FROM barcodes WHERE barcode IS NOT NULL"
    )
    assert_rows(read_latest_table(spark, tmp_path).select("barcode"), expected)


def test_holder_lookup_is_pruned_to_one_bucket(spark, small_dir, tmp_path):
    holders = sales.ticket_holder_table(spark, small_dir, str(tmp_path)).collect()
    table = HolderTable(spark, str(tmp_path))
    for holder in holders[::1000]:
        assert table.lookup(holder.barcode).collect() == [holder]
    assert table.lookup(-1).isEmpty()
    assert len(table.lookup(-1).inputFiles()) == 1 < len(table.read().inputFiles())


def test_voucher_export_writes_plain_json_and_preserves_names(
    spark, awkward_dir, tmp_path
):
    pages_df = sales.customer_voucher_export(spark, awkward_dir, str(tmp_path))
    documents = [
        json.loads(line)
        for part in tmp_path.rglob("part-*.json")
        for line in part.read_bytes().splitlines()
    ]
    customer_names = dict(fetch_rows(awkward_dir, "FROM ticket_customers"))

    assert len(documents) == pages_df.count() > 0
    for document in documents:
        assert document["customer_name"] == customer_names.get(document["customer_id"])
        assert document["tickets"] == sum(
            len(order["barcodes"]) for order in document["orders"]
        )
