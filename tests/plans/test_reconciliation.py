import logging
import re
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tallygate import (
    ConfigError,
    EmptyInputError,
    InputError,
    reconcile,
    reconcile_files,
)
from tallygate.operators.validation import DUPLICATE_RULE, NO_BARCODE_RULE
from tallygate.plans.reconciliation import backfill, sql
from tallygate.plans.reconciliation.backfill import MonthlyBackfill
from tallygate.plans.reconciliation.ledger import ReconciliationLedger
from tallygate.plans.reconciliation.rejects import RejectTable
from tallygate.sources.csv_files import read_written_csv
from tallygate.sources.tables import BARCODES, ORDERS
from tests.support import (
    Stopped,
    PublishFaultInjector,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    settings,
)

# 904 is sold twice and 907 is both sold and unused; order 5 has two customers and order 99 is unknown.
ORDERS_CSV = (
    "order_id,customer_id\n1,100\n2,100\n3,200\n4,300\n5,400\n5,500\n6,600\n,700\n"
)
BARCODES_CSV = "barcode,order_id\n903,1\n901,1\n902,2\n904,3\n904,4\n905,3\n906,5\n907,2\n907,\n908,\n909,99\n,1\n"
LISTS_SCHEMA = "customer_id bigint, order_id bigint, barcodes string"
PAGES_SCHEMA = "customer_id bigint, order_id bigint, page_no bigint, barcodes string"
LISTS_WITHOUT_DUPLICATES = [
    (100, 1, "[903, 901]"),
    (400, 5, "[906]"),
    (500, 5, "[906]"),
]
NOON = datetime(2024, 5, 6, 12, 0, 7, tzinfo=UTC)


@pytest.fixture
def run_files(spark, tmp_path):
    def run(barcodes=BARCODES_CSV, orders=ORDERS_CSV, **options):
        for name, text in (("codes.csv", barcodes), ("sales.csv", orders)):
            if text is not None:
                (tmp_path / name).write_text(text)
        return reconcile_files(
            spark,
            tmp_path / "codes.csv",
            tmp_path / "sales.csv",
            tmp_path / "out",
            **options,
        )

    return run


def test_report_policy_keeps_duplicates_in_all_results(spark, run_files):
    report = run_files(top_n=3, duplicates="report")

    expected = [
        *LISTS_WITHOUT_DUPLICATES,
        (100, 2, "[902, 907]"),
        (200, 3, "[904, 905]"),
        (300, 4, "[904]"),
    ]
    assert_rows(read_written_csv(spark, report.lists_path, LISTS_SCHEMA), expected)
    assert report.top_customers == [(100, 4), (200, 2), (300, 1)]
    assert report.unused_barcodes == 2
    assert report.rejected_rows == {DUPLICATE_RULE: 4, NO_BARCODE_RULE: 3}


def test_duplicates_are_dropped_by_default(spark, run_files, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "tallygate"):
        report = run_files(top_n=3)

    assert re.fullmatch(r"sales_codes_\d{14}\.csv", Path(report.lists_path).name)
    assert_rows(
        read_written_csv(spark, report.lists_path, LISTS_SCHEMA),
        [*LISTS_WITHOUT_DUPLICATES, (100, 2, "[902]"), (200, 3, "[905]")],
    )
    assert report.top_customers == [(100, 3), (200, 1), (400, 1)]
    assert "Unused barcodes: 1" in caplog.text and "100 with 3 tickets" in caplog.text

    duplicate_rows = ((904, 3), (904, 4), (907, 2), (907, None))
    duplicate_rejects = [
        f'"barcode": {code}, "order_id": {order}' for code, order in duplicate_rows
    ]
    no_barcode_rejects = [
        f'"order_id": {order}, "customer_id": {customer}, "barcode": None'
        for order, customer in ((1, 100), (4, 300), (6, 600), (None, 700))
    ]
    rejects_df = (
        RejectTable(spark, f"{tmp_path}/out/rejects").read().select("rule", "record")
    )
    assert_rows(
        rejects_df,
        [
            *((DUPLICATE_RULE, text) for text in duplicate_rejects),
            *((NO_BARCODE_RULE, text) for text in no_barcode_rejects),
        ],
    )


def test_string_barcodes_are_paginated(spark, run_files):
    report = run_files(
        "order_id,barcode\n1,B\n1,007\n1,7\n", barcode_type="string", page_size=2
    )
    assert_rows(
        read_written_csv(spark, report.lists_path, PAGES_SCHEMA),
        [(100, 1, 1, "['B', '007']"), (100, 1, 2, "['7']")],
    )


def test_skewed_order_across_input_splits_produces_one_list(cluster_like, run_files):
    codes = list(range(3_000, 0, -1))
    with settings(cluster_like, {"spark.sql.files.maxPartitionBytes": "6000"}):
        report = run_files(
            "barcode,order_id\n" + "".join(f"{code},1\n0,2\n" for code in codes)
        )
    assert_rows(
        read_written_csv(cluster_like, report.lists_path, LISTS_SCHEMA),
        [(100, 1, str(codes))],
    )
    assert report.rejected_rows == {DUPLICATE_RULE: 3_000, NO_BARCODE_RULE: 7}


@pytest.mark.parametrize("place", [0, 202])
def test_infers_string_type_from_non_numeric_barcode_at_any_position(
    spark, run_files, place
):
    lines = ["007,1", "7,2", *(f"{code}," for code in range(100, 300))]
    lines.insert(place, "A7,3")
    report = run_files("\n".join(["barcode,order_id", *lines]))
    expected = [(100, 1, "['007']"), (100, 2, "['7']"), (200, 3, "['A7']")]
    assert_rows(read_written_csv(spark, report.lists_path, LISTS_SCHEMA), expected)


def test_rejects_preserve_extra_source_fields(spark, run_files, tmp_path):
    run_files(
        "gate,barcode,order_id\nb,1,1\n,1,\n",
        "order_id,desk.no,customer_id\n1,7,100\n1,8,100\n",
    )
    rejects_df = (
        RejectTable(spark, f"{tmp_path}/out/rejects")
        .read()
        .select("rule", "extra_fields")
    )
    duplicate_rejects = [
        (DUPLICATE_RULE, '"gate": b'),
        (DUPLICATE_RULE, '"gate": None'),
    ]
    assert_rows(
        rejects_df,
        [
            *duplicate_rejects,
            (NO_BARCODE_RULE, '"desk.no": 7'),
            (NO_BARCODE_RULE, '"desk.no": 8'),
        ],
    )


@pytest.mark.parametrize("duplicates", ["drop", "report"])
def test_ledger_matches_independently_computed_results(
    cluster_like, awkward_dir, duplicates
):
    orders = ORDERS.read(cluster_like, awkward_dir)
    barcodes = BARCODES.read(cluster_like, awkward_dir)
    expected = reconcile(orders, barcodes, duplicates, ["seq"])
    ledger = ReconciliationLedger.build(
        orders,
        barcodes.selectExpr("*", "floor(seq / 50) AS split_no", "seq AS row_no"),
        duplicates,
    )
    assert_rows(ledger.order_lists(), expected.order_lists())
    assert_rows(ledger.rejects().drop("extra_fields"), expected.rejects())
    assert_rows(ledger.top_customers(5), expected.top_customers(5))
    assert_rows(ledger.unused_count(), expected.unused_count())


def test_rerun_is_idempotent(run_files, tmp_path):
    first_report = run_files(started_at=NOON)
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert first_report.run_id == "sales_codes_20240506120007"
    assert run_files(started_at=NOON) == first_report
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


@pytest.mark.parametrize(
    ("arguments", "error", "message"),
    [
        ({"barcodes": None}, InputError, "codes.csv"),
        ({"barcodes": None, "orders": None}, InputError, "sales.csv"),
        ({"barcodes": ""}, InputError, "no header"),
        ({"orders": ORDERS_CSV + "x,1\n"}, InputError, "'x' in column order_id"),
        ({"orders": "order,customer_id\n1,1\n"}, InputError, "lacks column order_id"),
        (
            {"barcodes": "barcode,order_id\n", "orders": "order_id,customer_id\n"},
            EmptyInputError,
            "barcodes file",
        ),
        (
            {"barcodes": "barcode,order_id\n", "orders": ""},
            EmptyInputError,
            "barcodes file",
        ),
        ({"orders": "order_id,customer_id\n\n"}, EmptyInputError, "orders file"),
        ({"top_n": -1}, ConfigError, "negative"),
        ({"page_size": 0}, ConfigError, "page"),
        ({"duplicates": "keep"}, ConfigError, "policy"),
    ],
)
def test_invalid_input_or_config_raises_and_writes_no_output(
    run_files, tmp_path, arguments, error, message
):
    with pytest.raises(error, match=message):
        run_files(**arguments)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("duplicates", ["drop", "report"])
def test_lists_match_customer_totals_regardless_of_partitioning(
    spark, awkward_dir, duplicates
):
    orders = ORDERS.read(spark, awkward_dir)
    barcodes = BARCODES.read(spark, awkward_dir)
    result = reconcile(orders, barcodes, duplicates, ["seq"])
    lists = result.order_lists().collect()
    totals = result.top_customers(999).collect()

    assert sum(len(row.barcodes) for row in lists) == sum(
        row.total_barcodes for row in totals
    )
    assert_rows(
        reconcile(
            orders.repartition(5), barcodes.repartition(7), duplicates, ["seq"]
        ).order_lists(),
        lists,
    )


def test_reject_table_appends_once_per_run_id(spark, tmp_path):
    table = RejectTable(spark, str(tmp_path))
    for run_id, record in (
        ("007", "first"),
        ("a/b: 100%", "second"),
        ("007", "repeated"),
    ):
        table.add_run(
            spark.createDataFrame([(DUPLICATE_RULE, record)], ["rule", "record"]),
            run_id,
            NOON,
        )
    rejects_df = table.read().selectExpr(
        "run_id", "record", "unix_seconds(rejected_at)"
    )
    assert_rows(
        rejects_df,
        [("007", "first", NOON.timestamp()), ("a/b: 100%", "second", NOON.timestamp())],
    )


def test_backfill_resumes_after_mid_month_interruption(
    spark, small_dir, tmp_path, monkeypatch
):
    fault_injector = PublishFaultInjector()
    monkeypatch.setattr(backfill, "publish", fault_injector.publish)
    job = MonthlyBackfill(spark, str(tmp_path))
    inputs = ORDERS.read(spark, small_dir), BARCODES.read(spark, small_dir)

    fault_injector.stop_after(3)
    with pytest.raises(Stopped):
        job.run(*inputs)
    assert job.finished_months() == ["2023-11-01", "2023-12-01"]
    assert job.read().select("order_month").distinct().count() == 2
    mtimes_before = get_file_mtimes(tmp_path)

    assert job.run(*inputs)[0] == "2024-01-01"
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert_matches_sql(job.read(), sql.RECONCILE_BACKFILL_WITH_RESTART, small_dir)
