"""Boundary cases for each job's rules, with hand-computed expected results. Names and logs are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from tallygate.catalog import discover_jobs
from tallygate.operators.validation import DUPLICATE_RULE, NO_BARCODE_RULE
from tallygate.plans.quality.duplicates import classify_duplicates
from tests.support import assert_rows, write_tables

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


def at(day: int, seconds: float = 0) -> datetime:
    return datetime(2023, 12, 31) + timedelta(days=day, seconds=seconds)


def make_date(day: int) -> date:
    return at(day).date()


def make_export_rows(*rows: tuple) -> list[tuple]:
    """Build order or barcode export rows from two IDs and up to two optional timestamps. ``seq`` starts at 1."""
    return [
        (seq, *row, *[at(1)] * (4 - len(row))) for seq, row in enumerate(rows, start=1)
    ]


def drops(*files: tuple[str | None, str | None]) -> list[tuple]:
    return [
        (drop_id, at(1), "b.csv", barcodes, "o.csv", orders)
        for drop_id, (barcodes, orders) in enumerate(files, 1)
    ]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, *options, **tables: discover_jobs()[name](
        spark, write_tables(tmp_path, tables), *options
    )


def test_run_report_treats_two_null_barcodes_as_duplicates(run):
    orders = make_export_rows((1, 10), (1, 10), (2, None), (None, 30))
    barcodes = make_export_rows(
        (901, 1), (902, 2), (903, 2), (903, None), (None, 1), (None, None)
    )
    common_metrics = {
        "barcode_rows": 6,
        "order_rows": 4,
        "duplicate_rows": 4,
        "order_lists": 2,
    }
    metrics = {
        "report": common_metrics
        | {"rejected_order_rows": 3, "sold_rows": 4, "unused_barcodes": 2, "top_2": 2},
        "drop": common_metrics
        | {"rejected_order_rows": 1, "sold_rows": 3, "unused_barcodes": 0, "top_2": 1},
    }
    expected = [
        (policy, metric, None, value)
        for policy in metrics
        for metric, value in metrics[policy].items()
    ]
    result_df = run("reconcile_run_report", ticket_orders=orders, barcodes=barcodes)
    assert_rows(
        result_df, [*expected, ("report", "top_1", 10, 2), ("drop", "top_1", 10, 2)]
    )


def test_any_column_can_be_checked_for_uniqueness(run):
    result_df = run(
        "validate_unique_barcodes",
        "issued_at",
        barcodes=make_export_rows((901, 1, None), (902, 1, None), (902, 2)),
    )
    assert_rows(
        result_df,
        [
            (1, 901, 1, 2, DUPLICATE_RULE),
            (2, 902, 1, 2, DUPLICATE_RULE),
            (3, 902, 2, 1, None),
        ],
    )


def test_key_audit_matches_invalid_parents_and_does_not_flag_nulls_as_duplicates(run):
    orders = make_export_rows((1, 10), (1, 11), (None, None))
    barcodes = make_export_rows((901, 1), (None, 7), (None, None))
    assert_rows(
        run(
            "key_audit",
            ticket_customers=[(10, "A")],
            ticket_orders=orders,
            barcodes=barcodes,
        ),
        [
            ("ticket_orders", 1, "repeated_key", 1),
            ("ticket_orders", 2, "repeated_key", 1),
            ("ticket_orders", 2, "missing_parent", 11),
            ("ticket_orders", 3, "null_key", None),
            ("barcodes", 2, "null_key", None),
            ("barcodes", 2, "missing_parent", 7),
            ("barcodes", 3, "null_key", None),
        ],
    )


def test_ledger_classifies_each_row_by_first_matching_rule(run):
    barcodes = make_export_rows(
        (None, None),
        (None, 1),
        (1, None),
        (1, 1, None, at(32)),
        (2, None),
        (3, 9),
        (4, 2),
        (5, 1),
    )
    assert_rows(
        run(
            "barcode_ledger",
            ticket_orders=make_export_rows((1, 10), (2, 10), (2, 10)),
            barcodes=barcodes,
        ),
        [
            (JANUARY, "no_barcode", 2, 0, 1),
            (JANUARY, "duplicate", 1, 1, 0),
            (FEBRUARY, "duplicate", 1, 1, 1),
            (JANUARY, "unused", 1, 1, 0),
            (JANUARY, "unknown_order", 1, 1, 1),
            (JANUARY, "repeated_order", 1, 1, 1),
            (JANUARY, "sold", 1, 1, 1),
        ],
    )


def test_scorecard_alerts_only_above_twice_the_trailing_seven_day_baseline(run):
    barcodes_by_day = {
        1: [0, 1, 2, 3],
        8: [0, 4],
        16: [0, 5, 6, 7],
        23: [0, 0, 8],
        31: [0],
    }
    barcodes = make_export_rows(
        *(
            (code, 1, None, at(day))
            for day, codes in barcodes_by_day.items()
            for code in codes
        )
    )
    assert_rows(
        run(
            "daily_quality_scorecard",
            ticket_orders=make_export_rows((1, 10), (2, 10, None, at(8))),
            barcodes=barcodes,
        ),
        [
            (make_date(1), 4, 1, 1, 0, False, False),
            (make_date(8), 2, 1, 1, 1, False, True),
            (make_date(16), 4, 1, 0, 0, False, False),
            (make_date(23), 3, 2, 0, 0, True, False),
            (make_date(31), 1, 1, 0, 0, False, False),
        ],
    )


def test_duplicate_classification_counts_distinct_customers_across_orders(run):
    shared_orders = [
        *((8, customer) for customer in range(10, 16)),
        *((9, customer) for customer in range(14, 20)),
    ]
    orders = make_export_rows(
        (1, 10), (2, 10), (2, None), (3, 30), (3, 31), *shared_orders
    )
    orders_by_barcode = {
        1: [3, 3],
        2: [None, None],
        3: [1, None],
        4: [1, 2, 77],
        5: [1, 3],
        6: [1, 3, 8, 9],
        7: [1],
        None: [1, 3],
    }
    barcodes = make_export_rows(
        *(
            (code, order)
            for code, order_ids in orders_by_barcode.items()
            for order in order_ids
        )
    )
    assert_rows(
        run("duplicate_barcode_kinds", ticket_orders=orders, barcodes=barcodes),
        [
            (1, 2, 0, 1, 2, "sent_again"),
            (2, 2, 2, 0, 0, "sent_again"),
            (3, 2, 1, 1, 1, "sold_and_unused"),
            (4, 3, 0, 3, 1, "several_orders"),
            (5, 2, 0, 2, 3, "several_customers"),
            (6, 4, 0, 4, 12, "several_customers"),
        ],
    )


def test_duplicate_classification_avoids_join_explosion_on_hot_key(spark):
    orders = spark.range(100_000).selectExpr("1L AS order_id", "id AS customer_id")
    barcodes = spark.range(200_000).selectExpr("id div 2 AS barcode", "1L AS order_id")
    assert_rows(
        classify_duplicates(barcodes, orders).groupBy("customer_count").count(),
        [(100_000, 100_000)],
    )


def test_policy_impact_shares_ranks_on_ties(run):
    orders = make_export_rows((1, 10), (2, None), (3, 30), (4, 40))
    barcodes = make_export_rows((1, 1), (1, 1), (2, 2), (3, 2), (4, 3))
    result_df = run("duplicate_policy_impact", ticket_orders=orders, barcodes=barcodes)
    assert_rows(
        result_df, [(10, 2, 0, 1, 1, 3), (None, 2, 2, 0, 1, 1), (30, 1, 1, 0, 3, 2)]
    )


def test_fulfilment_marks_order_with_only_null_barcode_as_lost(run):
    orders = make_export_rows((1, 10), (1, 11), (2, 10), (3, 10), (4, 10), (None, 10))
    barcodes = make_export_rows((1, 1), (2, 2), (3, 2), (3, None), (None, 3))
    expected = [
        (1, 1, 0, 0, "complete"),
        (2, 1, 1, 0, "partial"),
        (3, 0, 0, 1, "lost"),
        (4, 0, 0, 0, "never_issued"),
    ]
    assert_rows(
        run("order_fulfilment_status", ticket_orders=orders, barcodes=barcodes),
        expected,
    )


def test_null_customer_is_not_an_ownership_conflict(run):
    orders = make_export_rows(
        (1, None), (1, 10), (1, 10), (2, 21), (2, 20), (3, 30), (None, 1), (None, 2)
    )
    result_df = run(
        "contested_orders",
        ticket_orders=orders,
        barcodes=make_export_rows((1, 1), (1, 1), (None, 1)),
    )
    assert_rows(
        result_df, [(1, 3, 1, None, 10, 2, 4, False), (2, 2, 2, 21, 20, 0, 0, True)]
    )


def test_schema_inference_ignores_malformed_lines(run):
    text = f'a,"b,",c,d,e\n007,{"9" * 19},TRUE, 1,\n"-1",1,false,1,""\nx,y\n'
    assert_rows(
        run("csv_schema_inference", csv_drops=drops((text, None))).drop(
            "drop_id", "dataset"
        ),
        [
            (1, "a", "bigint", 2, 0),
            (2, "b,", "double", 2, 0),
            (3, "c", "boolean", 2, 0),
            (4, "d", "string", 2, 0),
            (5, "e", "string", 0, 2),
        ],
    )


def test_cross_drop_duplicates_ignore_redelivered_files(run):
    texts = [
        "barcode\nA\nA\n007\nB",
        "barcode\nA\nA\n007\nB",
        'x,barcode\n1,"A"\n1,7\nB',
        "Barcode\nB",
        None,
    ]
    assert_rows(
        run(
            "cross_drop_duplicates", csv_drops=drops(*((text, None) for text in texts))
        ),
        [("A", 2, 3, 1, 3)],
    )


def test_rejects_are_traced_to_full_source_lines(run):
    barcodes = 'barcode,order_id,note\n007,,"gate, b"\n\n007,1,\n,01,x\n7,1,'
    orders = "customer_id,order_id\n5,1\n6,2"
    assert_rows(
        run(
            "reject_source_trace",
            csv_drops=drops((barcodes, orders), (barcodes, f"{orders}\n7,two")),
        ),
        [
            (
                1,
                DUPLICATE_RULE,
                None,
                2,
                None,
                '"barcode": 007, "order_id": None, "note": gate, b',
            ),
            (
                1,
                DUPLICATE_RULE,
                None,
                4,
                None,
                '"barcode": 007, "order_id": 1, "note": None',
            ),
            (
                1,
                NO_BARCODE_RULE,
                2,
                5,
                '"customer_id": 5, "order_id": 1',
                '"barcode": None, "order_id": 01, "note": x',
            ),
            (1, NO_BARCODE_RULE, 3, None, '"customer_id": 6, "order_id": 2', None),
        ],
    )


def head(day: str, message: str) -> str:
    return f"2024-01-{day} 00:00:01,500 - app - WARNING - run.py - {message}"


def bare(order: object) -> str:
    return f'"order_id": {order}, "customer_id": None, "barcode": None'


def test_logged_row_uses_last_valid_header_in_same_file(run):
    duplicate_line = '"barcode": -41, "order_id": None'
    lines = [
        duplicate_line,
        head("05", f"{DUPLICATE_RULE}  "),
        head("32", "Done"),
        duplicate_line,
        bare(1),
        f"{duplicate_line} ",
        head("06", "Done"),
    ]
    log = [
        *(
            (10 * seq, "a.log", line)
            for seq, line in enumerate([*lines, duplicate_line])
        ),
        (35, "b.log", duplicate_line),
    ]
    assert_rows(
        run("error_log_import", error_log=log),
        [(30, "a.log", at(5, 1.5), DUPLICATE_RULE, -41, None, None)],
    )


def test_recurring_rejects_require_multiple_dates(run):
    first_header, second_header = (head(day, NO_BARCODE_RULE) for day in ("05", "07"))
    lines = [
        first_header,
        *map(bare, [1, 1, 2, 3, None]),
        first_header,
        bare(3),
        second_header,
        *map(bare, [1, 2, None]),
    ]
    log = [(seq, "a.log", line) for seq, line in enumerate(lines)]
    result_df = run(
        "recurring_rejects",
        error_log=log,
        barcodes=make_export_rows((None, 1), (902, 2)),
    )
    assert_rows(
        result_df,
        [
            (1, 3, 2, make_date(5), make_date(7), True),
            (2, 2, 2, make_date(5), make_date(7), False),
        ],
    )


def test_previous_rank_can_be_outside_top_five(run):
    orders = make_export_rows(
        *((order, 10 + order, at(32, -1)) for order in range(5)),
        (5, None),
        (6, None, at(32)),
    )
    barcodes = make_export_rows(*((900 + order, order) for order in range(7)))
    result_df = run(
        "top_customers_by_month",
        ticket_orders=orders,
        barcodes=barcodes,
        ticket_customers=[(10, "A")],
    )
    january_rows = [
        (JANUARY, rank, 9 + rank, "A" if rank == 1 else None, 1, None)
        for rank in range(1, 6)
    ]
    assert_rows(result_df, [*january_rows, (FEBRUARY, 1, None, None, 1, 6)])


def test_rollup_distinguishes_null_period_from_grand_total(run):
    orders = make_export_rows((1, 10, at(1)), (1, 10, at(2)), (2, None, None))
    barcodes = make_export_rows((1, 1), (2, 2), (3, 2), (3, 1))
    assert_rows(
        run("ticket_sales_rollup", ticket_orders=orders, barcodes=barcodes),
        [
            ("day", make_date(1), 1, 1, 1),
            ("day", make_date(2), 1, 1, 1),
            ("day", None, 1, 1, 0),
            ("month", JANUARY, 2, 1, 1),
            ("month", None, 1, 1, 0),
            ("all", None, 3, 2, 1),
        ],
    )


def test_issue_delay_percentiles_use_nearest_rank_without_interpolation(run):
    orders = make_export_rows(
        *((order, 10) for order in range(21)),
        (0, 10, at(5)),
        (50, 10, at(2)),
        (51, 10, None),
    )
    barcodes = make_export_rows(
        *((1, order, at(1, order - 1.5)) for order in range(20)),
        (None, 20),
        (2, 19, at(9)),
    )
    result_df = run("barcode_issue_delay", ticket_orders=orders, barcodes=barcodes)
    assert_rows(
        result_df,
        [
            (make_date(1), 21, 20, 7.5, 16.5, 17.5),
            (make_date(2), 1, 0, None, None, None),
        ],
    )


def test_backlog_excludes_orders_fulfilled_same_day(run):
    orders = make_export_rows((1, 10), (2, 10), (2, 10), (None, 10))
    barcodes = make_export_rows((1, 1, None, at(2, -1)), (None, 2), (1, 2, None, at(3)))
    result_df = run("daily_order_backlog", ticket_orders=orders, barcodes=barcodes)
    assert_rows(
        result_df,
        [(make_date(1), 3, 3, 0), (make_date(2), 3, 0, 0), (make_date(3), 1, 0, 2)],
    )


def test_stock_is_allocated_in_export_order_until_exhausted(run):
    orders = make_export_rows((9, None), (1, 10), (5, 50), (9, 90), (2, 20), (None, 30))
    barcodes = make_export_rows(
        (7, None), (7, 5), (904, None), (None, None), (901, 1), (902, None)
    )
    result_df = run("allocate_unused_barcodes", ticket_orders=orders, barcodes=barcodes)
    assert_rows(result_df, [(9, None, 1, 904), (5, 50, 2, 902), (2, 20, 3, None)])


def test_stock_runway_ignores_duplicate_and_null_barcodes(run):
    valid_rows = [
        *((day, 1, at(day)) for day in range(1, 29)),
        *((code, None) for code in range(100, 110)),
    ]
    invalid_rows = [(code, 1, at(day)) for day in range(1, 31) for code in (0, 0, None)]
    result_df = run(
        "unused_stock_runway", barcodes=make_export_rows(*valid_rows, *invalid_rows)
    )
    assert_rows(
        result_df,
        [
            (make_date(28 + days_ahead), 1.0, 10.0 - days_ahead)
            for days_ahead in range(1, 29)
        ],
    )


def test_history_merges_unchanged_states_and_keeps_zero_length_intervals(run):
    changes = [
        (1, 9, None, False, at(2)),
        (3, 9, 6, True, at(3)),
        (2, 9, 5, False, at(3)),
        (4, 9, 5, False, at(4)),
    ]
    result_df = run(
        "barcode_assignment_history",
        barcodes=make_export_rows((9, None), (8, 1), (8, 1)),
        barcode_changes=changes * 2,
    )
    assert_rows(
        result_df,
        [
            (9, 1, None, None, at(3), False),
            (9, 2, 5, at(3), at(3), False),
            (9, 3, 5, at(4), None, True),
        ],
    )


def test_holder_lookup_includes_order_changes_at_assignment_timestamp(run):
    changes = [
        (2, 1, 11, True, at(5)),
        (1, 1, 12, False, at(5)),
        (3, 2, 21, False, at(4)),
        (4, 3, 0, True, at(6)),
    ]
    result_df = run(
        "holder_at_assignment",
        ticket_orders=make_export_rows((1, 10), (3, 30, at(9)), (4, 40), (4, 40)),
        order_changes=changes,
        barcode_changes=[
            (order, 9, order, order == 5, at(5)) for order in (1, 1, 2, 3, 4, 5)
        ],
    )
    expected = [
        (1, "cancelled", None),
        (2, "changed", 21),
        (3, "original", 30),
        (4, "unknown", None),
    ]
    assert_rows(result_df.select("order_id", "order_state", "customer_id"), expected)


def test_earlier_change_overrides_export_row_in_daily_stock(run):
    barcodes = make_export_rows((1, None), (2, None, None, at(3)), (3, None), (3, None))
    changes = [(1, 2, 7, False, at(2)), (2, 1, 0, True, at(4))]
    result_df = run("daily_unused_stock", barcodes=barcodes, barcode_changes=changes)
    assert_rows(
        result_df,
        [
            (make_date(1), 1, 0, 1),
            (make_date(2), 1, 1, 0),
            (make_date(3), 1, 1, 0),
            (make_date(4), 0, 1, -1),
        ],
    )
