import pytest

from tallygate import InputError
from tallygate.plans import tickets
from tests.support import assert_rows


@pytest.fixture
def orders(spark):
    return spark.createDataFrame(
        [(1, 20), (2, 10), (3, None), (4, 30)], "order_id bigint, customer_id bigint"
    )


@pytest.fixture
def barcodes(spark):
    return spark.createDataFrame(
        [("K", 1), ("L", 2), ("M", 3), ("N", None)], "barcode string, order_id bigint"
    )


def test_unmatched_orders_get_null_barcode(orders, barcodes):
    joined_df = tickets.left_join_barcodes(orders, barcodes)
    assert joined_df.columns == ["order_id", "customer_id", "barcode"]
    assert_rows(joined_df, [(1, 20, "K"), (2, 10, "L"), (3, None, "M"), (4, 30, None)])


def test_conflicting_column_names_get_suffix(orders, barcodes):
    joined_df = tickets.left_join_barcodes(
        orders, barcodes.withColumnRenamed("barcode", "customer_id")
    )
    assert joined_df.columns == ["order_id", "customer_id", "customer_id_right"]


def test_missing_or_incompatible_join_key_raises(orders, barcodes):
    with pytest.raises(InputError, match="orders input lacks column order_id"):
        tickets.left_join_barcodes(orders.drop("order_id"), barcodes)
    with pytest.raises(InputError, match="barcodes input lacks column order_id"):
        tickets.left_join_barcodes(orders, barcodes.drop("order_id"))
    with pytest.raises(InputError, match="bigint against string"):
        tickets.left_join_barcodes(orders, barcodes.selectExpr("barcode AS order_id"))


def test_any_barcode_column_can_be_validated(orders, barcodes):
    result = tickets.validate_orders(
        orders, barcodes.selectExpr("*", "nullif(barcode, 'L') AS seat"), "seat"
    )
    assert_rows(result.rejects.select("order_id", "barcode"), [(2, "L"), (4, None)])
    assert_rows(result.clean.select("order_id", "seat"), [(1, "K"), (3, "M")])


@pytest.mark.parametrize(
    ("column", "rejected"),
    [
        ("barcode", [(1, 12), (3, None), (4, None)]),
        ("note", [(2, 13)]),
        ("note_right", [(1, 11), (3, None), (4, None)]),
        ("order_id", [(4, None)]),
        ("customer_id", [(1, 11), (1, 12)]),
    ],
)
def test_validated_column_is_resolved_against_joined_table(spark, column, rejected):
    orders = [(1, 1, None, "x"), (2, 2, 20, None), (3, 3, 30, "x"), (4, None, 40, "x")]
    barcodes = [
        (11, "K", 1, None),
        (12, None, 1, "y"),
        (13, "L", 2, "y"),
        (14, None, None, None),
    ]
    result = tickets.validate_orders(
        spark.createDataFrame(
            orders, "seq int, order_id int, customer_id int, note string"
        ),
        spark.createDataFrame(
            barcodes, "seq int, barcode string, order_id int, note string"
        ),
        column,
    )
    joined_pairs = {(1, 11), (1, 12), (2, 13), (3, None), (4, None)}
    assert_rows(result.rejects.select("seq", "seq_right"), rejected)
    assert_rows(result.clean.select("seq", "seq_right"), joined_pairs - set(rejected))
    assert_rows(result.summary(), [(False, 5, len(rejected), 5 - len(rejected))])


def test_validating_unknown_column_raises(orders, barcodes):
    with pytest.raises(InputError, match="lacks column seat"):
        tickets.validate_orders(orders, barcodes, "seat")


def test_summary_counts_rows_without_materializing_join(spark):
    df = spark.range(1_000_000).selectExpr("1 AS order_id", "id")
    result = tickets.validate_orders(
        df.toDF("order_id", "customer_id"), df.toDF("order_id", "barcode")
    )
    assert_rows(result.summary(), [(True, 10**12, 0, 10**12)])


@pytest.mark.parametrize("order_rows", [1, 2, 7])
def test_page_size_is_respected_with_duplicate_order_rows(spark, order_rows):
    orders = spark.createDataFrame(
        [(1, 10)] * order_rows, "order_id bigint, customer_id bigint"
    )
    barcodes = spark.range(7).selectExpr(
        "id AS seq", "90 - id AS barcode", "1L AS order_id"
    )
    all_barcodes = [90 - seq for seq in range(7) for _ in range(order_rows)]
    pages = [
        (10, 1, offset // 3 + 1, all_barcodes[offset : offset + 3])
        for offset in range(0, len(all_barcodes), 3)
    ]
    assert_rows(tickets.paginate_order_lists(orders, barcodes, 3), pages)


@pytest.mark.parametrize("top_n", [0, 2, 9])
def test_ties_are_broken_by_ascending_id_with_nulls_last(orders, barcodes, top_n):
    assert_rows(
        tickets.top_customers(orders, barcodes, top_n),
        [(1, 10, 1), (2, 20, 1), (3, None, 1)][:top_n],
    )
