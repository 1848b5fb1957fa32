"""Tests for CSV imports. All names and files, including the intentionally malformed ones, are synthetic."""

import csv

import pytest

from tallygate import InputError, import_customers, import_lists
from tests.support import assert_rows

LISTS_HEADER = "customer_id,order_id,barcodes\n"


def test_import_customers_preserves_names_exactly(spark, tmp_path):
    names = [
        "Ann\nLee",
        "Bo\r\nKim\r",
        ' "Cy", ',
        " ",
        "\t",
        "a\\",
        '\\"',
        "NULL",
        "007",
        "#é",
        "Ann\nLee",
        None,
    ]
    path = tmp_path / "_customers[1].csv"
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows(
            [("customer_name", "customer_id"), *zip(names, range(len(names)))]
        )
    assert_rows(import_customers(spark, path, str(tmp_path / "out")), enumerate(names))


def test_import_lists_explodes_barcodes_into_ticket_rows(spark, tmp_path):
    (tmp_path / "lists.csv").write_text(
        f'{LISTS_HEADER}5,1,"[9, 9, {2**63 - 1}]"\n,1,[9]\n5,2,[-3]\n'
    )
    expected = [
        (5, 1, 1, 9, 2),
        (5, 1, 2, 9, 2),
        (5, 1, 3, 2**63 - 1, 1),
        (None, 1, 1, 9, 2),
        (5, 2, 1, -3, 1),
    ]
    assert_rows(
        import_lists(spark, tmp_path / "lists.csv", str(tmp_path / "out")), expected
    )


@pytest.mark.parametrize(
    ("load", "text"),
    [
        (import_customers, None),
        (import_customers, ""),
        (import_customers, "customer_id,customer_name\n1,Lee,Ann\n"),
        (import_customers, "id,customer_name\n1,Ann\n"),
        (import_lists, f'{LISTS_HEADER}5,1,"[9, 8"\n'),
        (import_lists, f'{LISTS_HEADER}5,1,"[9, None]"\n'),
        (import_lists, f"{LISTS_HEADER}5,1,\n"),
        (import_lists, "customer_id,order_id,page_no,barcodes\n5,1,2,[9]\n"),
    ],
)
def test_unreadable_file_raises_input_error_and_writes_no_output(
    spark, tmp_path, load, text
):
    if text is not None:
        (tmp_path / "_in[1].csv").write_text(text)
    with pytest.raises(InputError, match=r"^Unable to read file _in\[1\].csv: "):
        load(spark, tmp_path / "_in[1].csv", str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
