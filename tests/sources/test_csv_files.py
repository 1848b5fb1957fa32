"""Tests for reading and writing CSV. All file contents are synthetic, including the deliberately malformed ones."""

import pytest

from tallygate import InputError, read_csv
from tallygate.sources.csv_files import (
    FILE_ORDER_COLUMNS,
    load_columns,
    read_written_csv,
    write_csv,
)
from tests.support import assert_rows, settings

COLUMNS = {"barcode": "string", "order_id": "bigint"}


@pytest.fixture
def csv_file(tmp_path):
    def write(text, name="input.csv"):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(text.encode())
        return path

    return write


def test_column_names_and_types_are_inferred(spark, csv_file):
    df = read_csv(
        spark,
        csv_file(
            'code,order,fee,note\n20000000001,,1.5,"a, ""b"""\n20000000002,7,2, c \n'
        ),
    )
    assert df.dtypes == [
        ("code", "bigint"),
        ("order", "bigint"),
        ("fee", "double"),
        ("note", "string"),
    ]
    assert_rows(df, [(20000000001, None, 1.5, 'a, "b"'), (20000000002, 7, 2.0, " c ")])


@pytest.mark.parametrize(
    ("text", "width"), [("left,right", 2), ("x,y,z\n\n\n", 3), ("\t", 1)]
)
def test_header_only_file_returns_empty_dataframe(spark, csv_file, text, width):
    df = read_csv(spark, csv_file(text))
    assert (df.count(), len(df.columns)) == (0, width)


def test_empty_file_or_invalid_path_raises(spark, csv_file, tmp_path):
    for path in (csv_file(""), tmp_path / "absent.csv", 42, None, ""):
        with pytest.raises(InputError, match="^Unable to read file"):
            read_csv(spark, path)


def test_columns_are_resolved_by_name(spark, csv_file):
    path = csv_file(
        '\N{BYTE ORDER MARK}order_id,note,barcode\r\n5,x,007\r\n"",y,""\r\n'
    )
    df = load_columns(spark, path, COLUMNS).drop(*FILE_ORDER_COLUMNS)
    assert_rows(df, [("007", 5, '"note": x'), (None, None, '"note": y')])


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "line", ["A,five,x", "A,5.5,x", "A,5,x,y", "A,5", "A,99999999999999999999,x"]
)
def test_malformed_line_raises_instead_of_becoming_null(spark, csv_file, line, ansi):
    with settings(spark, {"spark.sql.ansi.enabled": ansi}), pytest.raises(
        InputError, match="^Unable to read file"
    ):
        load_columns(
            spark, csv_file(f"barcode,order_id,note\nB,1,x\n{line}\n"), COLUMNS
        )


def test_unspecified_type_is_inferred_from_all_rows(spark, csv_file):
    def load(*lines):
        return load_columns(
            spark, csv_file("\n".join(["barcode,note", *lines])), {"barcode": None}
        ).select("barcode")

    assert_rows(load("-7,", ",empty", f"{2**63 - 1},"), [(-7,), (None,), (2**63 - 1,)])
    for string_value in ("A7", "007", " 7", "+7", str(2**63)):
        assert_rows(
            load(*["7,"] * 500, f"{string_value},"), [*[("7",)] * 500, (string_value,)]
        )


def test_type_inference_is_lossless(spark, csv_file):
    columns = {
        "suffixed": (["12D", "12F"], "string"),
        "widest": ([str(2**63 - 1), "-1"], "bigint"),
        "too.wide": ([str(2**63), "1"], "string"),
        "long_and_fraction": (["12345678901234567", "0.5"], "string"),
        "fraction": (["1e3", "2"], "double"),
        "flag": (["TRUE", ""], "boolean"),
        "blank": (["", ""], "string"),
    }
    lines = [columns, *zip(*(values for values, _ in columns.values()))]
    df = read_csv(spark, csv_file("\n".join(map(",".join, lines))))
    assert df.dtypes == [(name, dtype) for name, (_, dtype) in columns.items()]
    assert df.first() == (
        "12D",
        2**63 - 1,
        str(2**63),
        "12345678901234567",
        1000.0,
        True,
        None,
    )


@pytest.mark.parametrize("options", [{}, {"infer_types": False}, {"multi_line": True}])
def test_field_count_mismatch_raises_eagerly(spark, csv_file, options):
    with pytest.raises(InputError, match="^Unable to read file input.csv: .*3,4,5"):
        read_csv(spark, csv_file("a,b\n1,2\n3,4,5\n"), **options)


def test_corrupt_gzip_file_raises(spark, csv_file):
    with pytest.raises(InputError, match="^Unable to read file input.csv.gz"):
        read_csv(spark, csv_file("this is not compressed\n", "input.csv.gz"))


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "name",
    ["codes[1].csv", "codes*.csv", "_codes.csv", ".my codes[1].csv", "_dir{1}/a.csv"],
)
def test_file_names_are_treated_literally(spark, csv_file, name, multi_line):
    csv_file("another,file\n1,2\n", "codes1.csv")
    assert_rows(
        read_csv(spark, csv_file("barcode\nmine\n", name), multi_line=multi_line),
        [("mine",)],
    )


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_quoted_line_breaks_are_preserved(spark, csv_file, end):
    names = ["Ann\nLee", "Bo\r\n\r\nKim", "\rCy\r", "\n"]
    lines = [
        'id,"name"',
        *(f'{row_id},"{name}"' for row_id, name in enumerate(names)),
        "4,plain",
        "",
    ]
    assert_rows(
        read_csv(spark, csv_file(end.join(lines)), multi_line=True),
        enumerate([*names, "plain"]),
    )


def test_missing_column_error_includes_column_name(spark, csv_file):
    with pytest.raises(InputError, match="lacks column order_id"):
        load_columns(spark, csv_file("barcode,order\nA,1\n"), COLUMNS)


def test_header_mismatch_across_files_raises(spark, csv_file):
    csv_file("barcode,order_id\n1,2\n", "parts/a.csv")
    input_dir = csv_file("order_id,barcode\n3,4\n", "parts/b.csv").parent
    with pytest.raises(InputError, match="header"):
        load_columns(spark, input_dir, COLUMNS)


def test_row_order_is_preserved_across_files_and_splits(spark, csv_file):
    order_ids_by_file = {
        "a 100%.csv": range(300),
        "b.csv": range(300, 5_000),
        "c.csv": range(5_000, 5_900),
    }
    for name, ids in order_ids_by_file.items():
        path = csv_file(
            "barcode,order_id\n" + "".join(f"B,{order_id}\n" for order_id in ids),
            f"my parts/{name}",
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        df = load_columns(spark, path.parent, COLUMNS)
    assert [row.order_id for row in df.orderBy(*FILE_ORDER_COLUMNS).collect()] == list(
        range(5_900)
    )
    assert df.filter("split_no IS NULL").isEmpty()


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (1, "[1, 2]"),
        (None, " padded "),
        (3, "['a\"b', 'c\\\\']"),
        (4, "lone\rreturn"),
        (None, None),
        (5, "#é"),
    ]
    rows += [(6, 'NUL,\0"\0'), (7, '""quoted"')]
    schema = "id bigint, text string"
    write_csv(spark.createDataFrame(rows, schema), str(tmp_path / "out"))
    assert_rows(read_written_csv(spark, str(tmp_path / "out"), schema), rows)
