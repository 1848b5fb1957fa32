import pytest

from tallygate.operators.validation import (
    DUPLICATE_RULE,
    FAILED_CHECK_RULE,
    NO_BARCODE_RULE,
    profile_column,
    drop_null_rows,
    validate_not_null,
    validate_unique,
)
from tests.support import assert_rows


@pytest.mark.parametrize(
    ("codes", "rejected"),
    [
        ([], []),
        (["K"], []),
        (["K", "k", "K ", None], []),
        (["K", "L", "K", "M", "K"], [0, 2, 4]),
        ([None, "K", None], [0, 2]),
        (["K"] * 30, range(30)),
    ],
)
def test_rejects_all_rows_with_duplicate_keys(any_route, codes, rejected):
    rows = [(code, i) for i, code in enumerate(codes)]
    result = validate_unique(
        any_route.createDataFrame(rows, "code string, order bigint"), "code"
    )

    assert_rows(result.rejects, [(*rows[i], DUPLICATE_RULE) for i in rejected])
    assert_rows(result.clean, [row for row in rows if row[1] not in rejected])
    assert result.is_valid() == (not rejected)
    assert_rows(
        result.summary(),
        [(not rejected, len(rows), len(rejected), len(rows) - len(rejected))],
    )
    assert validate_unique(result.clean, "code").is_valid()


def test_uniqueness_within_groups(spark):
    df = spark.createDataFrame([(1, "K"), (2, "K"), (2, "K")], "file int, code string")
    assert_rows(validate_unique(df, "code", within=["file"]).clean, [(1, "K")])


def test_preserves_arbitrary_column_names_and_types(any_route):
    df = any_route.createDataFrame(
        [(1, [1.5], 7), *[(2, None, 8)] * 12], ["bar.code", "unit `price`", "copies"]
    )
    result = validate_unique(df, "bar.code")
    assert result.clean.dtypes == df.dtypes
    assert_rows(result.clean, [(1, [1.5], 7)])
    assert_rows(result.rejects, [(2, None, 8, DUPLICATE_RULE)] * 12)


@pytest.mark.parametrize("rows", [[], [("K",), ("L",)]])
def test_rejects_all_rows_when_column_is_missing(spark, rows):
    df = spark.createDataFrame(rows, "code string")
    result = validate_unique(df, "barcode")

    assert result.clean.schema == df.schema and result.clean.isEmpty()
    assert_rows(result.rejects.drop("rule"), rows)
    assert all(
        row.rule.startswith(FAILED_CHECK_RULE) and "barcode" in row.rule
        for row in result.rejects.collect()
    )


@pytest.mark.parametrize("codes", [[], [5, 6], [5, None, 6], [None, None]])
def test_rejects_rows_with_null_in_required_column(spark, codes):
    rows = [(code, i, None) for i, code in enumerate(codes)]
    result = validate_not_null(
        spark.createDataFrame(rows, "code bigint, order bigint, customer bigint"),
        "code",
    )

    assert_rows(
        result.rejects, [(*row, NO_BARCODE_RULE) for row in rows if row[0] is None]
    )
    assert_rows(result.clean, [row for row in rows if row[0] is not None])
    assert result.is_valid() == (None not in codes)


def test_nan_is_not_null(spark):
    assert (
        drop_null_rows(
            spark.createDataFrame([(float("nan"),), (None,)], "fee double"), "fee"
        ).count()
        == 1
    )


@pytest.mark.parametrize(
    ("values", "flags"),
    [
        ([], (0, False, False)),
        ([1, None], (2, True, False)),
        ([None, None], (2, True, True)),
        ([1, 1], (2, False, True)),
        ([*range(-70, 70), -(2**63), 2**63 - 1], (142, False, False)),
        ([*range(-70, 70), -1], (141, False, True)),
    ],
)
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_profile_column_reports_row_count_nulls_and_duplicates(
    spark, values, flags, kind
):
    df = spark.createDataFrame(
        [(value,) for value in values], "code bigint"
    ).selectExpr(f"{kind}(code) AS code")
    assert_rows(profile_column(df, "code"), [flags])
