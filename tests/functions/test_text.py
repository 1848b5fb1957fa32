import pytest
from pyspark.sql import functions as F

from tallygate.functions.text import list_to_text, row_to_text


@pytest.mark.parametrize(
    ("values", "text"),
    [
        ([903, None, -1], "[903, None, -1]"),
        ([2**63 - 1], "[9223372036854775807]"),
        ([], "[]"),
        (None, None),
    ],
)
def test_list_to_text_formats_integers(spark, values, text):
    df = spark.createDataFrame([(values,)], "items array<bigint>")
    assert df.select(list_to_text("items")).first()[0] == text


def test_list_to_text_quotes_and_escapes_strings(spark):
    df = spark.createDataFrame(
        [(["A7", " 007", None, "it's", "a\\b", "$0"],)], "items array<string>"
    )
    assert (
        df.select(list_to_text("items", quoted=True)).first()[0]
        == r"['A7', ' 007', None, 'it\'s', 'a\\b', '$0']"
    )


def test_row_to_text_formats_nulls_as_none(spark):
    df = spark.range(1).select(
        F.lit(41).alias("barcode"),
        F.lit(None).alias("order.id"),
        F.lit("a b").alias("note"),
    )
    assert (
        df.select(row_to_text(df.columns)).first()[0]
        == '"barcode": 41, "order.id": None, "note": a b'
    )
