from itertools import product

from pyspark.sql import functions as F

from tallygate.functions import csv_text


def reference_split_fields(line: str) -> list[str] | None:
    """Split on unquoted commas and unquote each field; return None if any field has invalid quoting."""
    fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    for field in fields:
        is_quoted = (
            len(field) > 1
            and field[0] == field[-1] == '"'
            and '"' not in field[1:-1].replace('""', "")
        )
        if '"' in field and not is_quoted:
            return None
    return [
        field[1:-1].replace('""', '"') if '"' in field else field for field in fields
    ]


def parse(spark, lines):
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    return dict(
        df.select(
            "line",
            F.transform(csv_text.split_raw_fields(F.col("line")), csv_text.unquote),
        ).collect()
    )


def test_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(9)
        for characters in product('a",', repeat=length)
    ]
    assert parse(spark, lines) == {line: reference_split_fields(line) for line in lines}


def test_very_long_lines_do_not_overflow_the_stack(spark):
    many_fields = ",".join(['"a"'] * 50_000)
    many_quotes = '"' + 'a""' * 50_000 + '"'
    assert parse(spark, [many_fields, many_quotes]) == {
        many_fields: ["a"] * 50_000,
        many_quotes: ['a"' * 50_000],
    }


def test_parse_integer_accepts_only_plain_ascii_integers(spark):
    valid = {"7": 7, "-007": -7, "9" * 18: 10**18 - 1}
    invalid = dict.fromkeys(
        [
            "+7",
            " 7",
            "7 ",
            "7\r",
            "7.0",
            "1e2",
            "-",
            "9" * 19,
            "\N{ARABIC-INDIC DIGIT SEVEN}",
            None,
        ]
    )
    df = spark.createDataFrame([(text,) for text in valid | invalid], "text string")
    assert (
        dict(df.select("text", csv_text.parse_integer(F.col("text"))).collect())
        == valid | invalid
    )
