"""Column expressions for strict parsing of CSV files stored as string values.

Spark's ``from_csv`` needs one schema for all rows and silently repairs malformed quoting. Incoming files each have
their own header, and parse errors must be reported. Fields are comma-delimited and either contain no double
quotes or are enclosed in them, with inner quotes doubled. Multiline fields are unsupported, and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Accepted literal formats for each column type.
INTEGER = r"-?[0-9]{1,18}"
DOUBLE_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
BOOLEAN_PATTERN = r"(?i:true|false)"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def matches_pattern(value: Column, pattern: str) -> Column:
    """Return whether the entire value matches ``pattern``, or null for a null value."""
    return value.rlike(rf"\A{pattern}\z")


def normalize_text(file_text: Column) -> Column:
    """Strip the byte order mark and convert CRLF line endings to LF."""
    without_bom = F.when(
        file_text.startswith(BYTE_ORDER_MARK), F.substr(file_text, F.lit(2))
    ).otherwise(file_text)
    return F.replace(without_bom, F.lit("\r\n"), F.lit("\n"))


def strip_leading_empty_lines(text: Column) -> Column:
    """Remove leading empty lines from normalized text."""
    return F.ltrim(text, F.lit("\n"))


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes. Return null if the quoting is invalid."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        matches_pattern(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"), quoted_fields
    )


def unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def field_value(field: Column) -> Column:
    """Return the unquoted value of a raw field. Empty fields, quoted or not, become null."""
    return F.when(~field.isin("", '""'), unquote(field))


def parse_integer(value: Column) -> Column:
    """Parse an integer, or return null if invalid. A plain cast would also accept spaces, plus signs and fractions."""
    return F.when(matches_pattern(value, INTEGER), value.try_cast("bigint"))
