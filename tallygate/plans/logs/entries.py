"""Parse error logs in which each entry is a header line followed by one line per rejected row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.text import NULL_TEXT
from tallygate.functions.times import to_day
from tallygate.operators.ordered import with_window_columns, last_non_null
from tallygate.operators.validation import DUPLICATE_RULE, NO_BARCODE_RULE
from tallygate.plans.tickets import count_tickets_per_order

# Log line formats: the header (time - name - level - source - message) and one rejected-row format per rule.
_HEADER_PATTERN = (
    r"(?s)\A(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}) - [^ ]+ - [^ ]+ - [^ ]+ - (.*)\z"
)
_VALUE_PATTERN = rf"(?:{NULL_TEXT}|-?\d{{1,18}})"
_DUPLICATE_ROW_PATTERN = (
    rf'\A"barcode": {_VALUE_PATTERN}, "order_id": {_VALUE_PATTERN}\z'
)
_NO_BARCODE_ROW_PATTERN = rf'\A"order_id": {_VALUE_PATTERN}, "customer_id": {_VALUE_PATTERN}, "barcode": {NULL_TEXT}\z'

_FIELDS = ("barcode", "order_id", "customer_id")


def logged_rejects(log: DataFrame) -> DataFrame:
    """Return one typed row per log line that matches the rejected-row format of its entry's rule.

    Lines are parsed before the window that forward-fills their header, so the raw text is not shuffled.
    """
    line = F.col("line_text")
    timestamp_text = F.when(
        line.rlike(_HEADER_PATTERN),
        F.translate(F.regexp_extract(line, _HEADER_PATTERN, 1), ",", "."),
    )
    message = F.rtrim(F.regexp_extract(line, _HEADER_PATTERN, 2))
    row_format = F.when(line.rlike(_DUPLICATE_ROW_PATTERN), DUPLICATE_RULE).when(
        line.rlike(_NO_BARCODE_ROW_PATTERN), NO_BARCODE_RULE
    )
    parsed = log.withColumns(
        {
            "logged_at": timestamp_text.try_cast("timestamp_ntz"),
            "row_format": row_format,
        }
    ).select(
        "seq",
        "log_file",
        "row_format",
        F.when(
            F.isnotnull("logged_at"), F.struct("logged_at", message.alias("rule"))
        ).alias("head"),
        *(
            F.when(F.isnotnull("row_format"), _extract_field(line, name)).alias(name)
            for name in _FIELDS
        ),
    )
    return (
        with_window_columns(parsed, ["log_file"], ["seq"], entry=last_non_null("head"))
        .filter("entry.rule = row_format")
        .select("seq", "log_file", "entry.logged_at", "entry.rule", *_FIELDS)
    )


def _extract_field(row_text: Column, name: str) -> Column:
    """Extract a bigint field from a line known to match a row format; null if the field is None or absent."""
    label = f'"{name}": '
    value = F.substring_index(F.substring_index(row_text, label, -1), ",", 1)
    return F.when(row_text.contains(label) & (value != NULL_TEXT), value).cast("bigint")


def recurring_rejects(rejects: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Return orders rejected for a missing barcode on multiple days, flagging those that still have none."""
    recurring = (
        rejects.filter((F.col("rule") == NO_BARCODE_RULE) & F.isnotnull("order_id"))
        .withColumn("day", to_day("logged_at"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("times_logged"),
            F.count_distinct("day").alias("days_logged"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .filter("days_logged > 1")
    )
    with_tickets = recurring.join(count_tickets_per_order(barcodes), "order_id", "left")
    return with_tickets.withColumn("still_open", F.isnull("tickets")).drop("tickets")
