"""Period and duration expressions for ``TIMESTAMP_NTZ`` columns.

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts timestamps around
daylight saving transitions. These expressions are independent of the time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_day(column: str) -> Column:
    return F.col(column).cast("date")


def month_start(column: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(to_day(column), "month")


def seconds_between(start: str, end: str) -> Column:
    return (F.col(end) - F.col(start)).cast("decimal(18,6)").cast("double")


def to_epoch_micros(column: str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return ((F.col(column) - F.expr(_EPOCH)).cast("decimal(19,6)") * 1_000_000).cast(
        "bigint"
    )


def from_epoch_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def periods_for_date(date_col: str) -> Column:
    """Return an array of ``(grain, period_start)`` structs for a date at day, month and all-time grain."""
    period_starts = {
        "day": F.col(date_col),
        "month": month_start(date_col),
        "all": F.lit(None).cast("date"),
    }
    return F.array(
        *(
            F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
            for grain, start in period_starts.items()
        )
    )
