"""Merge overlapping spans within a document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent half-open spans ``[start, end)`` within each ``doc``.

    ``aggregates`` are computed over the input spans of each merged span. A task sorts one document's spans at a time.
    """
    window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_spans = spans.withColumn("opens", F.col("start") > prev_max_end)
    numbered_spans = flagged_spans.withColumn(
        "span_no", F.count_if("opens").over(window)
    )
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    return (
        numbered_spans.groupBy("doc", "span_no")
        .agg(*bounds, *aggregates)
        .drop("span_no")
    )
