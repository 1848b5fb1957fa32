"""Daily barcode demand forecasting with a trend and weekly seasonality.

All model parameters are estimated with medians, so they are robust to outliers such as holiday peaks or outages.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.times import to_day
from tallygate.operators.calendar import daily_totals, fill_missing_days, cumulative_sum
from tallygate.sources.folders import materialize

BASELINE_DAYS = 28

_LEVEL_DAYS = 8 * 7
_TREND_WEEKS = 8
_TREND_HISTORY_DAYS = 365
_BACKTEST_SCHEMA = "forecast_day date, actual_tickets bigint, baseline_tickets double, forecast_tickets double"
_RUNWAY_SCHEMA = "forecast_day date, forecast_tickets double, stock_left double"


def compute_daily_demand(barcodes: DataFrame) -> DataFrame:
    """Count the barcode rows assigned to orders per ``day`` as ``tickets``, filling missing days with 0."""
    issued = barcodes.filter("order_id IS NOT NULL AND issued_at IS NOT NULL")
    daily = daily_totals(
        "day",
        issued.select(to_day("issued_at").alias("day"), F.lit(1).alias("tickets")),
    )
    return materialize(fill_missing_days(daily, "day"))


def forecast_demand(demand: DataFrame, last_day: date, horizon: int) -> DataFrame:
    """Return ``forecast_tickets`` for the ``horizon`` days after ``last_day``, fitted on the history up to that day.

    The model works on a log scale. The trend is the median daily slope between days eight weeks apart. Each
    weekday's level is the median of its last eight values, each projected along the trend to ``last_day``.
    """
    history = demand.filter(F.col("day") <= last_day).select(
        F.weekday("day").alias("weekday"),
        F.datediff(F.lit(last_day), "day").alias("age"),
        F.log1p("tickets").alias("log_demand"),
    )
    weekday_window = Window.partitionBy("weekday").orderBy(F.desc("age"))
    slope = (
        F.col("log_demand") - F.lag("log_demand", _TREND_WEEKS).over(weekday_window)
    ) / (7 * _TREND_WEEKS)
    slopes = history.filter(F.col("age") < _TREND_HISTORY_DAYS).select(
        slope.alias("change")
    )
    trend = slopes.agg(F.median("change")).first()[0] or 0.0
    levels = (
        history.filter(F.col("age") < _LEVEL_DAYS)
        .groupBy("weekday")
        .agg(F.median(F.col("log_demand") + trend * F.col("age")).alias("level"))
    )
    prediction = F.expm1(F.col("level") + trend * F.col("ahead"))
    return (
        levels.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn("day", F.date_add(F.lit(last_day), "ahead"))
        .filter(F.weekday("day") == F.col("weekday"))
        .select("day", F.greatest(prediction, F.lit(0.0)).alias("forecast_tickets"))
    )


def backtest(demand: DataFrame, horizon: int = 14) -> DataFrame:
    """Hold out the last ``horizon`` days and compare the forecast with actuals and a four-week mean baseline.

    Return an empty DataFrame if fewer than four weeks of training data would remain.
    """
    num_days, last_day = demand.agg(F.count("*"), F.max("day")).first()
    if num_days < horizon + BASELINE_DAYS:
        return demand.sparkSession.createDataFrame([], _BACKTEST_SCHEMA)
    cutoff = last_day - timedelta(days=horizon)
    baseline_demand = demand.filter(
        F.col("day").between(cutoff - timedelta(days=BASELINE_DAYS - 1), cutoff)
    )
    return demand.join(forecast_demand(demand, cutoff, horizon), "day").select(
        F.col("day").alias("forecast_day"),
        F.col("tickets").alias("actual_tickets"),
        baseline_demand.agg(F.avg("tickets")).scalar().alias("baseline_tickets"),
        "forecast_tickets",
    )


def forecast_stock_runway(
    demand: DataFrame, stock: DataFrame, horizon: int = 28
) -> DataFrame:
    """Forecast daily demand and the number of ``stock`` rows remaining, which goes negative after a stockout."""
    num_days, last_day = demand.agg(F.count("*"), F.max("day")).first()
    if num_days < BASELINE_DAYS:
        return demand.sparkSession.createDataFrame([], _RUNWAY_SCHEMA)
    remaining_stock = stock.agg(F.count("*")).scalar() - cumulative_sum(
        "forecast_tickets", "day"
    )
    return forecast_demand(demand, last_day, horizon).select(
        F.col("day").alias("forecast_day"),
        "forecast_tickets",
        remaining_stock.alias("stock_left"),
    )
