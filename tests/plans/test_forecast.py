from datetime import date, timedelta
from statistics import mean

import pytest

from tallygate.plans.stock import forecast, queries
from tests.support import fetch_rows

WEEKLY_DEMAND_PATTERN = [2000, 2100, 2400, 3000, 4200, 5000, 2600]


def make_demand_df(spark, daily_demand):
    rows = [
        (date(2024, 1, 1) + timedelta(days=offset), demand)
        for offset, demand in enumerate(daily_demand)
    ]
    return spark.createDataFrame(rows, "day date, tickets bigint")


def mean_absolute_error(rows, column):
    return mean(abs(row[column] - row.actual_tickets) for row in rows)


def test_last_two_weeks_are_held_out(spark, data_dir):
    demand = dict(
        fetch_rows(
            data_dir,
            "SELECT issued_at::DATE, count(*) FROM barcodes WHERE order_id IS NOT NULL GROUP BY ALL",
        )
    )
    days = [
        max(demand.keys() - {None}) - timedelta(days=offset)
        for offset in reversed(range(42))
    ]
    rows = sorted(queries.ticket_demand_forecast(spark, data_dir).collect())

    assert [row[:2] for row in rows] == [(day, demand.get(day, 0)) for day in days[28:]]
    assert [row.baseline_tickets for row in rows] == pytest.approx(
        [mean(demand.get(day, 0) for day in days[:28])] * 14
    )
    assert min(row.forecast_tickets for row in rows) >= 0
    assert (
        mean_absolute_error(rows, "forecast_tickets")
        <= 1.5 * mean_absolute_error(rows, "baseline_tickets") + 1
    )


def test_forecast_captures_trend_and_weekly_seasonality_despite_outliers(spark):
    daily_demand = [
        int(WEEKLY_DEMAND_PATTERN[offset % 7] * 1.002**offset) for offset in range(180)
    ]
    daily_demand[150], daily_demand[158] = 40_000, 0
    rows = forecast.backtest(make_demand_df(spark, daily_demand)).collect()
    assert mean_absolute_error(rows, "forecast_tickets") < 0.05 * mean_absolute_error(
        rows, "baseline_tickets"
    )


def test_holdout_days_do_not_leak_into_forecast(spark):
    low_demand_rows, high_demand_rows = (
        forecast.backtest(
            make_demand_df(spark, WEEKLY_DEMAND_PATTERN * 4 + [holdout_demand] * 14)
        ).collect()
        for holdout_demand in (1, 9_999)
    )
    assert [row.forecast_tickets for row in sorted(low_demand_rows)] == [
        row.forecast_tickets for row in sorted(high_demand_rows)
    ]
    assert [row.forecast_tickets for row in sorted(low_demand_rows)] == pytest.approx(
        WEEKLY_DEMAND_PATTERN * 2
    )


def test_insufficient_history_returns_empty_forecast(spark):
    assert forecast.backtest(make_demand_df(spark, [5] * 41)).isEmpty()


def test_runway_subtracts_cumulative_demand_from_stock(spark, small_dir):
    rows = sorted(
        forecast.forecast_stock_runway(
            make_demand_df(spark, WEEKLY_DEMAND_PATTERN * 5),
            spark.range(5_000),
            horizon=3,
        ).collect()
    )
    assert [row.forecast_day for row in rows] == [
        date(2024, 2, 5),
        date(2024, 2, 6),
        date(2024, 2, 7),
    ]
    assert [row.stock_left for row in rows] == pytest.approx([3_000, 900, -1_500])
    assert queries.unused_stock_runway(spark, small_dir).dropna().count() == 28
