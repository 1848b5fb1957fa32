"""Stock queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.validation import null_rows
from tallygate.plans.stock import forecast, unused
from tallygate.plans.tickets import filter_valid_barcodes
from tallygate.sources.folders import materialize, workspace
from tallygate.sources.tables import BARCODES, ORDERS


def allocate_unused_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate one unused barcode to each order that has no valid barcode, in FIFO order."""
    return unused.allocate_stock(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    )


def unused_barcode_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unused barcodes into consecutive ranges, so that whole blocks can be returned or reserved."""
    return unused.find_unused_ranges(BARCODES.read(spark, data_dir))


def ticket_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the demand forecast against actuals for the latest two weeks."""
    return forecast.backtest(
        forecast.compute_daily_demand(BARCODES.read(spark, data_dir))
    )


def unused_stock_runway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily demand and the remaining valid unused stock for the four weeks after the export."""
    # Only valid barcodes consume stock; the shared house barcode, re-sent rows and null barcodes do not.
    valid_barcodes = filter_valid_barcodes(BARCODES.read(spark, data_dir))
    with workspace(spark) as materialize_result:
        valid_barcodes = materialize(valid_barcodes.select("order_id", "issued_at"))
        return materialize_result(
            forecast.forecast_stock_runway(
                forecast.compute_daily_demand(valid_barcodes),
                null_rows(valid_barcodes, "order_id"),
            )
        )
