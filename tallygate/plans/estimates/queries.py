"""Approximate queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.operators.bloom import BloomFilter
from tallygate.plans.estimates import sketches
from tallygate.sources.folders import new_temp_path
from tallygate.sources.stored import save_table
from tallygate.sources.tables import BARCODE_CHANGES, BARCODES, ORDERS


def approx_distinct_barcodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save daily HyperLogLog sketches and use them to estimate distinct barcodes and orders per period."""
    daily_sketches = sketches.build_daily_sketches(BARCODES.read(spark, data_dir))
    return sketches.estimate_distinct_by_period(
        save_table(daily_sketches, output_dir or new_temp_path(spark, "daily-sketches"))
    )


def approx_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers who hold at least 0.1% of all tickets, with approximate counts."""
    return sketches.find_heavy_hitters(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    )


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of tickets per order and per customer, to help define what counts as a large purchase."""
    return sketches.estimate_ticket_quantiles(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    )


def barcode_membership_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a Bloom filter of all known barcodes, and test the corrected barcodes using only that filter."""
    output_path = output_dir or new_temp_path(spark, "known-barcodes")
    BloomFilter.build(BARCODES.read(spark, data_dir), "barcode").save(output_path)
    return BloomFilter.load(spark, output_path).screen(
        BARCODE_CHANGES.read(spark, data_dir), "barcode"
    )


def customer_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of customers with all their orders and barcodes, for auditing a run manually."""
    return sketches.audit_sample(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    )
