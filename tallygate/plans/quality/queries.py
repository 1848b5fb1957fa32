"""Data quality checks over the tables of a data directory."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.operators import validation
from tallygate.plans.quality import accounts, duplicates, orders
from tallygate.plans.quality.relational import RelationalStore
from tallygate.plans.tickets import validate_orders
from tallygate.sources.folders import new_temp_path, workspace
from tallygate.sources.stored import save_table
from tallygate.sources.tables import BARCODES, CUSTOMERS, ORDERS


def _read_barcode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return BARCODES.read(spark, data_dir).select("seq", "barcode", "order_id")


def duplicate_barcode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row whose barcode occurs more than once, including the first occurrence."""
    return validation.duplicate_rows(_read_barcode_rows(spark, data_dir), "barcode")


def unique_barcode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose barcode occurs exactly once."""
    return validation.unique_rows(_read_barcode_rows(spark, data_dir), "barcode")


def unused_barcode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the barcode rows with a null ``order_id``."""
    return validation.null_rows(_read_barcode_rows(spark, data_dir), "order_id")


def assigned_barcode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the barcode rows with a non-null ``order_id``."""
    return validation.drop_null_rows(_read_barcode_rows(spark, data_dir), "order_id")


def validate_unique_barcodes(
    spark: SparkSession, data_dir: str, column: str = "barcode"
) -> DataFrame:
    """Return every barcode row with its occurrence count and, for duplicates, the violated rule.

    To get the validation result, rejected rows and clean rows separately, use ``tallygate.validate_unique``.
    """
    flagged = validation.flag_duplicates(BARCODES.read(spark, data_dir), column)
    return flagged.select("seq", "barcode", "order_id", "copies", "rule")


def uniqueness_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all barcodes are unique, with counts of rejected and clean rows."""
    return validation.validate_unique(
        _read_barcode_rows(spark, data_dir), "barcode"
    ).summary()


def completeness_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all orders have barcodes, with counts of rejected and clean rows after the join."""
    return validate_orders(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    ).summary()


def violation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag key columns in either export that contain nulls or duplicates, as a quick check before a run."""
    key_columns = (
        (BARCODES, "barcode"),
        (BARCODES, "order_id"),
        (ORDERS, "order_id"),
        (ORDERS, "customer_id"),
    )
    profiles = (
        validation.profile_column(table.read(spark, data_dir), column).select(
            F.lit(table.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "*",
        )
        for table, column in key_columns
    )
    return reduce(DataFrame.union, profiles)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order and barcode row that violates a primary or foreign key, once per violated constraint."""
    constraints = (
        (ORDERS, "order_id", "customer_id", CUSTOMERS),
        (BARCODES, "barcode", "order_id", ORDERS),
    )
    violations = (
        validation.find_key_violations(
            table.read(spark, data_dir),
            primary_key,
            foreign_key,
            parent.read(spark, data_dir),
        ).select(F.lit(table.name).alias("table_name"), "seq", "violation", "bad_value")
        for table, primary_key, foreign_key, parent in constraints
    )
    return reduce(DataFrame.union, violations)


def relational_store_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load customers, orders and barcodes with key constraints enforced, and return each row's load outcome."""
    store = RelationalStore(spark, output_dir or new_temp_path(spark, "relational"))
    store.load(
        CUSTOMERS.read(spark, data_dir),
        ORDERS.read(spark, data_dir),
        BARCODES.read(spark, data_dir),
    )
    return store.outcomes()


def barcode_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all barcode rows by arrival month and status: sold, unused, duplicate or otherwise invalid."""
    return accounts.barcode_ledger(
        BARCODES.read(spark, data_dir), ORDERS.read(spark, data_dir)
    )


def daily_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and orders without barcodes per day, flagging rates above twice that of the prior 7 days."""
    return accounts.build_daily_scorecard(
        BARCODES.read(spark, data_dir), ORDERS.read(spark, data_dir)
    )


def duplicate_barcode_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate barcodes by severity, from resent rows to barcodes sold to multiple customers."""
    return duplicates.classify_duplicates(
        BARCODES.read(spark, data_dir), ORDERS.read(spark, data_dir)
    )


def duplicate_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's ticket count and rank when duplicates are dropped versus reported."""
    return duplicates.compare_duplicate_policies(
        BARCODES.read(spark, data_dir), ORDERS.read(spark, data_dir)
    )


def first_claim_resolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate barcodes by keeping the earliest order, write the result and return all duplicate rows."""
    barcodes = BARCODES.read(spark, data_dir)
    with workspace(spark) as persist_result:
        claims = persist_result(
            duplicates.flag_earliest_claims(barcodes, ORDERS.read(spark, data_dir))
        )
    save_table(
        duplicates.deduplicate_barcodes(barcodes, claims),
        output_dir or new_temp_path(spark, "repaired"),
    )
    return claims


def order_fulfilment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all, some or none of each order's barcodes pass validation."""
    return orders.get_fulfilment_status(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    )


def contested_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate order IDs with their first and last customers and the number of overcounted tickets."""
    return orders.contested_orders(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    )
