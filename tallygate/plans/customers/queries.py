"""Customer jobs over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygate.plans.customers import accounts, resellers, segments
from tallygate.sources.folders import materialize, new_temp_path
from tallygate.sources.stored import save_table
from tallygate.sources.tables import BARCODES, CUSTOMERS, ORDERS, RESELLER_LABELS


def duplicate_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that share a name, ignoring case and spacing, with ticket counts per account and per name."""
    return accounts.find_duplicate_names(
        *(table.read(spark, data_dir) for table in (CUSTOMERS, ORDERS, BARCODES))
    )


def customer_account_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each buyer's accounts, allowing typos and reordered names, and rank people by ticket count."""
    return accounts.rank_people(
        *(table.read(spark, data_dir) for table in (CUSTOMERS, ORDERS, BARCODES))
    )


def reseller_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each customer's probability of being a reseller, and save the ``model`` and its ``quality`` metrics."""
    output_path = output_dir or new_temp_path(spark, "resellers")
    features = resellers.build_purchase_features(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    )
    labelled = materialize(
        resellers.with_labels_and_split(features, RESELLER_LABELS.read(spark, data_dir))
    )
    model = resellers.ResellerModel.train(labelled)
    model.save(spark, f"{output_path}/model")
    scored = model.score(labelled)
    save_table(resellers.evaluate_model(scored), f"{output_path}/quality")
    return scored.select("customer_id", "label_use", "tickets", "score")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by purchase recency, frequency and volume."""
    profiles = segments.build_rfm_profiles(
        ORDERS.read(spark, data_dir), BARCODES.read(spark, data_dir)
    )
    return segments.with_segments(profiles)
