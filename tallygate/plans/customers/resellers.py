"""A reseller classifier trained on manually labelled customers."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.times import to_day
from tallygate.plans.tickets import with_ticket_counts
from tallygate.sources.stored import get_latest_version_path, publish_version

logger = logging.getLogger(__name__)

# Every fifth customer's label is held out for the test set.
_TEST_SPLIT_MODULUS = 5

# Resellers place large orders, often in quick succession. The customer id is deliberately not a feature.
_FEATURES = (
    "ln(order_rows)",
    "ln(1 + tickets)",
    "ln(1 + largest_order)",
    "ln(1 + tickets / greatest(served_rows, 1))",
    "log_tickets / greatest(served_rows, 1)",
    "ln(1 + active_hours)",
    "ln(1 + timed_rows - active_hours)",
    "(timed_rows - active_hours) / greatest(timed_rows, 1)",
    "busy_hours / greatest(active_hours, 1)",
    "1 / order_rows",
)


def build_purchase_features(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Return ``tickets`` and the feature array ``habits`` for each customer with an order."""
    hourly_stats = (
        with_ticket_counts(orders.filter("customer_id IS NOT NULL"), barcodes)
        .groupBy(
            "customer_id", to_day("ordered_at"), F.hour("ordered_at").alias("hour")
        )
        .agg(
            F.count("*").alias("order_rows"),
            F.expr("count_if(tickets > 0)").alias("served_rows"),
            F.sum("tickets").alias("tickets"),
            F.sum(F.log1p("tickets")).alias("log_tickets"),
            F.max("tickets").alias("largest_order"),
        )
    )
    customer_stats = hourly_stats.groupBy("customer_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("order_rows", "served_rows", "tickets", "log_tickets")
        ),
        F.max("largest_order").alias("largest_order"),
        F.count("hour").alias("active_hours"),
        F.expr("count_if(hour IS NOT NULL AND order_rows > 1)").alias("busy_hours"),
        F.expr("sum(if(hour IS NULL, 0, order_rows))").alias("timed_rows"),
    )
    return customer_stats.selectExpr(
        "customer_id", "tickets", f"array({', '.join(_FEATURES)}) AS habits"
    )


def with_labels_and_split(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``is_reseller`` label and its split in ``label_use``: ``train``, ``test``, or ``none`` if unlabelled."""
    split = f"CASE WHEN is_reseller IS NULL THEN 'none' WHEN customer_id % {_TEST_SPLIT_MODULUS} = 0 THEN 'test' ELSE 'train' END"
    return features.join(labels, "customer_id", "left").withColumn(
        "label_use", F.expr(split)
    )


@dataclass(frozen=True)
class ResellerModel:
    regression: LogisticRegressionModel

    @classmethod
    def train(cls, labelled: DataFrame) -> ResellerModel:
        examples = labelled.filter("label_use = 'train'").selectExpr(
            "habits", "int(is_reseller) AS label", "1D AS weight"
        )
        # One synthetic example per class, with near-zero weight, keeps the fit defined when a class has no real ones.
        synthetic_examples = labelled.sparkSession.range(2, numPartitions=1).selectExpr(
            f"array_repeat(0D, {len(_FEATURES)})", "int(id)", "1E-3D"
        )
        training = examples.union(synthetic_examples).withColumn(
            "features", array_to_vector("habits")
        )
        return cls(
            LogisticRegression(
                weightCol="weight", regParam=0.003, maxIter=30, tol=1e-4
            ).fit(training)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> ResellerModel:
        return cls(
            LogisticRegressionModel.load(
                f"{get_latest_version_path(spark, model_dir)}/regression"
            )
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        publish_version(
            spark, model_dir, lambda path: self.regression.save(f"{path}/regression")
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability that the customer is a reseller."""
        scored = self.regression.transform(
            features.withColumn("features", array_to_vector("habits"))
        )
        return scored.select(
            *features.columns, vector_to_array("probability")[1].alias("score")
        )


def evaluate_model(scored: DataFrame) -> DataFrame:
    """Return one row with the test set ROC AUC of the model and of a ticket count baseline.

    Both AUCs are null unless the test set contains both classes.
    """
    test_df = scored.filter("label_use = 'test'").selectExpr(
        "double(is_reseller) AS label", "score", "double(tickets) AS tickets"
    )
    total, positives = test_df.selectExpr("count(*)", "count_if(label = 1)").first()
    aucs = [
        (
            BinaryClassificationEvaluator(rawPredictionCol=column).evaluate(test_df)
            if 0 < positives < total
            else None
        )
        for column in ("score", "tickets")
    ]
    logger.info(
        "Area under the ROC curve on %d test customers: %s by score, %s by tickets",
        total,
        *aucs,
    )
    return scored.sparkSession.range(1, numPartitions=1).select(
        F.lit(total).cast("bigint").alias("test_customers"),
        F.lit(positives).cast("bigint").alias("test_resellers"),
        F.lit(aucs[0]).cast("double").alias("score_auc"),
        F.lit(aucs[1]).cast("double").alias("tickets_auc"),
    )
