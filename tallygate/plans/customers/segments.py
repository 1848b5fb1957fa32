"""RFM customer segmentation by purchase recency, frequency and volume."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.times import to_day
from tallygate.plans.tickets import with_ticket_counts
from tallygate.sources.folders import materialize

_FEATURES = ("ln(1 + order_count)", "ln(1 + tickets)", "double(idle_days)")


def build_rfm_profiles(orders: DataFrame, barcodes: DataFrame) -> DataFrame:
    """Return each customer's distinct order count, tickets, and days from their last order to the latest overall."""
    purchases = (
        orders.dropna(subset=["customer_id", "order_id", "ordered_at"])
        .groupBy("customer_id", "order_id")
        .agg(F.max(to_day("ordered_at")).alias("day"))
    )
    customer_stats = materialize(
        with_ticket_counts(purchases, barcodes)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("tickets").alias("tickets"),
            F.max("day").alias("day"),
        )
    )
    (last_day,) = customer_stats.agg(F.max("day")).first()
    return customer_stats.withColumn(
        "idle_days", F.datediff(F.lit(last_day), "day")
    ).drop("day")


def with_segments(
    profiles: DataFrame, num_segments: int = 4, seed: int = 1
) -> DataFrame:
    """Add ``segment`` using k-means on standardised features. Identical profiles form one weighted point."""
    points = profiles.groupBy("order_count", "tickets", "idle_days").count()
    moments = profiles.selectExpr(
        *(
            f"if(min({expr}) < max({expr}), array(avg({expr}), stddev_pop({expr})), NULL)"
            for expr in _FEATURES
        )
    ).first()
    scaled = [
        (F.expr(expr) - stats[0]) / stats[1]
        for expr, stats in zip(_FEATURES, moments, strict=True)
        if stats
    ]
    if not scaled:
        return profiles.withColumn("segment", F.lit(0))
    features = array_to_vector(F.array(*scaled))
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        tol=5e-3,
    )
    model = k_means.fit(points.withColumn("features", features))
    return model.transform(profiles.withColumn("features", features)).drop("features")
