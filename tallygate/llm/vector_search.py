"""Exact top-k inner product search over buckets of similar norm (Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product is bounded by the product of the two norms. Vectors are therefore range-partitioned into shards by
norm, and the shard with the largest norms is searched first. Each query's k-th best score there becomes its threshold,
and the query is routed only to shards whose max norm can meet it. Within a shard, the threshold gives a minimum cosine
for each bucket, which determines whether the bucket is skipped, pruned by coordinates or pruned by norm.

Each task holds one shard and one block of queries, so both tables can be of any size and nothing is broadcast.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.errors import ConfigError
from tallygate.functions.columns import with_columns_no_pushdown
from tallygate.llm.norm_buckets import LOWEST_SCORE, search_shard
from tallygate.operators.joins import skew_join
from tallygate.operators.ordered import top_per_group
from tallygate.sources.folders import materialize, workspace


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component x to ``floor(scale * x)``, or null if not finite. Integers make scores and ties exact."""

    def quantize_component(value: Column) -> Column:
        value = value.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantize_component)


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    exclude_self: bool = False,
    shard_size: int = 32_768,
    block_size: int = 32_768,
    bucket_size: int = 2_048,
) -> DataFrame:
    """Return the top ``k`` vectors by ``score`` per ``query_id``, with a 1-based ``rank``. Ties go to the lower id.

    Both tables need an integer ``vec_id`` and a ``vector`` of integers; other columns are ignored. With
    ``exclude_self``, a query skips vectors with the same id. The size parameters, in rows, only bound task memory.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and scores are clamped to
    the bigint range. Duplicate vector rows are ranked separately. If several query rows share an id, the one whose
    vector sorts first is used.
    """
    if min(k, shard_size, block_size, bucket_size) < 1:
        raise ConfigError("k and all sizes must be 1 or more.")

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return search_shard(query_block, shard, k, exclude_self, bucket_size)

    with workspace(vectors.sparkSession) as persist_result:
        shard_count = math.ceil(vectors.count() / shard_size) + 1
        partitioned_vectors = _prune_duplicate_vectors(
            _prepare_vectors(vectors), k
        ).repartitionByRange(shard_count, F.desc("norm"), "id")
        shards = materialize(
            partitioned_vectors.withColumn("shard", F.spark_partition_id())
        )
        shard_max_norms = materialize(
            shards.groupBy("shard").agg(F.max("norm").alias("longest"))
        )
        last_shard = shard_max_norms.agg(F.max("shard")).first()[0] or 0

        unique_queries = (
            _prepare_vectors(queries)
            .groupBy("id")
            .agg(F.min(F.struct("vector", "norm")).alias("lowest"))
        )
        unique_queries = materialize(unique_queries.select("id", "lowest.*"))
        block_count = max(1, math.ceil(unique_queries.count() / block_size))
        unique_queries = unique_queries.withColumn(
            "block", F.pmod(F.xxhash64("id"), F.lit(block_count)).cast("int")
        )

        def find_hits(routed_queries: DataFrame, target_shards: DataFrame) -> DataFrame:
            replicated_shards = target_shards.withColumn(
                "block", F.explode(F.sequence(F.lit(0), F.lit(block_count - 1)))
            )
            cogrouped = routed_queries.groupBy("shard", "block").cogroup(
                replicated_shards.groupBy("shard", "block")
            )
            return cogrouped.applyInArrow(
                search, "query_id bigint, vec_id bigint, score bigint"
            )

        first_pass_queries = unique_queries.withColumns(
            {"shard": F.lit(0), "threshold": F.lit(LOWEST_SCORE)}
        )
        first_pass_hits = materialize(
            _select_top_k(find_hits(first_pass_queries, shards.filter("shard = 0")), k)
        )
        thresholds = first_pass_hits.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS threshold"
        )
        second_pass_queries = _route_to_remaining_shards(
            unique_queries.join(thresholds, "id", "left"), shard_max_norms, last_shard
        )
        return persist_result(
            _select_top_k(
                first_pass_hits.drop("rank").unionByName(
                    find_hits(second_pass_queries, shards.filter("shard > 0"))
                ),
                k,
            )
        )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    """Return ``id``, ``vector`` and ``norm``, dropping rows with a null id, vector or component."""
    typed_df = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("vector").alias("given")
    )
    typed_df = with_columns_no_pushdown(
        typed_df, vector=F.col("given").cast("array<bigint>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return with_columns_no_pushdown(
        typed_df.select("id", "vector"), norm=F.sqrt(squared_norm)
    ).dropna(subset=["id", "norm"])


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the lowest ``k + 1`` ids per distinct vector, since only ``k`` besides the query's own can be ranked.

    Spark drops the rest before the shuffle, so a single vector can account for any share of the rows.
    """
    id_rank = F.dense_rank().over(Window.partitionBy("norm", "vector").orderBy("id"))
    return (
        vectors.withColumn("place", id_rank)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def _route_to_remaining_shards(
    queries: DataFrame, shard_max_norms: DataFrame, last_shard: int
) -> DataFrame:
    """Pair each query with every remaining shard whose max norm could meet its threshold."""
    queries = queries.withColumn(
        "threshold", F.coalesce("threshold", F.lit(LOWEST_SCORE))
    )
    query_shards = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard)))
    ).filter("shard > 0")
    return (
        skew_join(query_shards, shard_max_norms, ["shard"])
        .filter("norm * longest * 1.000001 >= threshold")
        .drop("longest")
    )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    ranked_hits = top_per_group(
        hits, ["query_id"], [F.desc("score"), F.asc("vec_id")], k
    )
    return ranked_hits.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )
