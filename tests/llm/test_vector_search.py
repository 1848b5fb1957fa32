import math

import numpy as np
import pytest

from tallygate.llm import queries
from tallygate.llm.norm_buckets import HIGHEST_SCORE, LOWEST_SCORE, NormBucket, Vectors
from tallygate.llm.vector_search import quantize, top_inner_products
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import assert_rows


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")


def reference_top_k(query_vectors, vectors, k, exclude_self=True):
    for query_id, query in query_vectors:
        products = (
            (sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors
        )
        scored = [
            (-min(max(score, LOWEST_SCORE), HIGHEST_SCORE), vec_id)
            for score, vec_id in products
        ]
        top_hits = sorted(
            hit for hit in scored if not exclude_self or hit[1] != query_id
        )[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_hits, 1)
        )


def make_vector_distributions():
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(6, 8))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return {
        "lengths vary widely": rng.normal(size=(600, 8))
        * rng.lognormal(3, 1.5, (600, 1)),
        "tight clusters": 1000 * centroids[rng.integers(6, size=600)]
        + rng.normal(0, 20, (600, 8)),
        "ties and zeros": rng.integers(-1, 2, (600, 3)),
    }


@pytest.mark.parametrize("shape", make_vector_distributions())
def test_matches_brute_force_over_many_shards_and_blocks(cluster_like, shape):
    vectors = list(
        enumerate(make_vector_distributions()[shape].astype(np.int64).tolist())
    )
    query_vectors = vectors[::7]
    sizes = {"shard_size": 150, "block_size": 30, "bucket_size": 40}
    result_df = top_inner_products(
        table(cluster_like, query_vectors),
        table(cluster_like, vectors),
        5,
        True,
        **sizes,
    )
    assert_rows(result_df, reference_top_k(query_vectors, vectors, 5))


def test_heavily_duplicated_vector_breaks_ties_by_lowest_id(spark):
    vectors_df = spark.range(30_000).selectExpr(
        "id AS vec_id", "array(IF(id = 7, 6, 5), 0) AS vector"
    )
    result_df = top_inner_products(
        vectors_df.filter("vec_id IN (0, 7, 999)"), vectors_df, 3, exclude_self=True
    )
    expected = {0: [7, 1, 2], 7: [0, 1, 2], 999: [7, 0, 1]}
    assert_rows(
        result_df.drop("score"),
        [
            (query_id, *hit)
            for query_id, ids in expected.items()
            for hit in enumerate(ids, 1)
        ],
    )


def test_low_norm_vectors_rank_first_when_all_scores_are_negative(spark):
    vectors = [(i, [i, i]) for i in range(1, 200)]
    query_vectors = [(1, [-3, -1])]
    result_df = top_inner_products(
        table(spark, query_vectors),
        table(spark, vectors),
        2,
        shard_size=50,
        bucket_size=8,
    )
    assert_rows(result_df, [(1, 1, 1, -4), (1, 2, 2, -8)])


def test_local_threshold_selects_bucket_pruning_strategy():
    values = np.array([[100, 0], [0, 99], [-98, 0], [97, 5], [40, 0]])
    bucket = NormBucket(Vectors(np.arange(5), values, np.linalg.norm(values, axis=1)))
    query_vectors = Vectors(np.arange(3), np.array([[1, 0]] * 3), np.ones(3))
    ids_by_query = {
        int(indices[0]): sorted(candidates.ids)
        for indices, candidates in bucket.candidates(
            query_vectors, np.array([50, 95, 101])
        )
    }
    assert ids_by_query == {0: [0, 1, 2, 3], 1: [0, 3]}


def test_handles_edge_case_rows(spark):
    vectors = [
        (1, [1, 2]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [2**62, 1, 1]),
        (5, [2**31 + 1, -(2**62)]),
    ]
    invalid_rows = [(6, None), (7, [1, None]), (None, [9, 9])]
    queries_df = table(spark, [*vectors, *invalid_rows, (1, [5, 5])])
    vectors_df = table(spark, vectors + invalid_rows)
    result_df = top_inner_products(
        with_conflicting_columns(queries_df),
        with_conflicting_columns(vectors_df),
        10,
        exclude_self=True,
    )
    assert_rows(result_df, reference_top_k(dict(vectors).items(), vectors, 10))


def test_empty_tables(spark):
    non_empty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert top_inner_products(non_empty_df, empty_df, 3).isEmpty()
    assert top_inner_products(empty_df, non_empty_df, 3).isEmpty()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = spark.createDataFrame(
        [([0.5, -0.0001, math.nan, math.inf, -math.inf, None, 3e38],)], "v array<float>"
    )
    assert df.select(quantize("v", 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
        HIGHEST_SCORE,
    ]


def test_nearest_embeddings_match_reference_on_sample_data(spark, medium_dir):
    rows = read_table_rows(medium_dir, "embeddings", "vec_id", "embedding")
    vectors = [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in rows
    ]
    query_vectors = [row for row in vectors if row[0] % 100 == 0]
    assert_rows(
        queries.nearest_embeddings(spark, medium_dir),
        reference_top_k(query_vectors, vectors, 10),
    )
