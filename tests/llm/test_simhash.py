import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallygate.llm import queries
from tallygate.llm.hamming_join import embedding, grid_masks, build_hamming_links
from tallygate.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan, settings

UINT64_MASK = (1 << 64) - 1


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_component_labels(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def flip_random_bits(rng, value, count):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), count))


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a b c",
        "A\x0bb\r\nc d",
        "a b c d e",
        "É\xa0é",
        generate_text(random.Random(0), 70_000),
    ]
    result_df = documents(spark, enumerate(texts)).select("doc_id", simhash("text"))
    assert_rows(
        result_df,
        [
            (doc_id, to_signed_int64(reference_fingerprint(text)))
            for doc_id, text in enumerate(texts)
        ],
    )
    assert (
        spark.range(1)
        .select(simhash(F.lit("a b c d")) == F.xxhash64(F.lit("a b c d")))
        .first()[0]
    )


@pytest.mark.parametrize("segment_bits", [2, 8])
def test_embedding_encodes_popcount_per_segment(spark, segment_bits):
    rng = random.Random(2)
    values = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(20))]
    df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in values], "value bigint"
    )
    for value, point in df.select(
        "value", embedding(F.col("value"), segment_bits)
    ).collect():
        for shift in range(0, 64, segment_bits):
            count = (value >> shift & (1 << segment_bits) - 1).bit_count()
            assert point >> shift & (1 << segment_bits) - 1 == (1 << count) - 1


@pytest.mark.parametrize("point_count", [0, 10**6, 10**10])
def test_any_four_axes_are_masked_out_by_at_least_one_grid(point_count):
    masks = grid_masks(point_count, 4, 2, 4_096)
    for axes in combinations(range(0, 64, 2), 4):
        assert any(not mask & sum(3 << shift for shift in axes) for mask in masks)


@pytest.mark.parametrize(
    ("distance", "segment_bits", "cell_size"),
    [(4, 2, 4_096), (4, 2, 16), (3, 8, 64), (0, 4, 64)],
)
def test_hamming_link_components_match_brute_force(
    spark, distance, segment_bits, cell_size
):
    rng = random.Random(3)
    values = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(100))]
    values += [flip_random_bits(rng, values[5], rng.randrange(5)) for _ in range(150)]
    for _ in range(400):
        values.append(flip_random_bits(rng, rng.choice(values), rng.randrange(3, 7)))
    nodes = {to_signed_int64(value) for value in values}
    similar_pairs = [
        pair
        for pair in combinations(nodes, 2)
        if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= distance
    ]

    df = spark.createDataFrame([(node,) for node in nodes], "fingerprint bigint")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        links = build_hamming_links(df, distance, segment_bits, cell_size).collect()
    assert reference_component_labels(nodes, links) == reference_component_labels(
        nodes, similar_pairs
    )


def test_handles_edge_case_rows_and_skewed_group(cluster_like):
    docs = [
        (3, None),
        (2, ""),
        (4, " "),
        (None, "lonely"),
        (None, "twin"),
        (9, "TWIN"),
        *[(5, "again")] * 2,
    ]
    docs += [
        (5, "another text"),
        *((doc_id, "a common text") for doc_id in range(100, 160)),
    ]
    df = with_conflicting_columns(documents(cluster_like, docs))
    groups = [(3, 2), (2, 2), (4, 2), (None, None), (None, 9), (9, 9), *[(5, 5)] * 3]
    assert_rows(
        find_near_duplicate_groups(df).drop("fingerprint"),
        groups + [(doc_id, 100) for doc_id in range(100, 160)],
    )
    expected_docs = [
        (2, ""),
        (None, "lonely"),
        (9, "TWIN"),
        (5, "again"),
        (5, "another text"),
        (100, "a common text"),
    ]
    assert_rows(
        drop_near_duplicates(df),
        [(*row, *CONFLICTING_COLUMNS) for row in expected_docs],
    )


def test_texts_are_shuffled_once(cluster_like):
    plan = get_physical_plan(
        drop_near_duplicates(documents(cluster_like, [(1, "a"), (2, "a")]))
    )
    plan_above_scan, _ = plan.split("ExistingRDD")
    assert plan_above_scan.count("Exchange") == 1


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_groups_match_reference_on_sample_data(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in similar_pairs)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", label)
        for doc_id, label in reference_component_labels(
            fingerprints, similar_pairs
        ).items()
    ]
    assert_rows(queries.simhash_groups(spark, medium_dir), expected)
