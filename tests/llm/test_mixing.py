from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tallygate.llm import queries
from tallygate.llm.mixing import (
    allocate_copies,
    assign_round_robin_weights,
    measure,
    mix,
    plan_mix,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan


def make_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, source string, text string")


def weights(spark, source_weights):
    return spark.createDataFrame(list(source_weights), "source string, weight double")


def reference_targets(sizes, source_weights):
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            source_weights[source] for source in uncapped
        )
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * source_weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {
                source: scale * source_weights[source] for source in uncapped
            }
        capped |= over_cap


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = make_corpus_df(
        spark, [(0, source, "") for source in [None, "😀", "￿", "a", "B", "", "a"]]
    )
    expected = [("", 5.0), ("B", 2.0), ("a", 1.0), ("￿", 5.0), ("😀", 2.0), (None, 1.0)]
    assert_rows(assign_round_robin_weights(docs_df, (5, 2, 1)), expected)


def test_redistributes_excess_until_no_target_exceeds_cap(any_route):
    sizes = measure(
        make_corpus_df(
            any_route, [(1, "a", "w " * 2), (2, "b", "w " * 15), (3, "c", "w " * 83)]
        )
    )
    plan = plan_mix(sizes, weights(any_route, {"a": 5.0, "b": 2.0, "c": 1.0}.items()))
    assert_rows(
        plan.select("source", "target", "rate"),
        [("a", 6.0, 3.0), ("b", 45.0, 3.0), ("c", 49.0, 49 / 83)],
    )


def test_copy_counts_use_stochastic_rounding_of_rate(cluster_like):
    sizes = cluster_like.range(20_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'a', 'b') AS source", "1L AS size"
    )
    plan = plan_mix(
        sizes, weights(cluster_like, {"a": 17.0, "b": 3.0}.items()), seeds=[7]
    )
    histogram = Counter(
        map(tuple, allocate_copies(sizes, plan).select("source", "copies").collect())
    )
    assert histogram == pytest.approx(
        {("a", 1): 3_000, ("a", 2): 7_000, ("b", 0): 7_000, ("b", 1): 3_000}, abs=150
    )
    assert_rows(mix(sizes.repartition(3), plan), mix(sizes, plan))
    assert "Python" not in get_physical_plan(mix(sizes, plan))


def test_edge_case_rows(spark):
    upsampled = [
        (1, None, "a\tb"),
        (1, None, "a\tb"),
        (None, None, None),
        (2, None, ""),
        (3, "big", "w " * 300_000),
    ]
    excluded = [(4, "blank", " "), (5, "unlisted", "a"), (6, "shunned", "a")]
    docs_df = with_conflicting_columns(make_corpus_df(spark, upsampled + excluded))
    weights_df = weights(
        spark,
        [
            (None, 1.0),
            (None, 1.0),
            ("big", 1.0),
            ("blank", 1.0),
            ("shunned", -1.0),
            ("gone", None),
        ],
    )
    mixed = mix(
        docs_df.withColumn("copy_no", F.lit("old")),
        plan_mix(measure(docs_df), weights_df, budget=10),
    )
    assert mixed.columns == [*docs_df.columns, "copy_no"]
    assert_rows(
        mixed,
        [
            (*row, *CONFLICTING_COLUMNS, copy_no)
            for row in upsampled
            for copy_no in range(3)
        ],
    )


def test_empty_table(spark):
    docs_df = make_corpus_df(spark, [])
    assert mix(docs_df, queries.source_mix_plan(measure(docs_df))).isEmpty()


def test_matches_reference_on_sample_tables(spark, medium_dir):
    docs = read_table_rows(medium_dir, "documents", "doc_id", "source", "text")
    doc_sizes = {doc_id: len(text.encode().split()) for doc_id, _, text in docs}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, source, _ in docs:
        source_sizes[source] += doc_sizes[doc_id]
    targets = reference_targets(
        source_sizes, dict(zip(sorted(source_sizes), cycle([5, 2, 1])))
    )

    actual = queries.source_mix(spark, medium_dir).collect()
    assert sorted((row.doc_id, row.size) for row in actual) == sorted(doc_sizes.items())
    for row in actual:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.size * row.copies <= 3 * row.size
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.1)
