"""Compare the graph operators with brute-force references, covering both task-local and join-based execution."""

from random import Random

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygate.operators import small_graphs
from tallygate.operators.components import MAX_LOCAL_ROWS, connected_components
from tallygate.operators.matching import maximum_matching
from tests.graphs_by_hand import (
    assert_maximum_matching,
    reference_components,
    reference_distances,
)

SCHEMA = "node bigint, link bigint"
SMALL_GRAPHS = st.sets(st.tuples(st.integers(0, 9), st.integers(0, 9)), min_size=1)
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


def make_path_graph(nodes, first_link):
    return [
        (node, first_link + i + offset)
        for i, node in enumerate(nodes)
        for offset in (0, 1)
    ]


def group_by_label(pairs):
    return {
        frozenset(node for node, node_label in pairs if node_label == label)
        for _, label in pairs
    }


@pytest.mark.parametrize("piece_size", [MAX_LOCAL_ROWS, 0])
def test_components_of_long_path_star_and_isolated_node(spark, piece_size):
    star = [(node, -1) for node in (-(2**63), 2**63 - 1, *range(1_000, 1_040))]
    memberships = [
        *make_path_graph(Random(0).sample(range(900), 150), 0),
        *star,
        *star[:2],
        (2_000, -2),
        (2_000, -2),
    ]
    result = connected_components(
        spark.createDataFrame(memberships, SCHEMA), piece_size=piece_size
    ).collect()
    assert len(result) == 192
    assert group_by_label(result) == reference_components(memberships)


@pytest.mark.parametrize("piece_size", [MAX_LOCAL_ROWS, 8])
def test_maximum_matching_without_forced_matches(spark, piece_size):
    rng = Random(3)
    random_graph = [
        (node, link) for node in range(24) for link in rng.sample(range(24), 2)
    ]
    memberships = [
        *random_graph,
        *make_path_graph([100, 101], 100),
        (200, 200),
        (201, 200),
        (202, 200),
        (202, 201),
    ]
    result_df = maximum_matching(spark.createDataFrame(memberships, SCHEMA), piece_size)
    assert_maximum_matching(result_df.collect(), memberships)


@hypothesis_settings
@given(SMALL_GRAPHS)
def test_local_components_match_reference(edges):
    edges = [(low, low + 1 + high) for low, high in edges]
    result_pdf = small_graphs.components(pd.DataFrame(edges, columns=["low", "high"]))
    assert group_by_label(result_pdf.to_numpy().tolist()) == reference_components(
        [(node, edge) for edge in edges for node in edge]
    )


@hypothesis_settings
@given(SMALL_GRAPHS, st.sets(st.integers(0, 9)))
def test_local_hop_distances_match_reference(memberships, sources):
    pdf = pd.DataFrame(
        [(*pair, pair[0] in sources) for pair in memberships],
        columns=["node", "link", "is_source"],
    )
    result = sorted(
        small_graphs.compute_hop_distances(pdf).itertuples(index=False, name=None)
    )
    assert result == sorted(
        row for row in reference_distances(memberships, sources) if row[1] > 0
    )


@hypothesis_settings
@given(SMALL_GRAPHS)
def test_local_matching_is_maximum(memberships):
    result_pdf = small_graphs.matching(
        pd.DataFrame(list(memberships), columns=["node", "link"])
    )
    assert_maximum_matching(result_pdf.to_numpy().tolist(), memberships)
