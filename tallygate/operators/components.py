"""Connected components of a graph whose nodes are connected by shared links.

A graph is given as ``memberships``: rows with integer ``node`` and ``link`` columns. A link is a hyperedge: all
its nodes are neighbours. Node pairs are never enumerated, so a link may contain any fraction of the nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tallygate.operators import small_graphs
from tallygate.operators.joins import skew_join
from tallygate.sources.folders import materialize, workspace

# Maximum size, in edges or memberships, of a subgraph solved in a single task.
MAX_LOCAL_ROWS = 200_000


def find_shared_links(memberships: DataFrame) -> DataFrame:
    """Return each ``link`` that has two or more nodes, with its lowest node ID as ``hub``."""
    node_bounds = memberships.groupBy("link").agg(
        F.min("node").alias("hub"), F.max("node").alias("highest")
    )
    return node_bounds.filter("hub < highest").drop("highest")


def connected_components(
    memberships: DataFrame,
    links: DataFrame | None = None,
    piece_size: int = MAX_LOCAL_ROWS,
) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by one of the component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node into one of
    its neighbours, so the number of iterations is logarithmic in a component's size rather than dependent on
    its diameter. Once at most ``piece_size`` edges remain, they are solved in a single task.

    If the result of :func:`find_shared_links` is already materialized, it can be passed as ``links``.
    """
    with workspace(memberships.sparkSession) as persist_result:
        with_hubs = skew_join(
            memberships,
            find_shared_links(memberships) if links is None else links,
            ["link"],
        )
        edges = materialize(
            with_hubs.filter("hub < node")
            .selectExpr("hub AS low", "node AS high")
            .distinct()
        )

        mappings = []
        while not mappings or edges.count() > piece_size:
            mappings.append(materialize(_choose_neighbours(edges, seed=len(mappings))))
            edges = materialize(_contract_edges(edges, mappings[-1]))

        labels = edges.groupBy().applyInPandas(
            small_graphs.components, "node bigint, component bigint"
        )
        for mapping in reversed(mappings):
            labelled = skew_join(
                mapping, labels.toDF("target", "component"), ["target"], "left"
            )
            labels = labelled.select(
                "node", F.coalesce("component", "target").alias("component")
            )
        return persist_result(labels)


def _choose_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a ``target``: the first among itself and its neighbours in an order set by ``seed``."""
    # The first iteration orders by node ID, which contracts the star around each hub in one step.
    sort_key = F.xxhash64("neighbour", F.lit(seed)) if seed else F.col("neighbour")
    adjacency = edges.selectExpr(
        "stack(4, low, low, low, high, high, low, high, high) AS (node, neighbour)"
    )
    return adjacency.groupBy("node").agg(
        F.min_by("neighbour", sort_key).alias("target")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    remapped = skew_join(edges, mapping.toDF("low", "one"), ["low"])
    remapped = skew_join(
        remapped, mapping.toDF("high", "other"), ["high"], probe=edges
    ).filter("one != other")
    return remapped.selectExpr(
        "least(one, other) AS low", "greatest(one, other) AS high"
    ).distinct()


def split_by_component_size(
    memberships: DataFrame, piece_size: int = MAX_LOCAL_ROWS
) -> tuple[GroupedData, DataFrame]:
    """Split materialized memberships, which may have extra columns, by component size.

    Components of up to ``piece_size`` rows are hashed intact into groups of about that size, each solvable in
    a single task. Rows of larger components are returned separately and must be solved with joins.
    """
    components = connected_components(
        memberships.select("node", "link"), piece_size=piece_size
    )
    labelled = skew_join(memberships, components, ["node"], "left")
    small = labelled.withColumn("component", F.coalesce("component", "node"))
    oversized = memberships.limit(0)
    row_count = memberships.count()
    if row_count > piece_size:
        labelled = materialize(small)
        large = materialize(
            labelled.groupBy("component").count().filter(F.col("count") > piece_size)
        )
        small = skew_join(labelled, large, ["component"], "left_anti")
        oversized = materialize(
            skew_join(labelled, large, ["component"], "left_semi").drop("component")
        )

    num_groups = max(
        memberships.sparkSession.sparkContext.defaultParallelism,
        row_count // max(piece_size, 1),
    )
    return small.groupBy(F.pmod(F.xxhash64("component"), F.lit(num_groups))), oversized
