"""Maximum bipartite matching between the nodes and links of a membership graph (see ``components``)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.operators import small_graphs
from tallygate.operators.components import MAX_LOCAL_ROWS, split_by_component_size
from tallygate.operators.joins import salted_join, skew_join
from tallygate.operators.skew import detect_hot_keys
from tallygate.sources.folders import materialize, workspace


def maximum_matching(
    memberships: DataFrame, piece_size: int = MAX_LOCAL_ROWS
) -> DataFrame:
    """Return a largest subset of the distinct memberships in which each ``node`` and ``link`` occurs at most once.

    A link with degree-one nodes is first matched to one of them. This preserves optimality and removes the star
    around a hot link. The remaining graph splits into independent components: small ones are solved within a task,
    and those larger than ``piece_size`` use the same algorithm as iterative joins. Both approaches are exact.
    """
    with workspace(memberships.sparkSession) as persist_result:
        memberships = materialize(memberships.select("node", "link"))
        degrees = memberships.groupBy("node").agg(
            F.count("*").alias("choices"), F.min("link").alias("link")
        )
        forced = materialize(
            degrees.filter("choices = 1")
            .groupBy("link")
            .agg(F.min("node").alias("node"))
        )
        remaining = materialize(
            skew_join(memberships, forced.select("link"), ["link"], "left_anti")
        )

        subgraphs, oversized = split_by_component_size(remaining, piece_size)
        matched = subgraphs.applyInPandas(
            small_graphs.matching, "node bigint, link bigint"
        )
        return persist_result(
            matched.unionByName(forced).unionByName(_match_by_joins(oversized))
        )


def _match_by_joins(memberships: DataFrame) -> DataFrame:
    """Apply augmenting paths until none remain, at which point the matching is maximum (Berge, 1957)."""
    matching = memberships.select("node", "link").limit(0)
    is_hot = detect_hot_keys(memberships, ["node"])
    while paths := _trace_augmenting_paths(
        _grow_alternating_trees(memberships, matching, is_hot)
    ):
        new_matches = reduce(DataFrame.union, paths)
        matching = materialize(
            matching.join(new_matches, "node", "left_anti").unionByName(new_matches)
        )
    return matching


def _grow_alternating_trees(
    memberships: DataFrame, matching: DataFrame, is_hot: Column | None
) -> list[DataFrame]:
    """Run a breadth-first search from all unmatched nodes at once, building disjoint alternating trees.

    Each level has one row per newly visited ``link``, with its parent ``node``, the tree's ``root`` and the
    node it is currently matched to (``holder``), if any. A tree stops growing when it reaches an unmatched link.
    """
    matched_links = matching.selectExpr("link", "node AS holder")
    frontier = (
        memberships.selectExpr("node", "node AS root")
        .distinct()
        .join(matching, "node", "left_anti")
    )
    parent = F.min_by(F.struct("node", "root"), F.xxhash64("node", "link")).alias(
        "claim"
    )
    levels = []
    while not frontier.isEmpty():
        reached_links = (
            salted_join(memberships, frontier, ["node"], is_hot)
            .groupBy("link")
            .agg(parent)
        )
        if levels:
            reached_links = reached_links.join(
                reduce(DataFrame.union, levels).select("link"), "link", "left_anti"
            )
        level = materialize(
            reached_links.select("link", "claim.*").join(matched_links, "link", "left")
        )
        levels.append(level)
        finished_roots = level.filter("holder IS NULL").select("root").distinct()
        frontier = level.join(finished_roots, "root", "left_anti").selectExpr(
            "holder AS node", "root"
        )
    return levels


def _trace_augmenting_paths(levels: list[DataFrame]) -> list[DataFrame]:
    """Backtrack from one unmatched link in each tree to its root, and return the newly matched memberships."""
    steps = []
    for level in reversed(levels):
        endpoints = (
            level.filter("holder IS NULL")
            .groupBy("root")
            .agg(F.min(F.struct("node", "link")).alias("end"))
        )
        step = endpoints.select("end.*")
        if steps:
            released_links = level.join(
                steps[-1].selectExpr("node AS holder"), "holder", "left_semi"
            )
            step = step.union(released_links.select("node", "link"))
        if steps or not step.isEmpty():
            steps.append(materialize(step))
    return steps
