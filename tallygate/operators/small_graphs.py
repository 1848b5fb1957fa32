"""In-memory graph algorithms that run within a single task, on subgraphs of bounded size."""

from __future__ import annotations

import sys
from collections import defaultdict, deque

import numpy as np
import pandas as pd
from pyspark import cloudpickle


def components(edges: pd.DataFrame) -> pd.DataFrame:
    """Label each endpoint of the ``low``-``high`` edges with the smallest node ID in its connected component."""
    nodes, endpoints = np.unique(edges[["low", "high"]].to_numpy(), return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while (root[endpoints[:, 0]] != root[endpoints[:, 1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=1), root[endpoints].min(axis=1))
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "component": nodes[root]})


def compute_hop_distances(memberships: pd.DataFrame) -> pd.DataFrame:
    """Return the hop count and nearest source for each non-source node reachable from an ``is_source`` node.

    Uses multi-source BFS. The queue stays sorted by source within each level, so ties go to the smallest source ID.
    """
    links_by_node = _lists(memberships, "node", "link")
    nodes_by_link = _lists(memberships, "link", "node")
    sources = sorted(set(memberships["node"][memberships["is_source"]].tolist()))
    queue = [(node, 0, node) for node in sources]
    visited = set(sources)
    for node, hops, source in queue:
        unvisited = {
            neighbor
            for link in links_by_node[node]
            for neighbor in nodes_by_link.pop(link, ())
        } - visited
        visited |= unvisited
        queue.extend((neighbor, hops + 1, source) for neighbor in unvisited)
    return pd.DataFrame(
        queue[len(sources) :], columns=["node", "hops", "source"], dtype="int64"
    )


def matching(memberships: pd.DataFrame) -> pd.DataFrame:
    """Compute a maximum bipartite matching between nodes and links using augmenting paths."""
    links_by_node = _lists(memberships.sort_values("link"), "node", "link")
    node_to_link, link_to_node = {}, {}
    previous_size = -1
    while len(node_to_link) > previous_size:
        previous_size = len(node_to_link)
        predecessors = {}
        for start in sorted(links_by_node.keys() - node_to_link.keys()):
            link = _find_unmatched_link(
                start, links_by_node, link_to_node, predecessors
            )
            while link is not None:
                node = link_to_node[link] = predecessors[link]
                node_to_link[node], link = link, node_to_link.get(node)
    return pd.DataFrame(
        {"node": list(node_to_link), "link": list(node_to_link.values())}, dtype="int64"
    )


def _find_unmatched_link(
    start: int, links_by_node: dict, link_to_node: dict, predecessors: dict
) -> int | None:
    queue = deque([start])
    while queue:
        node = queue.popleft()
        for link in links_by_node[node]:
            if link not in predecessors:
                predecessors[link] = node
                if link not in link_to_node:
                    return link
                queue.append(link_to_node[link])
    return None


def _lists(pdf: pd.DataFrame, key_col: str, value_col: str) -> dict[int, list[int]]:
    values_by_key = defaultdict(list)
    for key, value in zip(pdf[key_col].tolist(), pdf[value_col].tolist(), strict=True):
        values_by_key[key].append(value)
    return values_by_key


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
