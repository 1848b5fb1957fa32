"""Brute-force reference algorithms for small bipartite graphs of ``(node, link)`` memberships."""

from collections import defaultdict


def _compute_hop_distances(start, memberships):
    hops, frontier, distance = {}, {start}, 0
    while frontier:
        hops |= dict.fromkeys(frontier, distance)
        links = {link for node, link in memberships if node in frontier}
        frontier = {
            node for node, link in memberships if link in links and node not in hops
        }
        distance += 1
    return hops


def reference_components(memberships):
    components = set()
    unvisited = {node for node, _ in memberships}
    while unvisited:
        component = frozenset(_compute_hop_distances(unvisited.pop(), memberships))
        components.add(component)
        unvisited -= component
    return {component for component in components if len(component) > 1}


def reference_distances(memberships, sources):
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in _compute_hop_distances(source, memberships).items():
            candidates_by_node[node].append((hops, source))
    return [(node, *min(candidates)) for node, candidates in candidates_by_node.items()]


def assert_maximum_matching(actual, memberships):
    pairs = [tuple(pair) for pair in actual]
    assert set(pairs) <= set(memberships)
    assert (
        len(pairs)
        == len({node for node, _ in pairs})
        == len({link for _, link in pairs})
    )

    adjacency, node_by_link = defaultdict(list), {}
    for node, link in memberships:
        adjacency[node].append(link)

    def try_augment(node, visited):
        for link in adjacency[node]:
            if link not in visited:
                visited.add(link)
                if link not in node_by_link or try_augment(node_by_link[link], visited):
                    node_by_link[link] = node
                    return True
        return False

    assert len(pairs) == sum(try_augment(node, set()) for node in adjacency)
