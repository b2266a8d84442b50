"""A small graph covering corner cases, and reference algorithms for validating the Spark jobs."""

import random
from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations, pairwise

Pair = tuple[int, int]
HUB = 0


def _generate_edge_case_arcs() -> list[Pair]:
    rng = random.Random(0)
    arcs = {(rng.randrange(60), rng.randrange(60)) for _ in range(110)}
    arcs |= {(HUB, n) for n in range(1, 45)} | {(n, HUB) for n in range(30, 50)}
    arcs |= set(pairwise([5, *range(100, 109)]))
    arcs |= set(pairwise([200, 201, 202, 203, 204, 200, 205, 206, 205]))
    arcs |= set(combinations(range(300, 306), 2))
    arcs |= {(-(2**63), 2**63 - 1), (2**63 - 1, -(2**63))}
    return sorted((src, dst) for src, dst in arcs if src != dst)


ARCS = _generate_edge_case_arcs()
LINKS = sorted({(min(pair), max(pair)) for pair in ARCS})


def successors(arcs: Iterable[Pair]) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in arcs:
        adjacency[src].add(dst)
        adjacency.setdefault(dst, set())
    return dict(adjacency)


def neighbours(links: Iterable[Pair]) -> dict[int, set[int]]:
    return successors(arc for src, dst in links for arc in ((src, dst), (dst, src)))


def distances(
    adjacency: Mapping[int, set[int]], sources: Iterable[int]
) -> dict[int, int]:
    """Return each reachable node's hop count from the nearest source, in breadth-first order."""
    hops = dict.fromkeys(sources, 0)
    queue = list(hops)
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


def core_numbers(links: Iterable[Pair]) -> dict[int, int]:
    remaining, cores, k = neighbours(links), {}, 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[node] = k = max(k, len(remaining[node]))
        for neighbour in remaining.pop(node):
            remaining[neighbour].remove(node)
    return cores


def betweenness(links: Iterable[Pair]) -> dict[int, float]:
    adjacency = neighbours(links)
    totals = dict.fromkeys(adjacency, 0.0)
    for source in adjacency:
        hops = distances(adjacency, [source])
        predecessors = {
            v: [u for u in adjacency[v] if hops[u] == hops[v] - 1] for v in hops
        }
        path_counts, dependency = {}, dict.fromkeys(hops, 0.0)
        for v in hops:
            path_counts[v] = sum(path_counts[u] for u in predecessors[v]) or 1
        for v in reversed(hops):
            for u in predecessors[v]:
                dependency[u] += path_counts[u] / path_counts[v] * (1 + dependency[v])
            totals[v] += dependency[v] if v != source else 0
    n = len(adjacency)
    return {node: total / ((n - 1) * (n - 2)) for node, total in totals.items()}


def modularity(links: list[Pair], community_by_node: Mapping[int, int]) -> float:
    volumes = defaultdict(int)
    for node, neighbour_ids in neighbours(links).items():
        volumes[community_by_node[node]] += len(neighbour_ids)
    num_internal_links = sum(
        community_by_node[src] == community_by_node[dst] for src, dst in links
    )
    return num_internal_links / len(links) - sum(
        (volume / 2 / len(links)) ** 2 for volume in volumes.values()
    )
