import random
from itertools import pairwise

import pytest

from edgewright.graph.components import connected_components, strong_components
from edgewright.graph.hierarchy import ancestors
from edgewright.graph.network import Network
from edgewright.graph.paths import (
    weighted_shortest_paths,
    evidence_weighted_arcs,
    find_nearest_origin,
)
from tests.graph.brute_force import ARCS, LINKS, distances, neighbours, successors
from tests.support import (
    to_multiset,
    make_evidence_df,
    make_pairs_df,
    get_physical_plan,
    relation,
    make_relations_df,
    table,
)

pytestmark = pytest.mark.usefixtures("as_at_scale")


def ids(spark, *values):
    return table(spark, "id bigint", [(value,) for value in values])


def test_salted_hub_sends_one_message_per_arc(spark):
    with Network(make_pairs_df(spark, ARCS)) as network:
        messages = network.send(ids(spark, *successors(ARCS)))
        assert "_salt" in get_physical_plan(messages)
        assert to_multiset(messages.select("src", "id")) == to_multiset(ARCS)


def test_connected_components_handle_long_chain(spark):
    links = LINKS + list(pairwise(range(1000, 2500)))
    adjacency = {**neighbours(links), 777: set()}
    expected = {}
    for node in sorted(adjacency):
        if node not in expected:
            component = distances(adjacency, [node])
            expected |= {member: (member, node, len(component)) for member in component}
    actual = connected_components(
        make_pairs_df(spark, links), ids(spark, 777, 777, 5, None)
    )
    assert to_multiset(actual) == to_multiset(expected.values())


def test_strong_components_group_mutually_reachable_nodes(spark):
    adjacency = successors(ARCS)
    reachable = {node: distances(adjacency, [node]) for node in adjacency}
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in adjacency
    }
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    assert to_multiset(strong_components(make_pairs_df(spark, ARCS))) == to_multiset(
        expected
    )


def test_ancestors_have_minimum_depth_in_cyclic_graph(spark):
    adjacency = successors(ARCS)
    expected = [
        (node, ancestor, hops + 1)
        for node, parents in adjacency.items()
        for ancestor, hops in distances(adjacency, parents).items()
    ]
    assert to_multiset(ancestors(make_pairs_df(spark, ARCS))) == to_multiset(expected)


def test_nearest_origin_breaks_ties_by_smallest_id(spark):
    origins = (17, 3, 203, 777)
    adjacency = neighbours(LINKS)
    hops_by_origin = {origin: distances(adjacency, [origin]) for origin in origins}
    expected = [
        (
            node,
            *min(
                (hops[node], origin)
                for origin, hops in hops_by_origin.items()
                if node in hops
            ),
        )
        for node in distances(adjacency, origins)
    ]
    assert to_multiset(
        find_nearest_origin(make_pairs_df(spark, LINKS), ids(spark, *origins))
    ) == to_multiset(expected)


def test_shortest_paths_have_minimum_costs_and_valid_predecessors(spark):
    rng, origins = random.Random(0), (40, 300, 777)
    lengths = {arc: 1 / rng.randint(1, 9) for arc in ARCS}
    costs = dict.fromkeys(origins, 0.0)
    for _ in successors(ARCS):
        for (src, dst), length in lengths.items():
            if src in costs:
                costs[dst] = min(costs.get(dst, float("inf")), costs[src] + length)
    arcs = table(
        spark,
        "src bigint, dst bigint, length double",
        [(*arc, lengths[arc]) for arc in ARCS],
    )
    actual = weighted_shortest_paths(arcs, ids(spark, *origins)).collect()
    assert {row.id: row.cost for row in actual} == pytest.approx(costs)
    for id, cost, previous in actual:
        assert (previous is None) == (id in origins)
        assert previous is None or cost == pytest.approx(
            costs[previous] + lengths[previous, id]
        )


def test_nearest_origin_propagates_along_long_chain(spark):
    chain = list(pairwise(range(1500)))
    actual = find_nearest_origin(
        make_pairs_df(spark, [*chain, (700, 2000)]), ids(spark, 0)
    )
    assert to_multiset(actual) == to_multiset(
        [(2000, 701, 0), *[(n, n, 0) for n in range(1500)]]
    )


def test_shortcuts_preserve_cost_and_predecessor(spark):
    cycle = [(n, (n + 1) % 400, 0.25) for n in range(400)]
    arcs = table(
        spark, "src bigint, dst bigint, length double", [*cycle, (0, 300, 80.0)]
    )
    expected = [(0, 0.0, None), *[(n, n / 4, n - 1) for n in range(1, 400)]]
    assert to_multiset(weighted_shortest_paths(arcs, ids(spark, 0))) == to_multiset(
        expected
    )


def test_parallel_relations_aggregate_evidence_into_one_arc_length(spark):
    relations = make_relations_df(
        spark,
        relation(1, 5, 6),
        relation(2, 5, 6),
        relation(3, 6, 7),
        relation(4, 5, 5),
    )
    evidence = make_evidence_df(spark, *[{"id": id} for id in (1, 1, 1, 2, 4)])
    assert to_multiset(evidence_weighted_arcs(relations, evidence)) == to_multiset(
        [(5, 6, 0.25)]
    )
