from itertools import combinations

import pytest

from edgewright.graph import cohesion, ranking
from edgewright.graph.betweenness import betweenness
from edgewright.graph.communities import detect_communities
from edgewright.graph.links import relations_to_links
from edgewright.graph.reach import neighbourhood_sizes
from tests.graph import brute_force
from tests.graph.brute_force import ARCS, HUB, LINKS, distances, neighbours, successors
from tests.support import to_multiset, make_pairs_df, relation, make_relations_df, table


@pytest.fixture(scope="module")
def sample_links(sample):
    return list(to_multiset(relations_to_links(sample.relations)))


def test_random_walk_arcs_are_bidirectional_only_for_undirected_relations(spark):
    rows = [
        relation(1, 1, 2),
        relation(2, 1, 2),
        relation(3, inoutkey=[4, 3, 9]),
        relation(4, 5, 5),
    ]
    assert to_multiset(
        ranking.random_walk_arcs(make_relations_df(spark, *rows))
    ) == to_multiset([(1, 2), (3, 4), (4, 3)])


def test_pagerank_matches_power_iteration(spark, as_at_scale):
    adjacency = successors(ARCS)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        dangling_mass = sum(
            score for node, score in scores.items() if not adjacency[node]
        )
        contributions = dict.fromkeys(adjacency, dangling_mass / len(adjacency))
        for src, dst in ARCS:
            contributions[dst] += scores[src] / len(adjacency[src])
        scores = {
            node: 0.15 / len(adjacency) + 0.85 * value
            for node, value in contributions.items()
        }
    assert dict(
        ranking.pagerank(make_pairs_df(spark, ARCS)).collect()
    ) == pytest.approx(scores, rel=1e-10)


def test_personalized_pagerank_matches_random_walk_with_restart(spark, as_at_scale):
    adjacency = neighbours(LINKS)
    scores = {node: float(node == 5) for node in adjacency}
    for _ in range(15):
        scores = {
            node: 0.3 * (node == 5)
            + 0.7 * sum(scores[n] / len(adjacency[n]) for n in neighbour_ids)
            for node, neighbour_ids in adjacency.items()
        }
    actual = ranking.personalized_pagerank(make_pairs_df(spark, LINKS), origin=5)
    assert dict(actual.collect()) == pytest.approx(scores, rel=1e-10)


@pytest.mark.parametrize(
    ("candidates", "best"), [([1, HUB], HUB), ([305, 301], 301), ([777], None)]
)
def test_finds_highest_degree_candidate(spark, candidates, best):
    nodes = table(spark, "id bigint", [(id,) for id in candidates])
    assert ranking.find_highest_degree_node(make_pairs_df(spark, LINKS), nodes) == best


@pytest.mark.parametrize("band_width", [2, 12])
def test_core_numbers_match_peeling_algorithm(spark, as_at_scale, band_width):
    adjacency = neighbours(LINKS)
    cores = brute_force.core_numbers(LINKS)
    expected = [(node, len(adjacency[node]), core) for node, core in cores.items()]
    assert to_multiset(
        cohesion.core_numbers(make_pairs_df(spark, LINKS), band_width)
    ) == to_multiset(expected)


def test_triangle_counts_are_exact_with_hub_nodes(spark, as_at_scale):
    adjacency = neighbours(LINKS)
    expected = {
        n: sum(b in adjacency[a] for a, b in combinations(adjacency[n], 2))
        for n in adjacency
    }
    actual = cohesion.triangle_counts(make_pairs_df(spark, LINKS))
    assert dict(actual.select("id", "n_triangles").collect()) == expected


def test_betweenness_is_exact_when_every_node_is_a_source(spark, as_at_scale):
    actual = dict(betweenness(make_pairs_df(spark, LINKS)).collect())
    assert actual == pytest.approx(brute_force.betweenness(LINKS), rel=1e-9, abs=0)


def test_sampled_betweenness_is_within_tolerance(spark, sample_links):
    exact = brute_force.betweenness(sample_links)
    actual = dict(betweenness(make_pairs_df(spark, sample_links)).collect())
    assert actual == pytest.approx(exact, abs=0.05)
    assert sum(actual.values()) == pytest.approx(sum(exact.values()), rel=0.1)
    assert all(actual[node] == 0 for node, value in exact.items() if value == 0)


def test_neighbourhood_size_estimates_are_within_tolerance(spark, sample_links):
    adjacency = neighbours(sample_links + LINKS)
    actual = neighbourhood_sizes(make_pairs_df(spark, sample_links + LINKS)).collect()
    num_within_tolerance = 0
    for node, degree, *estimates in actual:
        assert len(adjacency[node]) == degree <= estimates[0] <= estimates[1]
        hops = distances(adjacency, [node]).values()
        exact = [
            sum(0 < distance <= max_hops for distance in hops) for max_hops in (2, 3)
        ]
        num_within_tolerance += estimates == pytest.approx(exact, rel=0.2, abs=2)
    assert num_within_tolerance >= 0.95 * len(adjacency)


def test_communities_have_high_modularity_and_stay_within_components(
    spark, sample_links
):
    actual = detect_communities(make_pairs_df(spark, sample_links)).collect()
    community_by_node = {row.id: row.community for row in actual}
    adjacency = neighbours(sample_links)
    assert len(actual) == len(adjacency)
    assert brute_force.modularity(sample_links, community_by_node) >= 0.6
    for community_id, size in {(row.community, row.community_size) for row in actual}:
        members = {
            node
            for node in community_by_node
            if community_by_node[node] == community_id
        }
        assert (min(members), len(members)) == (community_id, size)
        assert members <= distances(adjacency, [community_id]).keys()


def test_communities_are_independent_of_link_order(spark, as_at_scale):
    cliques = [
        *combinations(range(14), 2),
        *combinations(range(20, 26), 2),
        (0, 20),
        (30, 31),
    ]
    expected = [*[(n, 0, 14) for n in range(14)], *[(n, 20, 6) for n in range(20, 26)]]
    for links in (cliques, cliques[::-1]):
        assert to_multiset(
            detect_communities(make_pairs_df(spark, links))
        ) == to_multiset([*expected, (30, 30, 2), (31, 30, 2)])
