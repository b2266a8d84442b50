import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from edgewright.graph import network
from edgewright.graph.network import DeltaNetwork
from tests.support import to_multiset, make_pairs_df, table

NODES = range(60)
SPOKES = [(hub, node) for hub in (0, 1) for node in NODES[2:]]
ARCS = [
    *SPOKES,
    *[(node, hub) for hub, node in SPOKES],
    *[(node, node) for node in NODES],
]


@pytest.fixture(params=["plain", "salted"])
def hubs(request, spark, monkeypatch):
    if request.param == "salted":
        request.getfixturevalue("as_at_scale")
    monkeypatch.setattr(network, "ARCS_PER_LIST", 3)
    with DeltaNetwork(make_pairs_df(spark, ARCS)) as delta_network:
        yield delta_network


def test_only_changed_nodes_send_messages_to_neighbours(spark, hubs):
    changed = {0, 7}
    nodes = table(
        spark, "id bigint, changed boolean", [(node, node in changed) for node in NODES]
    )
    expected = [(src, dst) for src, dst in ARCS if src in changed or src == dst]
    assert to_multiset(hubs.send(nodes).select("src", "id")) == to_multiset(expected)


def test_hub_adjacency_lists_have_bounded_size(hubs):
    sizes = hubs._arcs.select(size("arcs").alias("size"))
    assert tuple(sizes.agg(F.max("size"), F.sum("size")).first()) == (3, len(ARCS))
