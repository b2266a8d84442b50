"""Tests for Cypher batch loading. A fake session records statements, so no database is needed."""

import json
import time
import uuid
from contextlib import nullcontext

from edgewright.operators.steps import loadable_edges
from edgewright.plans.building import build_load_batches
from edgewright.plans.queries import cypher_load_batches
from edgewright.sources.graph_database import (
    INDEX_STATEMENT,
    build_cypher_batches,
    send_batches,
)
from edgewright.sources.tables import Source
from tests.support import (
    to_multiset,
    make_entities_df,
    make_evidence_df,
    get_operator_output_columns,
    relation,
    make_relations_df,
    table,
)

NODE_SCHEMA = "id bigint, name string, label string"
EDGE_SCHEMA = "src bigint, rel_type string, dst bigint"


def test_batches_contain_all_loadable_edges_unchanged(spark, awkward):
    batches = cypher_load_batches(spark, awkward.path).collect()
    rows_by_kind = {"node": [], "edge": []}
    for batch in batches:
        rows_by_kind[batch.kind] += json.loads(batch.rows)
    edges_df = loadable_edges(spark, awkward.path).drop("rel_type")
    assert to_multiset(
        [row[name] for name in edges_df.columns] for row in rows_by_kind["edge"]
    ) == to_multiset(edges_df)
    node_ids_df = awkward.entities.dropna().select("id").distinct()
    assert to_multiset([row["id"]] for row in rows_by_kind["node"]) == to_multiset(
        node_ids_df
    )


def test_sanitizes_identifiers_to_prevent_cypher_injection(spark):
    # Synthetic label that attempts a Cypher injection.
    nodes_df = table(spark, NODE_SCHEMA, [(1, "a", "X` DETACH DELETE n //\\")])
    batches_df = build_cypher_batches(nodes_df, table(spark, EDGE_SCHEMA, [(1, "", 1)]))
    statements = dict(batches_df.select("kind", "statement").collect())
    assert "SET n:`X_ DETACH DELETE n //_`," in statements["node"]
    assert "[r:`_` " in statements["edge"]


def test_sends_size_limited_batches_with_nodes_before_edges(spark, tmp_path):
    def record_call(statement, parameters):
        entry = [statement, len(parameters.get("rows", []))]
        (tmp_path / f"{time.time_ns()}-{uuid.uuid4()}").write_text(json.dumps(entry))

    nodes_df = table(spark, NODE_SCHEMA, [(n, "name", "DRUG") for n in range(5)])
    edges_df = table(spark, EDGE_SCHEMA, [(0, "BINDS", n) for n in range(3)])
    send_batches(
        build_cypher_batches(nodes_df, edges_df, batch_size=2),
        lambda: nullcontext(record_call),
        2,
    )
    calls = [json.loads(path.read_text()) for path in sorted(tmp_path.iterdir())]
    assert calls[0] == [INDEX_STATEMENT, 0]
    assert sorted(size for statement, size in calls[1:4] if "DRUG" in statement) == [
        1,
        2,
        2,
    ]
    assert sorted(size for statement, size in calls[4:] if "BINDS" in statement) == [
        1,
        2,
    ]


def test_endpoints_are_joined_once_and_json_is_not_shuffled(
    spark, as_at_scale, saved, tmp_path
):
    source = Source(
        make_relations_df(spark, relation(1, 10, 20), relation(2, 10, 99)),
        make_evidence_df(spark, {"id": 1}, {"id": 2}),
        make_entities_df(spark, (10, "a", "Drug"), (20, "b", "Drug")),
    )
    batches_df = build_load_batches(source, str(tmp_path))
    assert to_multiset(batches_df.select("kind", "n_rows")) == to_multiset(
        [("node", 2), ("edge", 1)]
    )
    shuffles = [
        set(columns)
        for df in saved
        for columns in get_operator_output_columns(df, "Exchange")
    ]
    assert not any(columns & {"statement", "row", "digest"} for columns in shuffles)
    assert sum({"rel_id", "src_known"} <= columns for columns in shuffles) == 1
