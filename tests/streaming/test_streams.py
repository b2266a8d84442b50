"""Streaming tests that feed in out-of-order and duplicate events, restarting after each batch."""

import re
from datetime import date
from pathlib import Path

import pytest

from edgewright import schemas
from edgewright.sources.tables import Source
from edgewright.streaming import evidence, landing, nodes, raw_edges, waiting
from edgewright.streaming.live_graph import LiveGraph
from tests.support import (
    timestamp_at,
    to_multiset,
    make_entities_df,
    make_evidence_df,
    relation,
    make_relations_df,
    table,
)


class StreamInputDir:
    """Input directory for a Parquet streaming source."""

    def __init__(self, spark, folder: Path, schema: str) -> None:
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def deliver(self, *rows) -> None:
        table(self.spark, self.schema, rows).coalesce(1).write.mode("append").parquet(
            self.folder
        )


@pytest.fixture
def events(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "events", schemas.EVIDENCE_EVENT_SCHEMA)


@pytest.fixture
def entity_changes(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "entities", schemas.ENTITY_CHANGE_SCHEMA)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


def event(event_id, rel_id, found_hour, logged_hour=1, **properties):
    found_at = None if found_hour is None else timestamp_at(found_hour)
    return {
        "event_id": event_id,
        "id": rel_id,
        "found_at": found_at,
        "logged_at": timestamp_at(logged_hour),
        **properties,
    }


def delete_checkpoint_commit(out_dir, batch_id):
    for commit in Path(out_dir, "checkpoint", "commits").glob(f"*{batch_id}*"):
        commit.unlink()


@pytest.fixture
def no_snapshot_is_shuffled(configure, writes):
    """Fail the test if a micro-batch shuffles the full node or relation type snapshot."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    shuffled_paths = [path for paths in writes for path in paths]
    assert shuffled_paths and not any(
        re.search(r"(nodes|types)/\d+-snapshot", path) for path in shuffled_paths
    )


def run_batches(input_dir, out_dir, start_query, *batches):
    """Run the query once per batch, then replay the last to simulate a crash before its commit."""
    for batch in batches:
        input_dir.deliver(*batch)
        start_query().awaitTermination()
    delete_checkpoint_commit(out_dir, len(batches) - 1)
    start_query().awaitTermination()


def test_routes_each_event_exactly_once(spark, events, out_dir):
    run_batches(
        events,
        out_dir,
        lambda: landing.land_evidence(events.stream, out_dir),
        [event(1, 7, 23.5, 47.5, organ="skin"), event(2, None, None)],
        [
            event(1, 7, 23.5, 47.5, organ="skin"),
            event(3, 7, None),
            event(4, 7, 0, 24.001),
            event(5, 7, 24),
        ],
    )
    routes_df = landing.read_landed(spark, out_dir).select("event_id", "route")
    assert to_multiset(routes_df) == to_multiset(
        enumerate(["accepted", "no_relation", "no_time", "late", "accepted"], 1)
    )
    accepted_df = spark.read.parquet(f"{out_dir}/accepted").select(
        "event_id", "day", "organ"
    )
    assert to_multiset(accepted_df) == to_multiset(
        [(1, date(2025, 3, 1), "skin"), (5, date(2025, 3, 2), None)]
    )


def test_rollup_deduplicates_events_without_splitting_values(spark, events, out_dir):
    run_batches(
        events,
        out_dir,
        lambda: evidence.roll_up_evidence(events.stream, out_dir),
        [event(1, 7, 9, organ="a, c"), event(2, 8, None), event(3, None, 1)],
        [
            event(1, 7, 9, organ="a, c"),
            event(4, 7, 2, organ="a"),
            event(5, 7, 2, organ="b"),
        ],
    )
    rollup_df = evidence.rollup_table(spark, out_dir).read()
    assert to_multiset(
        rollup_df.select("rel_id", "n_evidence", "last_found_at", "organ")
    ) == to_multiset([(7, 3, timestamp_at(9), "a, a, c, b"), (8, 1, None, None)])


def test_late_event_updates_conflict_alert(spark, events, out_dir):
    run_batches(
        events,
        out_dir,
        lambda: evidence.alert_on_conflicts(events.stream, out_dir),
        [
            event(1, 7, 5, effect="Positive"),
            event(2, 7, 6, effect="negative"),
            event(3, 8, 1, effect="positive"),
        ],
        [event(4, 7, 2, effect=" NEGATIVE"), event(5, 8, None, effect="negative")],
    )
    assert to_multiset(evidence.alert_table(spark, out_dir).read()) == to_multiset(
        [(7, "negative", timestamp_at(2), 1, timestamp_at(5))]
    )


@pytest.mark.usefixtures("no_snapshot_is_shuffled")
def test_late_events_update_hourly_counts(spark, events, out_dir):
    relations_df = make_relations_df(
        spark, relation(7), relation(8, controltype=" binding")
    )
    run_batches(
        events,
        out_dir,
        lambda: evidence.start_hourly_counts(events.stream, relations_df, out_dir),
        [event(1, 7, 0), event(2, 7, 500), event(3, 7, None)],
        [
            event(1, 7, 0),
            event(4, 7, 0.9),
            event(5, 8, 0.5),
            event(6, None, 0),
            event(7, 99, 0),
        ],
    )
    assert to_multiset(
        evidence.get_hourly_counts_table(spark, out_dir).read()
    ) == to_multiset(
        [
            (timestamp_at(0), "BINDING", 3, 2),
            (timestamp_at(0), "_", 2, 1),
            (timestamp_at(500), "BINDING", 1, 1),
        ]
    )


def test_stale_changes_do_not_revert_updates_or_deletes(spark, entity_changes, out_dir):
    def make_change(change_id, hour, op, node_id, name=None):
        return change_id, timestamp_at(hour), timestamp_at(0), op, node_id, name, "drug"

    entities_df = make_entities_df(
        spark, *[(node_id, "old", "Drug") for node_id in (1, 1, 2, 3, 4, 4)]
    )
    run_batches(
        entity_changes,
        out_dir,
        lambda: nodes.upsert_nodes(entity_changes.stream, entities_df, out_dir),
        [make_change(1, 5, "update", 1, " new;er "), make_change(2, 5, "delete", 2)],
        [
            make_change(3, 4, "update", 1, "stale"),
            make_change(4, 4, "insert", 2, "stale"),
            make_change(5, 4, "update", 3),
        ],
    )
    expected = [(1, "new:er", "DRUG"), (4, "old", "DRUG"), (4, "old", "DRUG")]
    assert to_multiset(nodes.get_nodes_table(spark, out_dir).read()) == to_multiset(
        expected
    )


@pytest.mark.usefixtures("no_snapshot_is_shuffled")
def test_relations_wait_for_endpoints_and_late_events_update_readiness(
    spark, entity_changes, tmp_path, out_dir
):
    def make_change(record_id, hour, op="insert"):
        return {
            "change_id": hour,
            "changed_at": timestamp_at(0),
            "logged_at": timestamp_at(hour),
            "op": op,
            "id": record_id,
        }

    relation_changes = StreamInputDir(
        spark, tmp_path / "relations", schemas.RELATION_CHANGE_SCHEMA
    )
    inserts = [
        {**make_change(n, 5), **relation(n, 1, n), "change_id": n}
        for n in (1, 2, 3, 4, 5)
    ]
    relation_changes.deliver(*inserts, *inserts)
    entities_df = make_entities_df(spark, (1, None, None))
    run_batches(
        entity_changes,
        out_dir,
        lambda: waiting.release_when_ready(
            relation_changes.stream, entity_changes.stream, entities_df, out_dir
        ),
        [make_change(2, 9), make_change(3, 10), make_change(1, 11)],
        [
            make_change(2, 7),
            make_change(3, 4),
            make_change(4, 1, "delete"),
            make_change(5, 8),
        ],
    )
    status_df = waiting.get_inserted_relations_table(spark, out_dir).read()
    assert to_multiset(
        status_df.select("change_id", "ready_at", "status")
    ) == to_multiset(
        [
            (1, timestamp_at(5), "ready"),
            (2, timestamp_at(7), "waited"),
            (3, timestamp_at(5), "ready"),
            (4, None, "pending"),
            (5, timestamp_at(8), "waited"),
        ]
    )


def test_deduplicates_raw_edges_across_restarts(spark, tmp_path, out_dir):
    for family in schemas.EDGE_FAMILIES:
        (tmp_path / family).mkdir()
    # Synthetic records; those containing quotes are deliberately corrupt.
    files = {
        "a": b'1|"junk\r\n1|2|1|is-a|3\r\n',
        "b": b'1|2.0|1| is_a |3\n1|2|1|IS-A|3\n1|2|1|"a"b|3\n1|2|1|"is-a\n"|3\n',
    }
    for name, content in files.items():
        (tmp_path / "attribute" / name).write_bytes(content)
        for query in raw_edges.ingest_raw_edges(spark, str(tmp_path), out_dir):
            query.awaitTermination()
    edges_df = raw_edges.read_ingested_edges(spark, out_dir)
    assert to_multiset(edges_df.select("rel_id", "rel_type", "organ")) == to_multiset(
        [(1, "IS_A", "_")] * 2
    )
    assert to_multiset(
        spark.read.parquet(f"{out_dir}/quarantine").drop("file", "batch")
    ) == to_multiset(
        [
            ("attribute", 1, '1|"junk', "malformed"),
            ("attribute", 3, '1|2|1|"a"b|3', "malformed"),
        ]
    )


def test_edges_reflect_relation_evidence_and_node_changes(
    spark, events, entity_changes, tmp_path, out_dir
):
    def make_change(hour, op, **fields):
        return {
            "change_id": hour,
            "changed_at": timestamp_at(hour),
            "logged_at": timestamp_at(0),
            "op": op,
            **fields,
        }

    def make_node_change(hour, op, node_id):
        return make_change(hour, op, id=node_id, name="name", nodetype="Drug")

    def start_query():
        return graph.follow(
            source, relation_changes.stream, events.stream, entity_changes.stream
        )

    def collect_edges():
        return to_multiset(graph.edges().select("rel_id", "organ", "live"))

    source = Source(
        make_relations_df(spark, relation(1, 10, 20), relation(2, 10, 30)),
        make_evidence_df(spark, {"id": 1, "organ": "a, c"}, {"id": 2}),
        make_entities_df(
            spark, *[(node_id, "name", "Drug") for node_id in (10, 10, 20, 30)]
        ),
    )
    relation_changes = StreamInputDir(
        spark, tmp_path / "relations", schemas.RELATION_CHANGE_SCHEMA
    )
    graph = LiveGraph(spark, out_dir)
    relation_changes.deliver(make_change(5, "delete", id=2))
    events.deliver(event(1, 3, 1, organ="early"))
    entity_changes.deliver(make_node_change(5, "delete", 20))
    start_query().awaitTermination()
    assert collect_edges() == to_multiset([(1, "a, c", False)])

    late_update = make_change(4, "update", **relation(2, 10, 30))
    relation_changes.deliver(
        late_update, make_change(6, "insert", **relation(3, 10, 40))
    )
    entity_changes.deliver(
        make_node_change(7, "insert", 20), make_node_change(3, "delete", 20)
    )
    start_query().awaitTermination()
    delete_checkpoint_commit(out_dir, 1)
    start_query().awaitTermination()
    assert collect_edges() == to_multiset([(1, "a, c", True), (3, "early", False)])
