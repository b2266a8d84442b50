"""Incrementally maintain the full loadable graph from the relation, evidence and entity feeds.

An edge is `live` while both endpoints exist in the node table. Each micro-batch recomputes the
edges of the relations it references and of the nodes it adds or removes. Every table is read as of
the version before the batch, so replaying a batch after a failure is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from edgewright.functions.relations import endpoints
from edgewright.graph.links import explode_endpoints
from edgewright.operators.edges import mark_dangling
from edgewright.operators.nodes import node_table
from edgewright.operators.summaries import edges_from, summarize_source
from edgewright.operators.tables import union_with_source_label
from edgewright.plans.maintenance import EdgeStore, merge_with_stored_changes
from edgewright.runtime.jobs import run_concurrently
from edgewright.runtime.scratch import materialize
from edgewright.runtime.sizing import hint_hash_join
from edgewright.runtime.skew import join_lookup
from edgewright.schemas import EDGE_COLUMNS, ENTITY_CHANGE_SCHEMA
from edgewright.sources.keyed_table import KeyedTable
from edgewright.sources.tables import Source
from edgewright.streaming.nodes import is_delete_or_incomplete, merge_nodes
from edgewright.streaming.runner import start_merge_stream

_ENDPOINT_COLUMNS = ("rel_id", "src", "dst")


class LiveGraph:
    """Persisted graph tables that are updated incrementally from streaming feeds."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._store = EdgeStore(spark, folder)
        self._nodes = KeyedTable(spark, f"{folder}/nodes", "id", bucketed=True)
        self._node_changes = KeyedTable(
            spark, f"{folder}/node_changes", "id", bucketed=True
        )

    def nodes(self) -> DataFrame:
        """Return the final node table."""
        return self._nodes.read()

    def edges(self) -> DataFrame:
        """Return the final edge table, including the `live` flag."""
        return self._store.edges.read()

    def follow(
        self,
        source: Source,
        relation_changes: DataFrame,
        evidence: DataFrame,
        entity_changes: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Bootstrap the graph from `source` if it does not exist, then apply the three streams."""
        if not self._store.edges.exists():
            self._create(source)
        feeds = {
            "relations": relation_changes,
            "evidence": evidence,
            "entities": entity_changes,
        }
        return start_merge_stream(
            union_with_source_label(feeds, "feed"), self._apply, self._folder, interval
        )

    def _create(self, source: Source) -> None:
        initial_summaries = summarize_source(source.relations, source.evidence)
        run_concurrently(
            initial_summaries.sparkSession,
            partial(self._store.summaries.create, initial_summaries),
            partial(self._nodes.create, node_table(source.entities)),
            partial(self._node_changes.create_empty, ENTITY_CHANGE_SCHEMA),
        )
        summaries = self._store.summaries.read()
        edge_endpoints = (
            summaries.select("id", "latest.*")
            .select("id", *endpoints())
            .toDF(*_ENDPOINT_COLUMNS)
            .dropna()
        )
        self._store.edges.create(
            _with_live_flag(edges_from(summaries), edge_endpoints, self.nodes())
        )

    def _apply(self, batch: DataFrame, version: int) -> None:
        incident_edges, updated_summaries = run_concurrently(
            batch.sparkSession,
            partial(self._update_nodes, batch.filter("feed = 'entities'"), version),
            partial(self._update_summaries, batch, version),
        )
        updated_rel_ids = updated_summaries.selectExpr("id AS rel_id")
        edges_to_recheck = incident_edges.join(
            hint_hash_join(updated_rel_ids), "rel_id", "anti"
        ).drop("live")
        edges = materialize(edges_from(updated_summaries).unionByName(edges_to_recheck))
        flagged_edges = _with_live_flag(
            edges,
            edges.select(*_ENDPOINT_COLUMNS),
            self._nodes.rows_of(explode_endpoints(edges)),
        )
        self._store.replace_edges(updated_summaries, flagged_edges, version)

    def _update_nodes(self, changes: DataFrame, version: int) -> DataFrame:
        """Apply entity changes and return the stored edges incident to added or removed nodes."""
        latest_changes = materialize(
            merge_with_stored_changes(self._node_changes, changes, before=version)
        )
        self._node_changes.merge(latest_changes, version=version)
        merge_nodes(self._nodes, latest_changes, version)
        previous_nodes = self._nodes.rows_of(latest_changes, before=version).selectExpr(
            "id", "true AS existed"
        )
        joined = latest_changes.join(previous_nodes.distinct(), "id", "left")
        added_or_removed_ids = materialize(
            joined.filter(is_delete_or_incomplete() != isnull("existed")).select("id")
        )
        edges = self._store.edges.read(before=version)
        edges_by_endpoint = edges.select(
            "rel_id", explode(array("src", "dst")).alias("id")
        )
        affected_rel_ids = materialize(
            join_lookup(
                edges_by_endpoint, hint_hash_join(added_or_removed_ids), "id", "semi"
            ).select("rel_id")
        )
        return self._store.edges.rows_of(affected_rel_ids, before=version)

    def _update_summaries(self, batch: DataFrame, version: int) -> DataFrame:
        """Apply relation changes and evidence, and return the affected relations' new summaries."""
        changes = batch.filter("feed = 'relations'")
        evidence = batch.filter("feed = 'evidence'")
        updated_summaries = self._store.updated_summaries(
            changes, evidence, before=version
        )
        self._store.summaries.merge(updated_summaries, version=version)
        return updated_summaries


def _with_live_flag(
    edges: DataFrame, edge_endpoints: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Add `live`, joining only `edge_endpoints` to the nodes to avoid shuffling edge properties."""
    dangling_rel_ids = (
        mark_dangling(edge_endpoints, nodes)
        .filter("reason IS NOT NULL")
        .select("rel_id")
        .distinct()
    )
    dangling_flags = materialize(dangling_rel_ids).withColumn("withdrawn", lit(True))
    flagged_edges = edges.join(hint_hash_join(dangling_flags), "rel_id", "left")
    return flagged_edges.select(*EDGE_COLUMNS, isnull("withdrawn").alias("live"))
