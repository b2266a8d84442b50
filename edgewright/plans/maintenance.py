"""Incrementally update stored tables from change feeds, at a cost proportional to the feed size.

Tables track each row's latest change, including deletes, so batches can be replayed or arrive out
of order. Tables are bucketed by id, so only the batch is shuffled, never the stored rows.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from edgewright.operators import summaries
from edgewright.operators.changes import (
    as_initial_changes,
    compare_edges,
    describe_differences,
    is_delete,
    get_latest_changes,
)
from edgewright.operators.tables import union_by_name
from edgewright.runtime.jobs import run_concurrently
from edgewright.runtime.scratch import (
    materialize,
    save_table,
    scratch_scope,
    stored_for_now,
)
from edgewright.runtime.skew import prefilter_by_keys
from edgewright.schemas import RELATION_COLUMNS
from edgewright.sources.keyed_table import KeyedTable


def open_relation_table(relations: DataFrame, path: str) -> KeyedTable:
    """Open the table of each relation's latest change, created from `relations` on first use."""
    table = KeyedTable(relations.sparkSession, path, "id", bucketed=True)
    table.create(as_initial_changes(relations))
    return table


def merge_with_stored_changes(
    table: KeyedTable, changes: DataFrame, before: int | None = None
) -> DataFrame:
    """Return the latest change for each id in the batch, across both the batch and the table."""
    batch = materialize(get_latest_changes(changes.select(*table.schema.names)))
    return get_latest_changes(batch.unionByName(table.rows_of(batch, before)))


@scratch_scope()
def merge_relation_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Upsert a batch of changes, ignoring any that are older than the stored change."""
    table.merge(merge_with_stored_changes(table, changes))


def read_current_relations(table: KeyedTable) -> DataFrame:
    """Read the relations that are not deleted, each with its latest `change_id`."""
    return table.read().filter(~is_delete()).select(*RELATION_COLUMNS, "change_id")


class EdgeStore:
    """A stored edge table and the relation summaries used to refresh it incrementally.

    Concatenated properties cannot be split back into values, so the summaries keep them as sets.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.summaries = KeyedTable(spark, f"{base_dir}/summaries", "id", bucketed=True)
        self.edges = KeyedTable(spark, f"{base_dir}/edges", "rel_id", bucketed=True)

    def create(self, relations: DataFrame, evidence: DataFrame) -> None:
        """Build both tables in full if they do not exist. Refreshes do not need the source."""
        self.summaries.create(summaries.summarize_source(relations, evidence))
        self.edges.create(summaries.edges_from(self.summaries.read()))

    @scratch_scope()
    def refresh(self, changes: DataFrame, new_evidence: DataFrame) -> None:
        """Rebuild edges only for the relations in either feed. This is idempotent."""
        updated = self.updated_summaries(changes, new_evidence)
        run_concurrently(
            updated.sparkSession,
            partial(self.summaries.merge, updated),
            partial(self.replace_edges, updated, summaries.edges_from(updated)),
        )

    def updated_summaries(
        self, changes: DataFrame, new_evidence: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Return the summaries of the affected relations with both feeds applied."""
        feed_summaries = materialize(summaries.summarize_feeds(changes, new_evidence))
        stored_summaries = self.summaries.rows_of(feed_summaries, before)
        return materialize(
            summaries.update_summaries(stored_summaries, feed_summaries).drop("old")
        )

    def replace_edges(
        self, ids: DataFrame, edges: DataFrame, version: int | None = None
    ) -> None:
        """Replace all stored edges of the relations in `ids` with `edges`."""
        updates = union_by_name([edges, ids.selectExpr("id AS rel_id")])
        self.edges.merge(updates, removal=col("src").isNull(), version=version)


def export_release_difference(
    relations: DataFrame,
    evidence: DataFrame,
    changes: DataFrame,
    new_evidence: DataFrame,
    out_dir: str,
) -> DataFrame:
    """Write `edges_to_delete` and `edges_to_add`, and return a diff summary per changed relation.

    Relations absent from both feeds cannot differ, so neither release is built for them.
    """
    with stored_for_now(
        summaries.summarize_feeds(changes, new_evidence)
    ) as feed_summaries:
        affected_ids = feed_summaries.select("id")
        base = summaries.summarize_source(
            prefilter_by_keys(relations, affected_ids),
            prefilter_by_keys(evidence, affected_ids),
        )
        with stored_for_now(
            summaries.update_summaries(base, feed_summaries)
        ) as updated:
            releases = map(summaries.edges_from, (updated.select("old.*"), updated))
            differences = materialize(compare_edges(*releases))
    old_edges = differences.select(inline("old"))
    new_edges = differences.select(inline("new"))
    run_concurrently(
        differences.sparkSession,
        partial(
            save_table, old_edges.exceptAll(new_edges), f"{out_dir}/edges_to_delete"
        ),
        partial(save_table, new_edges.exceptAll(old_edges), f"{out_dir}/edges_to_add"),
    )
    return describe_differences(differences)
