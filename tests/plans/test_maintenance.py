from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from edgewright.operators.edges import build_edge_table
from edgewright.plain_sql import plain_sql
from edgewright.plans import maintenance
from tests.support import assert_tables_equal, to_multiset, run_sql


def select_batch(feed, key: str, batch_id: int):
    """Return one of three hash-partitioned batches, each spanning the feed's full time range."""
    return feed.filter(pmod(F.hash(key), 3) == batch_id)


def test_merging_change_batches_is_order_independent_and_idempotent(awkward, tmp_path):
    relation_table = maintenance.open_relation_table(awkward.relations, str(tmp_path))
    for batch_id in (2, 0, 1, 0):
        changes = select_batch(awkward.relation_changes, "change_id", batch_id)
        maintenance.merge_relation_changes(relation_table, changes)
    expected = run_sql(plain_sql("upsert_relations"), awkward.path)
    assert_tables_equal(
        maintenance.read_current_relations(relation_table).toArrow(), expected
    )


def test_out_of_order_refreshes_match_full_build_without_shuffling_stored_tables(
    spark, awkward, configure, writes, tmp_path
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = maintenance.EdgeStore(spark, f"{tmp_path}/it's stored")
    store.create(awkward.relations, awkward.evidence)
    for batch_id in (2, 0, 1):
        changes = select_batch(awkward.relation_changes, "change_id", batch_id)
        store.refresh(
            changes, select_batch(awkward.evidence_feed, "event_id", batch_id)
        )
    expected = run_sql(plain_sql("refresh_edge_table"), awkward.path)
    assert_tables_equal(store.edges.read().toArrow(), expected)
    shuffled_paths = [path for paths in writes for path in paths]
    assert shuffled_paths and not any(
        "snapshot" in path or "kg_" in path for path in shuffled_paths
    )
    assert spark.catalog.listTables() == []


def test_applying_release_diff_matches_refreshed_table(
    spark, awkward, as_at_scale, tmp_path
):
    source_tables = awkward.relations, awkward.evidence
    feeds = awkward.relation_changes, awkward.evidence_feed
    maintenance.export_release_difference(*source_tables, *feeds, str(tmp_path))
    deleted = to_multiset(spark.read.parquet(f"{tmp_path}/edges_to_delete"))
    added = to_multiset(spark.read.parquet(f"{tmp_path}/edges_to_add"))
    expected = (
        to_multiset(build_edge_table(awkward.relations, awkward.evidence))
        - deleted
        + added
    )
    assert deleted and added and not deleted & added

    store = maintenance.EdgeStore(spark, str(tmp_path))
    store.create(awkward.relations, awkward.evidence)
    for _ in range(2):
        store.refresh(*feeds)
        assert to_multiset(store.edges.read()) == expected
    written_ids = spark.read.parquet(f"{tmp_path}/edges/00000001-changes").select(
        "rel_id"
    )
    affected_ids = awkward.relation_changes.select("id").union(
        awkward.evidence_feed.select("id")
    )
    assert set(to_multiset(written_ids)) <= set(to_multiset(affected_ids))
