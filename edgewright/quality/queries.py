"""Entry points for running data quality audits and reports on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from edgewright.functions.text import upper_label
from edgewright.operators import profiling
from edgewright.operators.changes import is_delete
from edgewright.operators.edges import (
    drop_dangling,
    build_projected_edges,
    preview_edges,
)
from edgewright.operators.extracts import build_node_extract
from edgewright.operators.nodes import node_table
from edgewright.operators.queries import clean_edge_families
from edgewright.operators.tables import (
    strip_strings,
    union_by_name,
    union_with_source_label,
)
from edgewright.quality import edges, evidence, nodes, relations
from edgewright.quality.same_names import merge_same_names
from edgewright.quality.similar_names import find_one_edit_pairs
from edgewright.quality.stray_quotes import find_stray_quote_spans
from edgewright.runtime.scratch import scratch_folder
from edgewright.sources.tables import TableFolder


def source_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row counts, column types and completeness of the three source tables."""
    source = TableFolder(spark, data_dir).source
    profiles = {
        "kg_control": profiling.profile_table(source.relations),
        "kg_reference": profiling.profile_table(source.evidence),
        "kg_node": profiling.profile_table(source.entities),
    }
    return union_with_source_label(profiles, "table_name")


def relation_fate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which edge each source relation produces, or why it is dropped."""
    tables = TableFolder(spark, data_dir)
    return relations.classify_relation_outcomes(tables.relations, tables.evidence)


def evidence_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each relation's stored and actual evidence counts, and report orphaned evidence."""
    tables = TableFolder(spark, data_dir)
    return relations.reconcile_counts(tables.relations, tables.evidence)


def expand_multi_endpoint_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each relation into all its node pairs to show those lost by keeping the first."""
    return relations.explode_participant_pairs(TableFolder(spark, data_dir).relations)


def approx_evidence_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the evidence count per relation, grouped by relation type."""
    tables = TableFolder(spark, data_dir)
    return relations.evidence_quantiles(tables.relations, tables.evidence)


def curation_review_sample(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Draw a reproducible random sample of `k` relations with evidence per type, for curators."""
    tables = TableFolder(spark, data_dir)
    return relations.sample_per_type(tables.relations, tables.evidence, k)


def property_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of evidence terms, which aggregation treats as distinct values."""
    return evidence.find_spelling_variants(TableFolder(spark, data_dir).evidence)


def conflicting_effect_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node pairs whose evidence reports both a positive and a negative effect."""
    tables = TableFolder(spark, data_dir)
    return evidence.find_conflicting_effects(tables.relations, tables.evidence)


def approx_distinct_property_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values of each property per relation type."""
    tables = TableFolder(spark, data_dir)
    return evidence.estimate_distinct_values_per_type(tables.relations, tables.evidence)


def edge_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edges per type in each cleaned family and in the merged table."""
    return edges.count_types_by_stage(clean_edge_families(TableFolder(spark, data_dir)))


def edge_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the cleaned edges, before defaults are applied."""
    families = clean_edge_families(TableFolder(spark, data_dir))
    return profiling.null_counts(union_by_name(families.values()))


def duplicate_edge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report edge counts per relation before and after deduplication, and how many are distinct."""
    return edges.count_duplicates(
        clean_edge_families(TableFolder(spark, data_dir)).values()
    )


def organ_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count final edges per aggregated organ value, ranked by frequency."""
    tables = TableFolder(spark, data_dir)
    projected_edges = build_projected_edges(
        tables.relations, tables.evidence, ["organ"]
    )
    return profiling.value_counts(projected_edges, "organ", "n_edges")


def zero_count_edge_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the edge types that have edges with an evidence count of zero."""
    tables = TableFolder(spark, data_dir)
    return edges.find_zero_count_types(
        build_projected_edges(tables.relations, tables.evidence)
    )


def dangling_edge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the dangling edges that an importer would skip, and which endpoint is missing."""
    tables = TableFolder(spark, data_dir)
    projected_edges = build_projected_edges(tables.relations, tables.evidence).drop(
        "ref_count"
    )
    return drop_dangling(projected_edges, build_node_extract(tables.entities)).rejected


def missing_node_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each missing node with its dangling edge count and the reason it is missing."""
    tables = TableFolder(spark, data_dir)
    return edges.find_missing_nodes(
        build_projected_edges(tables.relations, tables.evidence), tables.entities
    )


def edge_table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first `n` rows of the final edge table in a deterministic order."""
    tables = TableFolder(spark, data_dir)
    return preview_edges(tables.relations, tables.evidence, n)


def node_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the entities marked for deletion, and count the relations that reference each."""
    tables = TableFolder(spark, data_dir)
    deletes = tables.entity_changes.filter(is_delete())
    return nodes.look_up_nodes(deletes, tables.entities, tables.relations)


def names_with_semicolons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node names that contain semicolons, with their sanitized export names."""
    return nodes.find_semicolon_names(
        build_node_extract(TableFolder(spark, data_dir).entities)
    )


def longest_node_names(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the `k` longest node names, to help detect records embedded in a name."""
    node_extract = build_node_extract(TableFolder(spark, data_dir).entities)
    normalized = strip_strings(node_extract, ["name"]).withColumn(
        "label", upper_label("label")
    )
    return profiling.longest_values(normalized, "name", k, ties=["id", "name", "label"])


def node_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate node ids in the export, which a bulk import rejects."""
    return nodes.find_id_conflicts(node_table(TableFolder(spark, data_dir).entities))


def similar_node_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of node names with the same label and an edit distance of one."""
    return find_one_edit_pairs(
        build_node_extract(TableFolder(spark, data_dir).entities)
    )


def merge_same_name_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge node ids that refer to the same entity, and remap relations to the canonical id."""
    tables = TableFolder(spark, data_dir)
    return merge_same_names(
        tables.entities, tables.relations, scratch_folder(spark, "merged")
    )


def stray_quote_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line ranges in unquoted node files that a quote-aware parser would read as one field."""
    return find_stray_quote_spans(TableFolder(spark, data_dir).node_dump_lines)
