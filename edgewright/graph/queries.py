"""Entry points for running the graph analyses on a directory of tables."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from edgewright.functions.relations import is_attribute
from edgewright.graph import (
    cohesion,
    components,
    drugs,
    hierarchy,
    paths,
    ranking,
    summaries,
)
from edgewright.graph.betweenness import betweenness
from edgewright.graph.communities import detect_communities
from edgewright.graph.enrichment import process_enrichment
from edgewright.graph.links import (
    as_arcs,
    symmetrize,
    directed_relations,
    relations_to_links,
)
from edgewright.graph.reach import neighbourhood_sizes
from edgewright.graph.similarity import similar_sets
from edgewright.operators.edges import build_projected_edges
from edgewright.operators.nodes import get_ids_with_label, node_table
from edgewright.operators.tables import empty_table
from edgewright.runtime.scratch import keeps_only_result, materialize
from edgewright.sources.tables import TableFolder


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degrees of every entity to identify hubs and isolated nodes."""
    tables = TableFolder(spark, data_dir)
    return summaries.degree_table(tables.relations, tables.entities)


def top_partners_per_node(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each node's top `k` neighbours by evidence count."""
    tables = TableFolder(spark, data_dir)
    return summaries.top_partners(tables.relations, tables.evidence, k)


def collapse_parallel_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse relations with the same type and endpoints into one weighted edge."""
    return summaries.collapse_parallel(TableFolder(spark, data_dir).relations)


def label_type_metagraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loaded graph's schema as edge counts by type and endpoint labels."""
    tables = TableFolder(spark, data_dir)
    edges = build_projected_edges(tables.relations, tables.evidence)
    return summaries.metagraph(edges, node_table(tables.entities))


def clinical_trial_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trial counts and highest trial phase for each directed node pair."""
    tables = TableFolder(spark, data_dir)
    return drugs.trial_summary(tables.relations, tables.evidence)


@keeps_only_result
def drug_repurposing_candidates(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return each drug's top `k` diseases connected through proteins but not directly related."""
    tables = TableFolder(spark, data_dir)
    arcs = as_arcs(directed_relations(tables.relations))
    return drugs.repurposing_candidates(arcs, tables.entities, k)


@keeps_only_result
def shared_target_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of drugs with similar target sets."""
    tables = TableFolder(spark, data_dir)
    arcs = as_arcs(directed_relations(tables.relations))
    return drugs.drugs_sharing_targets(arcs, tables.entities)


@keeps_only_result
def disease_process_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test which cell processes share more proteins with a disease than expected by chance."""
    tables = TableFolder(spark, data_dir)
    return process_enrichment(relations_to_links(tables.relations), tables.entities)


@keeps_only_result
def approx_similar_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find node pairs with at least five neighbours each and a Jaccard similarity of at least 0.5.

    Such nodes are likely duplicates or analogues. The search is exact, with no false negatives.
    """
    neighbours = symmetrize(
        relations_to_links(TableFolder(spark, data_dir).relations)
    ).toDF("id", "item")
    return similar_sets(neighbours, Fraction(1, 2), min_size=5).drop("n_shared")


@keeps_only_result
def triangle_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's triangle count and local clustering coefficient."""
    return cohesion.triangle_counts(
        relations_to_links(TableFolder(spark, data_dir).relations)
    )


@keeps_only_result
def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each node's core number in the k-core decomposition."""
    return cohesion.core_numbers(
        relations_to_links(TableFolder(spark, data_dir).relations)
    )


@keeps_only_result
def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components, revealing subgraphs disconnected from the main component."""
    tables = TableFolder(spark, data_dir)
    return components.connected_components(
        relations_to_links(tables.relations), tables.entities
    )


@keeps_only_result
def feedback_loop_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regulatory feedback loops as strongly connected components."""
    effects = TableFolder(spark, data_dir).relations.filter(~is_attribute())
    return components.strong_components(as_arcs(directed_relations(effects)))


@keeps_only_result
def graph_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely linked nodes."""
    return detect_communities(
        relations_to_links(TableFolder(spark, data_dir).relations)
    )


@keeps_only_result
def node_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The importance of every node in the relation graph."""
    return ranking.pagerank(
        ranking.random_walk_arcs(TableFolder(spark, data_dir).relations)
    )


@keeps_only_result
def disease_network_propagation(
    spark: SparkSession, data_dir: str, disease_id: int | None = None
) -> DataFrame:
    """Score every linked node by personalized PageRank from one disease.

    `disease_id` defaults to the disease with the highest degree.
    """
    tables = TableFolder(spark, data_dir)
    links = materialize(relations_to_links(tables.relations))
    if disease_id is None:
        disease_id = ranking.find_highest_degree_node(
            links, get_ids_with_label(tables.entities, "Disease")
        )
    if disease_id is None:
        return empty_table(spark, "id bigint, disease_id bigint, score double")
    scores = ranking.personalized_pagerank(links, disease_id)
    return scores.select(
        "id", lit(disease_id).cast("bigint").alias("disease_id"), "score"
    )


@keeps_only_result
def nearest_disease_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's nearest disease and its distance in hops."""
    tables = TableFolder(spark, data_dir)
    diseases = get_ids_with_label(tables.entities, "Disease")
    nearest = paths.find_nearest_origin(relations_to_links(tables.relations), diseases)
    return nearest.withColumnRenamed("origin", "disease_id")


@keeps_only_result
def best_supported_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each node's shortest directed path from any drug, weighted by inverse evidence count."""
    tables = TableFolder(spark, data_dir)
    arcs = paths.evidence_weighted_arcs(tables.relations, tables.evidence)
    return paths.weighted_shortest_paths(
        arcs, get_ids_with_label(tables.entities, "Drug")
    )


@keeps_only_result
def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of the is-a, part-of and member-of relations."""
    return hierarchy.ancestors(
        hierarchy.parent_arcs(TableFolder(spark, data_dir).relations)
    )


@keeps_only_result
def hierarchy_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find child-to-parent arcs that lie on a cycle. A valid hierarchy has none."""
    arcs = hierarchy.parent_arcs(TableFolder(spark, data_dir).relations)
    return hierarchy.cyclic_arcs(arcs).toDF("child_id", "parent_id", "cycle_length")


@keeps_only_result
def hierarchy_evidence_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up relation and evidence counts to each hierarchy category without double counting."""
    tables = TableFolder(spark, data_dir)
    return hierarchy.roll_up_totals(tables.relations, tables.evidence)


@keeps_only_result
def approx_three_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of nodes within two and three hops of each node."""
    return neighbourhood_sizes(
        relations_to_links(TableFolder(spark, data_dir).relations), max_hops=3
    )


@keeps_only_result
def approx_betweenness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate betweenness centrality, the fraction of shortest paths through each node."""
    return betweenness(relations_to_links(TableFolder(spark, data_dir).relations))
