"""Individual build steps, exposed as queries over a folder of tables.

Use these to inspect each step's full output when debugging an incorrect edge or node.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from edgewright.functions import relations, text
from edgewright.operators import edges, profiling
from edgewright.operators.evidence import count_evidence, roll_up
from edgewright.operators.extracts import build_attribute_extract, build_node_extract
from edgewright.operators.nodes import node_table
from edgewright.operators.queries import clean_edge_families, clean_raw_records
from edgewright.operators.tables import (
    cast_columns,
    drop_incomplete,
    filter_equals,
    normalize_missing,
    strip_strings,
    union_by_name,
)
from edgewright.runtime.ordering import top_rows
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_lookup
from edgewright.schemas import EDGE_COLUMNS, NODE_COLUMNS, PROPERTIES, RAW_LAYOUTS
from edgewright.sources.delimited import parse_quoted
from edgewright.sources.tables import TableFolder


def relation_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each relation's `src` and `dst` from its key lists, using null where absent."""
    src = relations.array_endpoint("inkey")
    dst = relations.array_endpoint("outkey")
    return TableFolder(spark, data_dir).relations.select(
        "id", src.alias("src"), dst.alias("dst")
    )


def directed_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directed relations, including those without evidence."""
    return TableFolder(spark, data_dir).relations.filter(relations.is_directed())


def undirected_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undirected relations, including those without evidence."""
    return TableFolder(spark, data_dir).relations.filter(relations.is_undirected())


def attribute_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return directed attribute relations, including those without a type."""
    is_candidate = relations.is_attribute() & relations.is_directed()
    return TableFolder(spark, data_dir).relations.filter(is_candidate)


def complete_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted attribute relations that have no null fields."""
    return drop_incomplete(
        build_attribute_extract(TableFolder(spark, data_dir).relations)
    )


def attribute_types_for_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attribute relation's type and its sanitized form without hyphens."""
    attributes = build_attribute_extract(TableFolder(spark, data_dir).relations)
    return attributes.select(
        "rel_id", "rel_type", text.sanitize_rel_type("rel_type").alias("safe")
    )


def evidence_with_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each evidence row to its relation's type and stored reference count."""
    tables = TableFolder(spark, data_dir)
    relation_lookup = tables.relations.select("id", "controltype", "num_refs")
    return join_lookup(tables.evidence, relation_lookup, "id")


def cited_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each relation that has evidence, with its evidence row count."""
    tables = TableFolder(spark, data_dir)
    return tables.relations.join(count_evidence(tables.evidence), "id")


def rolled_up_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the twelve properties per cited id, including ids with no matching relation."""
    return roll_up(TableFolder(spark, data_dir).evidence)


def evidence_with_normalized_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the evidence with whitespace stripped and null tokens converted to null."""
    return normalize_missing(TableFolder(spark, data_dir).evidence)


def undirected_record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse well-formed undirected records, mapping fields to column names by position."""
    records = _parse_well_formed_records(TableFolder(spark, data_dir), "undirected")
    return records.select("record_id", *RAW_LAYOUTS["undirected"])


def directed_record_edge_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the edge columns of well-formed directed records as strings, omitting `id2`."""
    return _parse_well_formed_records(TableFolder(spark, data_dir), "directed").select(
        *EDGE_COLUMNS
    )


def key_list_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each well-formed undirected record's key list and the endpoints parsed from it."""
    src, dst = relations.split_endpoint_pair("inoutkey")
    records = _parse_well_formed_records(TableFolder(spark, data_dir), "undirected")
    return records.select("record_id", "inoutkey", src.alias("src"), dst.alias("dst"))


def attribute_record_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed attribute records' endpoints as strings and as ids (null if invalid)."""
    ids = [
        text.coerce_integer(endpoint).alias(f"{endpoint}_id")
        for endpoint in ("src", "dst")
    ]
    records = _parse_well_formed_records(TableFolder(spark, data_dir), "attribute")
    return records.select("record_id", "src", "dst", *ids)


def directed_record_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cast the ids and counts of the directed records that pass validation."""
    tables = TableFolder(spark, data_dir)
    rejected = clean_raw_records(tables, "directed").rejected
    accepted = _parse_well_formed_records(tables, "directed").join(
        rejected, "record_id", "anti"
    )
    types = {"rel_id": "bigint", "src": "bigint", "dst": "bigint", "ref_count": "int"}
    digit_columns = [text.extract_integer_digits(name).alias(name) for name in types]
    return cast_columns(
        accepted.select("record_id", *digit_columns).replace("", None), types
    )


def combined_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three cleaned edge families, filling missing columns with null."""
    return union_by_name(clean_edge_families(TableFolder(spark, data_dir)).values())


def filled_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the combined edges with defaults, keeping duplicates."""
    return edges.fill_defaults(combined_edges(spark, data_dir))


def deduplicated_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the filled edges, leaving their types in the original case."""
    return filled_edges(spark, data_dir).distinct()


def edges_with_value(
    spark: SparkSession,
    data_dir: str,
    column: str = "ref_count",
    value: object = 0,
    negate: bool = False,
) -> DataFrame:
    """Return the final edges where `column` equals `value`; `negate` inverts the filter."""
    tables = TableFolder(spark, data_dir)
    properties = [column] if column in PROPERTIES else []
    projected_edges = edges.build_projected_edges(
        tables.relations, tables.evidence, properties
    )
    return filter_equals(projected_edges, column, value, negate)


def loadable_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final edges whose endpoints are both exported nodes."""
    tables = TableFolder(spark, data_dir)
    final_edges = materialize(edges.build_edge_table(tables.relations, tables.evidence))
    return edges.drop_dangling(
        final_edges, build_node_extract(tables.entities)
    ).accepted


def edge_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the row count, types and non-null counts of edges merged from the raw extracts."""
    families = clean_edge_families(TableFolder(spark, data_dir))
    return profiling.profile_table(edges.merge_edges(families.values()))


def rolled_up_missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each property, count the cited ids that have no value for it."""
    return profiling.null_counts(rolled_up_evidence(spark, data_dir))


def stripped_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip leading and trailing whitespace from entity names and types."""
    return strip_strings(TableFolder(spark, data_dir).entities)


def labels_for_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's type and the label derived from it."""
    label = text.upper_label("nodetype").alias("label")
    return TableFolder(spark, data_dir).entities.select("id", "nodetype", label)


def names_for_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's name and its sanitized form without semicolons."""
    sanitized_name = text.sanitize_name("name").alias("safe")
    return TableFolder(spark, data_dir).entities.select("id", "name", sanitized_name)


def names_containing(
    spark: SparkSession, data_dir: str, needle: str = ";;"
) -> DataFrame:
    """Return the entities whose name contains the substring `needle`."""
    return TableFolder(spark, data_dir).entities.filter(col("name").contains(needle))


def name_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final nodes with their name length in code points."""
    nodes = node_table(TableFolder(spark, data_dir).entities)
    return nodes.withColumn("name_length", length("name"))


def node_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the final nodes per label, ranked by descending frequency."""
    return profiling.value_counts(
        node_table(TableFolder(spark, data_dir).entities), "label"
    )


def longest_directed_records(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the `k` longest directed records, for sizing an importer's buffer."""
    records = TableFolder(spark, data_dir).raw_records("directed")
    return profiling.longest_values(records, "record", k, ties=["record_id"])


def node_table_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the first `n` rows of the final node table in deterministic order."""
    return top_rows(node_table(TableFolder(spark, data_dir).entities), NODE_COLUMNS, n)


def _parse_well_formed_records(tables: TableFolder, dataset: str) -> DataFrame:
    records = parse_quoted(tables.raw_records(dataset), RAW_LAYOUTS[dataset])
    return records.filter(~col("malformed"))
