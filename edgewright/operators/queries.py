"""Read-only queries that return the extracts as DataFrames from a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from edgewright.functions.relations import is_directed, is_undirected
from edgewright.operators import extracts
from edgewright.operators.cleaning import CLEANERS
from edgewright.operators.evidence import join_evidence
from edgewright.operators.nodes import extract_embedded_records
from edgewright.operators.tables import ValidationResult
from edgewright.schemas import EDGE_FAMILIES, RAW_LAYOUTS, UNDIRECTED_PROPERTIES
from edgewright.sources.delimited import parse_quoted
from edgewright.sources.tables import TableFolder


def clean_raw_records(tables: TableFolder, dataset: str) -> ValidationResult:
    """Parse and clean one table of raw records."""
    return CLEANERS[dataset](
        parse_quoted(tables.raw_records(dataset), RAW_LAYOUTS[dataset])
    )


def clean_edge_families(tables: TableFolder) -> dict[str, DataFrame]:
    """Clean the three raw edge tables and return the accepted edges, keyed by family."""
    return {
        family: clean_raw_records(tables, family).accepted for family in EDGE_FAMILIES
    }


def extract_directed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract directed relations with their evidence aggregated into twelve properties."""
    tables = TableFolder(spark, data_dir)
    relations = tables.relations.filter(is_directed())
    return extracts.build_directed_extract(join_evidence(relations, tables.evidence))


def extract_undirected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract undirected relations with their key lists and ten aggregated properties."""
    tables = TableFolder(spark, data_dir)
    relations = tables.relations.filter(is_undirected())
    cited_relations = join_evidence(relations, tables.evidence, UNDIRECTED_PROPERTIES)
    return extracts.build_undirected_extract(cited_relations)


def extract_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract attribute relations such as is-a and part-of, which do not require evidence."""
    return extracts.build_attribute_extract(TableFolder(spark, data_dir).relations)


def extract_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract entities with a non-null id, name and type."""
    return extracts.build_node_extract(TableFolder(spark, data_dir).entities)


def explode_embedded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records embedded in corrupted names, for inspection before repair."""
    return extract_embedded_records(TableFolder(spark, data_dir).entities).drop("line")
