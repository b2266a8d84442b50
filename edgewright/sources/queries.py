"""Round-trip queries for each file format, run against a directory of input tables.

Use them to verify that a format is lossless on a new file system or Spark version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from edgewright.operators.edges import build_edge_table
from edgewright.operators.extracts import build_attribute_extract
from edgewright.operators.nodes import node_table
from edgewright.runtime.scratch import scratch_folder
from edgewright.schemas import RAW_LAYOUTS
from edgewright.sources import delimited
from edgewright.sources.extract_files import (
    Extract,
    select_dataset_fields,
    scan_extracts,
)
from edgewright.sources.import_files import EDGE_FILE, NODE_FILE
from edgewright.sources.stages import StageStore
from edgewright.sources.tables import TableFolder


def relations_as_quoted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the relations, including key arrays, as a quoted extract and return its records."""
    relations_df = TableFolder(spark, data_dir).relations
    path = scratch_folder(spark, "relations")
    delimited.write_quoted(relations_df, path)
    return delimited.read_quoted_records(spark, path, relations_df.columns)


def directed_file_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and scan the directed extract, returning its well-formed records parsed by position."""
    path = scratch_folder(spark, "directed")
    fields = RAW_LAYOUTS["directed"]
    raw_df = TableFolder(spark, data_dir).raw_records("directed")
    delimited.land_quoted_records(raw_df, path, len(fields))
    scanned_df = scan_extracts(spark, {"directed": Extract(path, fields)})
    return (
        select_dataset_fields(scanned_df, "directed", fields)
        .filter("NOT malformed")
        .select(*fields)
    )


def attributes_plain_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the attribute extract without quoting, and read its well-formed lines back."""
    attributes_df = build_attribute_extract(TableFolder(spark, data_dir).relations)
    path = scratch_folder(spark, "attribute")
    delimited.write_lines(delimited.to_plain_records(attributes_df), path)
    parsed_df = delimited.parse_plain(
        delimited.read_lines(spark, path), attributes_df.columns
    )
    return parsed_df.filter(~col("malformed")).select(*attributes_df.columns)


def relations_stage_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the relations as a stage and reload them, preserving types, nulls and empty arrays."""
    store = StageStore(spark, scratch_folder(spark, "stages"))
    store.save("relations", data_dir, TableFolder(spark, data_dir).relations)
    return store.load("relations", data_dir).rows


def nodes_import_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the nodes with inline headers, and read them back using the header file."""
    out_dir = scratch_folder(spark, "import")
    NODE_FILE.write(
        node_table(TableFolder(spark, data_dir).entities), out_dir, inline_header=True
    )
    return NODE_FILE.read(spark, out_dir, inline_header=True)


def edges_import_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the edge table as headerless import files, and read it back using the header file."""
    tables = TableFolder(spark, data_dir)
    out_dir = scratch_folder(spark, "import")
    EDGE_FILE.write(build_edge_table(tables.relations, tables.evidence), out_dir)
    return EDGE_FILE.read(spark, out_dir)
