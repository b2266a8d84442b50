"""Entry points for the extraction, preparation and maintenance jobs.

Each job takes a Spark session and a directory of input tables. Output goes to `out_dir`, which
defaults to a new directory under the session's checkpoint directory.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgewright.operators import cleaning, edges
from edgewright.operators.changes import build_entity_history
from edgewright.operators.extracts import build_node_extract
from edgewright.operators.nodes import node_table, deduplicate_nodes, repair_nodes
from edgewright.operators.queries import clean_edge_families, clean_raw_records
from edgewright.operators.tables import union_with_source_label
from edgewright.plans import building, exports, extraction, loading, maintenance
from edgewright.plans.preparation import prepare, quarantine, save_validated
from edgewright.runtime.jobs import run_concurrently
from edgewright.runtime.scratch import save_table, scratch_folder, scratch_scope
from edgewright.schemas import NODE_COLUMNS, RAW_LAYOUTS
from edgewright.sources import delimited
from edgewright.sources.import_files import EDGE_FILE, NODE_FILE
from edgewright.sources.tables import TableFolder


def land_raw_extracts(tables: TableFolder, out_dir: str) -> str:
    """Write the four tables of raw records as extract files, and return their directory.

    Records that cannot be written are quarantined under `out_dir` as the `unwritten` dataset.
    """
    raw_dir = scratch_folder(tables.spark, "raw")

    def write_extract(dataset: str) -> tuple[str, DataFrame]:
        records = tables.raw_records(dataset)
        n_fields = len(RAW_LAYOUTS[dataset])
        return dataset, delimited.land_quoted_records(
            records, f"{raw_dir}/{dataset}", n_fields
        )

    rejected = run_concurrently(
        tables.spark, *[partial(write_extract, dataset) for dataset in RAW_LAYOUTS]
    )
    unwritten = union_with_source_label(dict(rejected), "dataset").selectExpr(
        "*", "'malformed' AS reason"
    )
    quarantine(unwritten, out_dir, "unwritten")
    return raw_dir


def extract_raw_files(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write the four raw extracts, and return the records read back from the files."""
    raw_dir = out_dir or scratch_folder(spark, "raw")
    extraction.extract(TableFolder(spark, data_dir).source, raw_dir)
    records_by_dataset = {
        name: delimited.read_quoted_records(spark, f"{raw_dir}/{name}", layout)
        for name, layout in RAW_LAYOUTS.items()
    }
    return union_with_source_label(records_by_dataset, "dataset")


def unquoted_extract_write(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write three extracts without quoting, and flag records that may be parsed incorrectly."""
    source = TableFolder(spark, data_dir).source
    return extraction.extract_plain(source, out_dir or scratch_folder(spark, "plain"))


def multiline_extract_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Write the node extract as several quoted files and read it back losslessly."""
    nodes = build_node_extract(TableFolder(spark, data_dir).entities)
    path = (out_dir or scratch_folder(spark, "raw")) + "/node"
    records_per_file = min(nodes.count() // 4 + 1, delimited.RECORDS_PER_FILE)
    delimited.write_quoted(nodes, path, records_per_file=records_per_file)
    return delimited.read_quoted(spark, path, nodes.schema)


def unquoted_node_scan(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Parse unquoted node files line by line, so a stray quote cannot consume later records."""
    lines = TableFolder(spark, data_dir).node_dump_lines.withColumnRenamed(
        "line", "record"
    )
    out_dir = out_dir or scratch_folder(spark, "node-dump")
    unwritten = delimited.land_plain_records(lines, f"{out_dir}/files")
    records = delimited.read_lines(spark, f"{out_dir}/files").unionByName(unwritten)
    nodes = cleaning.parse_nodes(delimited.parse_plain(records, NODE_COLUMNS))
    return save_validated(nodes, out_dir, "nodes")


def clean_directed(spark: SparkSession, data_dir: str, out_dir: str = "") -> DataFrame:
    """Clean the raw directed extract into a typed table, quarantining invalid records."""
    return _save_cleaned(TableFolder(spark, data_dir), "directed", out_dir)


def clean_undirected(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Clean the raw undirected extract into a typed table, splitting key lists into endpoints."""
    return _save_cleaned(TableFolder(spark, data_dir), "undirected", out_dir)


def clean_attributes(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Clean the raw attribute extract into a typed table, sanitizing edge types for import."""
    return _save_cleaned(TableFolder(spark, data_dir), "attribute", out_dir)


def clean_nodes(spark: SparkSession, data_dir: str, out_dir: str = "") -> DataFrame:
    """Clean the raw node extract into the node import file, and return that file's rows."""
    nodes, rejected = clean_raw_records(TableFolder(spark, data_dir), "node")
    out_dir = out_dir or scratch_folder(spark, "import")
    run_concurrently(
        spark,
        partial(NODE_FILE.write, nodes, out_dir),
        partial(quarantine, rejected, out_dir, "node"),
    )
    return NODE_FILE.read(spark, out_dir)


def merge_edges(spark: SparkSession, data_dir: str, out_dir: str = "") -> DataFrame:
    """Merge the three cleaned edge families into the edge import file, and return its rows."""
    families = clean_edge_families(TableFolder(spark, data_dir))
    out_dir = out_dir or scratch_folder(spark, "import")
    EDGE_FILE.write(edges.merge_edges(families.values()), out_dir)
    return EDGE_FILE.read(spark, out_dir)


def raw_record_rejects(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Quarantine raw records that fail validation, and return them with their rejection reasons."""
    tables = TableFolder(spark, data_dir)
    out_dir = out_dir or scratch_folder(spark, "validation")

    def validate(dataset: str) -> tuple[str, DataFrame]:
        rejected = clean_raw_records(tables, dataset).rejected.select(
            "record_id", "reason", "record"
        )
        return dataset, quarantine(rejected, out_dir, dataset)

    quarantined = run_concurrently(
        spark, *[partial(validate, dataset) for dataset in RAW_LAYOUTS]
    )
    return union_with_source_label(dict(quarantined), "dataset")


def prepare_import_files(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Convert the raw extracts to import files, and return the records read back from them."""
    out_dir = out_dir or scratch_folder(spark, "import")
    with scratch_scope():
        prepare(
            spark, land_raw_extracts(TableFolder(spark, data_dir), out_dir), out_dir
        )
    records_by_file = {
        name: delimited.read_quoted_records(spark, f"{out_dir}/{name}", file.columns)
        for file in (EDGE_FILE, NODE_FILE)
        for name in (file.name, file.header_name)
    }
    return union_with_source_label(records_by_file, "file_name")


def load_import_files(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Prepare import files, load them using their headers, and return the loaded edges."""
    out_dir = out_dir or scratch_folder(spark, "load")
    import_dir = f"{out_dir}/import"
    with scratch_scope():
        prepare(
            spark,
            land_raw_extracts(TableFolder(spark, data_dir), import_dir),
            import_dir,
        )
    return loading.load(spark, import_dir, f"{out_dir}/graph").edges


def build_and_load_graph(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Run extraction and preparation, and report load counts per edge type and node label."""
    source = TableFolder(spark, data_dir).source
    return building.build_through_files(
        source, out_dir or scratch_folder(spark, "build")
    )


def inspect_repair_export(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Export the graph with corrupt nodes repaired, and return summary counts for review."""
    source = TableFolder(spark, data_dir).source
    return building.build_with_repair(
        source, out_dir or scratch_folder(spark, "import")
    )


def build_edge_table(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Build and save the final edge table directly from relations and evidence."""
    relations, evidence, _ = TableFolder(spark, data_dir).source
    return building.build_edges(
        relations, evidence, out_dir or scratch_folder(spark, "graph")
    )


def build_node_table(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Build and save the final node table directly from the entities."""
    nodes = node_table(TableFolder(spark, data_dir).entities)
    out_dir = out_dir or scratch_folder(spark, "nodes")
    return save_table(nodes, f"{out_dir}/nodes")


def unique_node_table(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Build and save the node table deduplicated by id, since importers require unique ids."""
    nodes = deduplicate_nodes(node_table(TableFolder(spark, data_dir).entities))
    out_dir = out_dir or scratch_folder(spark, "nodes")
    return save_table(nodes, f"{out_dir}/nodes")


def cypher_load_batches(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Split the graph into transaction batches for a live database, excluding dangling edges."""
    source = TableFolder(spark, data_dir).source
    return building.build_load_batches(
        source, out_dir or scratch_folder(spark, "cypher")
    )


def repair_swallowed_nodes(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Build and save the node table, recovering records embedded in other nodes' names."""
    repaired = repair_nodes(build_node_extract(TableFolder(spark, data_dir).entities))
    return save_validated(repaired, out_dir or scratch_folder(spark, "graph"), "nodes")


def dense_id_export(spark: SparkSession, data_dir: str, out_dir: str = "") -> DataFrame:
    """Export the edges with node ids mapped to contiguous, zero-based indices."""
    source = TableFolder(spark, data_dir).source
    return exports.export_dense_ids(source, out_dir or scratch_folder(spark, "dense"))


def organ_subgraph_export(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Export one subgraph per organ, and return all exported edges."""
    tables = TableFolder(spark, data_dir)
    out_dir = out_dir or scratch_folder(spark, "organs")
    exports.export_organ_subgraphs(tables.relations, tables.evidence, out_dir)
    return exports.read_organ_subgraphs(spark, out_dir)


def upsert_relations(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Initialize the relation table, merge its change feed, and return the current relations."""
    tables = TableFolder(spark, data_dir)
    out_dir = out_dir or scratch_folder(spark, "relations")
    relation_table = maintenance.open_relation_table(tables.relations, out_dir)
    maintenance.merge_relation_changes(relation_table, tables.relation_changes)
    return maintenance.read_current_relations(relation_table)


def node_history(spark: SparkSession, data_dir: str, out_dir: str = "") -> DataFrame:
    """Save every version of each changed entity with its validity interval (SCD Type 2)."""
    versions = build_entity_history(TableFolder(spark, data_dir).entity_changes)
    out_dir = out_dir or scratch_folder(spark, "node-history")
    return save_table(versions, f"{out_dir}/versions")


def refresh_edge_table(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Initialize the edge table, refresh it from the relation and evidence feeds, and return it."""
    tables = TableFolder(spark, data_dir)
    store = maintenance.EdgeStore(spark, out_dir or scratch_folder(spark, "edges"))
    store.create(tables.relations, tables.evidence)
    store.refresh(tables.relation_changes, tables.evidence_feed)
    return store.edges.read()


def edge_release_diff(
    spark: SparkSession, data_dir: str, out_dir: str = ""
) -> DataFrame:
    """Report the relations whose edges are added, removed or changed by the two feeds."""
    tables = TableFolder(spark, data_dir)
    return maintenance.export_release_difference(
        tables.relations,
        tables.evidence,
        tables.relation_changes,
        tables.evidence_feed,
        out_dir or scratch_folder(spark, "release"),
    )


def _save_cleaned(tables: TableFolder, dataset: str, out_dir: str) -> DataFrame:
    out_dir = out_dir or scratch_folder(tables.spark, "cleaned")
    return save_validated(clean_raw_records(tables, dataset), out_dir, dataset)
