"""Prepare graph bulk import files from raw extracts.

The output directory contains `relations`, `relations_header`, `nodes`, `nodes_header`, and a table
of rejected records per dataset under `quarantine`. A rerun overwrites them all.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from edgewright.operators.cleaning import CLEANERS
from edgewright.operators.edges import merge_edges
from edgewright.operators.tables import ValidationResult
from edgewright.runtime.files import fingerprint
from edgewright.runtime.jobs import attempt, run_concurrently
from edgewright.runtime.scratch import save_table, scratch_scope
from edgewright.schemas import EDGE_FAMILIES, RAW_LAYOUTS
from edgewright.sources.extract_files import (
    Extract,
    select_dataset_fields,
    scan_extracts,
)
from edgewright.sources.import_files import EDGE_FILE, NODE_FILE
from edgewright.sources.stages import Stage, StageStore

# A directory containing the four extracts by name, or a mapping of dataset name to path.
RawFiles = str | Mapping[str, str]


def quarantine(rejected: DataFrame, out_dir: str, dataset: str) -> DataFrame:
    """Save a dataset's rejected rows to its quarantine table under `out_dir`, and return it."""
    return save_table(rejected, f"{out_dir}/quarantine/{dataset}")


def save_validated(result: ValidationResult, out_dir: str, dataset: str) -> DataFrame:
    """Save and return the accepted rows as a typed table, and quarantine the rejected rows."""
    accepted, _ = run_concurrently(
        result.accepted.sparkSession,
        partial(save_table, result.accepted, f"{out_dir}/{dataset}"),
        partial(quarantine, result.rejected, out_dir, dataset),
    )
    return accepted


def get_raw_extracts(raw: RawFiles) -> dict[str, Extract]:
    """Return the path and layout of each of the four extracts, keyed by dataset name."""
    return {
        name: Extract(f"{raw}/{name}" if isinstance(raw, str) else raw[name], layout)
        for name, layout in RAW_LAYOUTS.items()
    }


def prepare(
    spark: SparkSession, raw: RawFiles, out_dir: str, inline_header: bool = False
) -> None:
    """Clean, merge and export the four extracts in one run. Accepts LF or CRLF line endings."""
    with scratch_scope():
        prepare_records(
            scan_extracts(spark, get_raw_extracts(raw)), out_dir, inline_header
        )


def prepare_records(
    records: DataFrame, out_dir: str, inline_header: bool = False
) -> None:
    """Like `prepare`, for extracts that have already been scanned."""
    cleaned = {name: clean_extract(records, name) for name in RAW_LAYOUTS}
    edges = merge_edges(cleaned[family].accepted for family in EDGE_FAMILIES)
    run_concurrently(
        records.sparkSession,
        partial(EDGE_FILE.write, edges, out_dir, inline_header),
        partial(NODE_FILE.write, cleaned["node"].accepted, out_dir, inline_header),
        *[
            partial(quarantine, result.rejected, out_dir, name)
            for name, result in cleaned.items()
        ],
    )


def prepare_in_stages(
    stages: StageStore, raw: RawFiles, out_dir: str, inline_header: bool = False
) -> list[Stage]:
    """Like `prepare`, but in five checkpointed stages so that an interrupted run can resume.

    A stage is recomputed if it did not finish or one of its input extracts has been rewritten.
    """
    spark = stages.spark
    extracts = get_raw_extracts(raw)
    with attempt(f"list the extracts {raw}"):
        fingerprints = {
            name: fingerprint(spark, extract.path) for name, extract in extracts.items()
        }

    def clean(dataset: str) -> DataFrame:
        records = scan_extracts(spark, {dataset: extracts[dataset]})
        accepted, rejected = clean_extract(records, dataset)
        quarantine(rejected, out_dir, dataset)
        return accepted

    with scratch_scope():
        family_stages = [
            stages.run(name, fingerprints[name], partial(clean, name))
            for name in EDGE_FAMILIES
        ]
        edge_stage = stages.run(
            EDGE_FILE.name,
            " ".join(fingerprints[name] for name in EDGE_FAMILIES),
            lambda: merge_edges(stage.rows for stage in family_stages),
        )
        node_stage = stages.run(
            NODE_FILE.name, fingerprints["node"], partial(clean, "node")
        )
    run_concurrently(
        spark,
        partial(EDGE_FILE.write, edge_stage.rows, out_dir, inline_header),
        partial(NODE_FILE.write, node_stage.rows, out_dir, inline_header),
    )
    return [*family_stages, edge_stage, node_stage]


def clean_extract(records: DataFrame, dataset: str) -> ValidationResult:
    """Clean one dataset's scanned records. Rejected ones keep their file, line and raw text."""
    return CLEANERS[dataset](
        select_dataset_fields(records, dataset, RAW_LAYOUTS[dataset])
    )
