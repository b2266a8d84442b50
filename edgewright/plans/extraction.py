"""Extract the source tables to raw files, with one directory per dataset."""

from functools import partial

from pyspark.sql import DataFrame

from edgewright.functions.relations import is_undirected
from edgewright.operators import extracts
from edgewright.operators.evidence import join_evidence
from edgewright.operators.tables import union_with_source_label
from edgewright.runtime.jobs import run_concurrently
from edgewright.runtime.scratch import materialize, scratch_scope
from edgewright.schemas import UNDIRECTED_PROPERTIES
from edgewright.sources.delimited import to_plain_records, write_lines, write_quoted
from edgewright.sources.tables import Source


@scratch_scope()
def extract(source: Source, raw_dir: str) -> None:
    """Write the `directed`, `undirected`, `attribute` and `node` extracts, overwriting old ones.

    Evidence is aggregated once for both edge families, before any existing extract is overwritten.
    """
    with_evidence = materialize(join_evidence(source.relations, source.evidence))
    datasets = {
        "directed": extracts.build_directed_extract(with_evidence),
        "undirected": extracts.build_undirected_extract(with_evidence),
        "attribute": extracts.build_attribute_extract(source.relations),
        "node": extracts.build_node_extract(source.entities),
    }
    writes = [
        partial(write_quoted, df, f"{raw_dir}/{name}") for name, df in datasets.items()
    ]
    run_concurrently(with_evidence.sparkSession, *writes)


def extract_plain(source: Source, raw_dir: str) -> DataFrame:
    """Write the `undirected`, `attribute` and `node` extracts for tools without quoting support.

    Returns each `dataset` and `record` written, and whether it is `unsafe` to read back.
    """
    undirected = source.relations.filter(is_undirected())
    with_evidence = join_evidence(undirected, source.evidence, UNDIRECTED_PROPERTIES)
    datasets = {
        "undirected": materialize(
            to_plain_records(extracts.build_undirected_extract(with_evidence))
        ),
        "attribute": to_plain_records(
            extracts.build_attribute_extract(source.relations)
        ),
        "node": to_plain_records(extracts.build_node_extract(source.entities)),
    }
    writes = [
        partial(write_lines, df, f"{raw_dir}/{name}") for name, df in datasets.items()
    ]
    run_concurrently(with_evidence.sparkSession, *writes)
    return union_with_source_label(datasets, "dataset")
