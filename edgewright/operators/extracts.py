"""Build the four raw extracts by filtering and projecting source rows, without cleaning values.

Relations with only a source or only a destination are excluded from all extracts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from edgewright.functions.relations import (
    array_endpoint,
    is_attribute,
    is_directed,
    is_undirected,
)
from edgewright.operators.tables import drop_incomplete
from edgewright.schemas import ENTITY_COLUMNS, NODE_COLUMNS, RAW_LAYOUTS


def build_directed_extract(cited_relations: DataFrame) -> DataFrame:
    """Select the relations from `join_evidence` that have a source and a destination."""
    return _select_raw_layout(
        cited_relations.filter(is_directed()), "directed", "controltype"
    )


def build_undirected_extract(cited_relations: DataFrame) -> DataFrame:
    """Select the undirected relations from `join_evidence`, keeping their full key list."""
    return _select_raw_layout(
        cited_relations.filter(is_undirected()), "undirected", "controltype"
    )


def build_attribute_extract(relations: DataFrame) -> DataFrame:
    """Select attribute relations with a source and a destination. Evidence is not required."""
    return _select_raw_layout(
        relations.filter(is_attribute() & is_directed()), "attribute", "relationship"
    )


def build_node_extract(entities: DataFrame) -> DataFrame:
    """Select entities with a non-null id, name and type, renaming the type to `label`."""
    return drop_incomplete(entities.select(*ENTITY_COLUMNS)).toDF(*NODE_COLUMNS)


def _select_raw_layout(
    relations: DataFrame, dataset: str, type_column: str
) -> DataFrame:
    derived_columns = {
        "rel_id": col("id"),
        "id2": col("id"),
        "src": array_endpoint("inkey"),
        "dst": array_endpoint("outkey"),
        "rel_type": col(type_column),
        "ref_count": col("num_refs"),
    }
    return relations.withColumns(derived_columns).select(*RAW_LAYOUTS[dataset])
