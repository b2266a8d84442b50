"""Build the edge table, either by merging cleaned extracts or directly from the source tables.

Both paths produce the same rows. Both deduplicate before upper-casing types, so edges that differ
only in the case of their type remain as two identical rows.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    upper,
    when,
    zeroifnull,
)

from edgewright.functions.relations import (
    attribute_type,
    endpoints,
    is_attribute,
    is_directed,
)
from edgewright.functions.text import PLACEHOLDER, clean_text
from edgewright.operators.evidence import get_evidence_properties, roll_up
from edgewright.operators.tables import (
    ValidationResult,
    normalize_missing,
    validate_rows,
    union_by_name,
)
from edgewright.runtime.ordering import top_rows
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_endpoints, prefilter_by_keys
from edgewright.schemas import EDGE_COLUMNS, PROPERTIES, TRIAL_PROPERTIES


def fill_defaults(edges: DataFrame) -> DataFrame:
    """Fill null counts with 0 and null strings with the placeholder, preserving empty strings."""
    return edges.fillna(0, ["ref_count"]).fillna(PLACEHOLDER)


def upper_case_types(edges: DataFrame) -> DataFrame:
    """Upper-case edge types to match the graph's naming convention."""
    return edges.withColumn("rel_type", upper("rel_type"))


def merge_edges(families: Iterable[DataFrame]) -> DataFrame:
    """Union the cleaned edge families, fill defaults, deduplicate and upper-case types."""
    filled = fill_defaults(union_by_name(families)).select(*EDGE_COLUMNS)
    return upper_case_types(filled.distinct())


def build_edge_table(relations: DataFrame, evidence: DataFrame) -> DataFrame:
    """Build the final edges directly from relations with unique ids and their evidence.

    A relation produces an edge if it has evidence and both endpoints. A typed attribute relation
    also produces an attribute edge. Only these two can be duplicates, so they are compared within
    the row, and the build shuffles each input only once. A property may come from either input.
    """
    return _build_edges(relations, evidence, PROPERTIES)


def build_projected_edges(
    relations: DataFrame, evidence: DataFrame, properties: Sequence[str] = ()
) -> DataFrame:
    """Return the rows of `build_edge_table`, aggregating and selecting only the given properties.

    All properties are still needed for the rare relation whose two edges may be duplicates. The
    projected result is materialized, so it is cheap to reuse.
    """
    same_type = _relation_type().eqNullSafe(attribute_type())
    may_have_duplicates = is_attribute() & same_type & (zeroifnull("num_refs") == 0)
    unique_edges = _build_edges(
        relations.filter(~may_have_duplicates), evidence, properties
    )
    dedup_candidates = materialize(relations.filter(may_have_duplicates))
    candidate_evidence = prefilter_by_keys(evidence, dedup_candidates.select("id"))
    deduplicated_edges = build_edge_table(dedup_candidates, candidate_evidence).select(
        *unique_edges.columns
    )
    return materialize(unique_edges.unionByName(deduplicated_edges))


def preview_edges(relations: DataFrame, evidence: DataFrame, n: int) -> DataFrame:
    """Return the first `n` rows of `build_edge_table`, sorted by all columns, numbered in `place`.

    `rel_id` is the leading sort key, so an id-only pass finds the largest id in the preview,
    and evidence for larger ids is not aggregated.
    """
    ids = _build_edges(relations, evidence, ()).select("rel_id")
    max_id = ids.orderBy("rel_id").limit(n).agg(F.max("rel_id")).first()[0]
    in_range = col("id") <= lit(max_id).cast("bigint")
    return top_rows(
        build_edge_table(relations.filter(in_range), evidence.filter(in_range)),
        EDGE_COLUMNS,
        n,
    )


def mark_dangling(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a `reason` to edges that reference a missing node: `no_start`, `no_end` or `neither`."""
    node_ids = nodes.select("id").distinct().withColumn("known", lit(True))
    src_missing = col("src_known").isNull()
    dst_missing = col("dst_known").isNull()
    reason = (
        when(src_missing & dst_missing, "neither")
        .when(src_missing, "no_start")
        .when(dst_missing, "no_end")
    )
    return join_endpoints(edges, node_ids, "left").select(
        *edges.columns, reason.alias("reason")
    )


def drop_dangling(
    edges: DataFrame, nodes: DataFrame, store: bool = False
) -> ValidationResult:
    """Accept edges whose endpoints both exist in `nodes`, and reject the rest.

    With `store`, the endpoint join is materialized so it is not recomputed for each output.
    """
    marked = mark_dangling(edges, nodes)
    return validate_rows(materialize(marked) if store else marked, col("reason"))


def _relation_type() -> Column:
    return coalesce(clean_text("controltype"), lit(PLACEHOLDER))


def _build_edges(
    relations: DataFrame, evidence: DataFrame, properties: Sequence[str]
) -> DataFrame:
    aggregated_evidence = roll_up(
        evidence, get_evidence_properties(relations, evidence, properties)
    )
    joined = _with_endpoints(relations).join(
        aggregated_evidence.withColumn("cited", lit(True)), "id", "left"
    )
    return _finish_edges(joined, properties)


def build_edges_from_summaries(summaries: DataFrame) -> DataFrame:
    """Like `build_edge_table`, for relations that already have aggregated properties and `cited`."""
    return _finish_edges(_with_endpoints(summaries), PROPERTIES)


def _with_endpoints(relations: DataFrame) -> DataFrame:
    src, dst = endpoints()
    derived_columns = {
        "src": src,
        "dst": dst,
        "directed": is_directed(),
        "own_type": _relation_type(),
        "attribute_type": when(is_attribute() & is_directed(), attribute_type()),
    }
    return relations.withColumns(derived_columns).dropna(subset=["src", "dst"])


def _finish_edges(relations: DataFrame, properties: Sequence[str]) -> DataFrame:
    property_exprs = {
        name: f"IF(directed, {name}, NULL)" if name in TRIAL_PROPERTIES else name
        for name in properties
    }
    evidence_edge_sql = _edge_struct_sql("own_type", "num_refs", property_exprs)
    attribute_edge_sql = _edge_struct_sql(
        "attribute_type", "0", dict.fromkeys(properties, "NULL")
    )
    edges = (
        normalize_missing(relations, properties)
        .withColumn("supported", F.expr(f"IF(cited, {evidence_edge_sql}, NULL)"))
        .withColumn(
            "attribute",
            F.expr(f"IF(attribute_type IS NOT NULL, {attribute_edge_sql}, NULL)"),
        )
        .withColumn(
            "edge", explode(array("supported", nullif("attribute", "supported")))
        )
        .filter("edge IS NOT NULL")
        .selectExpr("id AS rel_id", "src", "dst", "edge.*")
    )
    return upper_case_types(
        edges.select(*[name for name in EDGE_COLUMNS if name in edges.columns])
    )


def _edge_struct_sql(
    rel_type: str, ref_count: str, property_exprs: Mapping[str, str]
) -> str:
    """Build the SQL expression for an edge struct, replacing nulls with defaults."""
    property_fields = [
        f"ifnull({expr}, '{PLACEHOLDER}') AS {name}"
        for name, expr in property_exprs.items()
    ]
    fields = [
        f"{rel_type} AS rel_type",
        f"ifnull({ref_count}, 0) AS ref_count",
        *property_fields,
    ]
    return f"struct({', '.join(fields)})"
