"""Validation and type casting for raw extracts.

Each cleaner takes parsed records, read from a raw record table or from extract files. A record
that cannot be converted to an edge or a node is rejected with the first matching reason:

* `malformed`: its quoting is invalid or it has the wrong number of fields
* `bad_id`: its own id is not an integer
* `short_key`: its key list has fewer than two entries
* `bad_endpoint`: its source or destination id is not an integer
* `bad_count`: its evidence count is neither empty nor a 32-bit integer
* `no_type`: it is an attribute relation without a type
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when

from edgewright.functions.relations import attribute_type, split_endpoint_pair
from edgewright.functions.text import coerce_integer
from edgewright.operators.nodes import normalize_nodes
from edgewright.operators.tables import (
    ValidationResult,
    normalize_missing,
    validate_rows,
    with_column_evaluated_once,
)
from edgewright.schemas import EDGE_COLUMNS, NODE_COLUMNS, RAW_LAYOUTS


def clean_directed(scan: DataFrame) -> ValidationResult:
    """Validate and cast directed edges, stripping text and normalizing missing values to null."""
    endpoints = coerce_integer("src"), coerce_integer("dst")
    return _clean_evidence_edges(
        scan, RAW_LAYOUTS["directed"], endpoints, short_key=lit(False)
    )


def clean_undirected(scan: DataFrame) -> ValidationResult:
    """Validate and cast undirected edges, using the first two keys as `src` and `dst`."""
    short_key = col("inoutkey").isNull() | ~col("inoutkey").contains(",")
    endpoints = split_endpoint_pair("inoutkey")
    return _clean_evidence_edges(scan, RAW_LAYOUTS["undirected"], endpoints, short_key)


def clean_attributes(scan: DataFrame) -> ValidationResult:
    """Validate and cast attribute edges, replacing hyphens in their types with underscores."""
    id_columns = {name: coerce_integer(name) for name in ("rel_id", "src", "dst")}
    accepted, rejected = _parse_and_validate(
        scan,
        RAW_LAYOUTS["attribute"],
        {**id_columns, "rel_type": attribute_type("rel_type")},
        bad_id=_parse_failed("rel_id"),
        bad_endpoint=_parse_failed("src") | _parse_failed("dst"),
        no_type=_parse_failed("rel_type"),
    )
    return ValidationResult(
        accepted.select("rel_id", "src", "rel_type", "dst"), rejected
    )


def parse_nodes(scan: DataFrame) -> ValidationResult:
    """Validate nodes and cast their ids, leaving names and labels unchanged."""
    parsed_columns = {"id": coerce_integer("id")}
    return _parse_and_validate(
        scan, NODE_COLUMNS, parsed_columns, bad_id=_parse_failed("id")
    )


def clean_nodes(scan: DataFrame) -> ValidationResult:
    """Validate and normalize nodes for export. Names such as `NA` are not treated as missing."""
    accepted, rejected = parse_nodes(scan)
    return ValidationResult(normalize_nodes(accepted.fillna("")), rejected)


CLEANERS: dict[str, Callable[[DataFrame], ValidationResult]] = {
    "directed": clean_directed,
    "undirected": clean_undirected,
    "attribute": clean_attributes,
    "node": clean_nodes,
}


def _clean_evidence_edges(
    scan: DataFrame,
    layout: Sequence[str],
    endpoints: tuple[Column, Column],
    short_key: Column,
) -> ValidationResult:
    parsed_columns = {
        "rel_id": coerce_integer("rel_id"),
        "src": endpoints[0],
        "dst": endpoints[1],
        "ref_count": coerce_integer("ref_count", "int"),
    }
    accepted, rejected = _parse_and_validate(
        scan,
        layout,
        parsed_columns,
        bad_id=_parse_failed("rel_id"),
        short_key=short_key,
        bad_endpoint=_parse_failed("src") | _parse_failed("dst"),
        bad_count=_parse_failed("ref_count") & (col("ref_count") != ""),
    )
    edges = accepted.drop(*[name for name in layout if name not in EDGE_COLUMNS])
    return ValidationResult(normalize_missing(edges), rejected)


def _parse_failed(field: str) -> Column:
    return isnull(f"parsed.{field}")


def _parse_and_validate(
    scan: DataFrame,
    layout: Sequence[str],
    parsed_columns: Mapping[str, Column],
    **rejection_rules: Column,
) -> ValidationResult:
    """Parse fields and reject invalid rows, using the first matching rule as the reason.

    Accepted rows contain the layout's fields, overridden by `parsed_columns` where given. Rejected
    rows contain the raw `record` instead of its fields, plus any other columns of `scan`.
    """
    parsed_struct = struct(
        *[value.alias(name) for name, value in parsed_columns.items()]
    )
    reason = when(col("malformed"), "malformed")
    for name, condition in rejection_rules.items():
        reason = reason.when(condition, name)
    accepted, rejected = validate_rows(
        with_column_evaluated_once(scan, "parsed", parsed_struct), reason
    )
    return ValidationResult(
        accepted.selectExpr(
            *[f"parsed.{name}" if name in parsed_columns else name for name in layout]
        ),
        rejected.drop("malformed", "parsed", *layout),
    )
