"""Schema definitions for the input tables, raw extracts and output graph."""

from collections.abc import Iterable

CONTEXT_PROPERTIES = (
    "biomarkertype",
    "celllinename",
    "celltype",
    "changetype",
    "organ",
    "organism",
    "quantitativetype",
    "tissue",
)
TRIAL_PROPERTIES = ("nct_id", "phase")
UNDIRECTED_PROPERTIES = ("effect", "mechanism", *CONTEXT_PROPERTIES)
PROPERTIES = (*UNDIRECTED_PROPERTIES, *TRIAL_PROPERTIES)

KEY_LISTS = ("inkey", "outkey", "inoutkey")
RELATION_COLUMNS = (
    "id",
    *KEY_LISTS,
    "controltype",
    "relationship",
    "attributes",
    "num_refs",
)
ENTITY_COLUMNS = ("id", "name", "nodetype")

EDGE_COLUMNS = (
    "rel_id",
    "src",
    "rel_type",
    "effect",
    "mechanism",
    "ref_count",
    "dst",
    *CONTEXT_PROPERTIES,
    *TRIAL_PROPERTIES,
)
NODE_COLUMNS = ("id", "name", "label")

# The fields of each raw extract, in file order. `id2` duplicates `rel_id`.
RAW_LAYOUTS = {
    "directed": (
        *(
            "rel_id",
            "src",
            "rel_type",
            "effect",
            "mechanism",
            "ref_count",
            "dst",
            "id2",
        ),
        *CONTEXT_PROPERTIES,
        *TRIAL_PROPERTIES,
    ),
    "undirected": (
        *(
            "rel_id",
            "src",
            "inoutkey",
            "rel_type",
            "relationship",
            "effect",
            "mechanism",
        ),
        *("ref_count", "dst", "id2"),
        *CONTEXT_PROPERTIES,
    ),
    "attribute": ("rel_id", "src", "id2", "rel_type", "dst"),
    "node": NODE_COLUMNS,
}
EDGE_FAMILIES = ("directed", "undirected", "attribute")

ENTITY_SCHEMA = "id bigint, name string, nodetype string"
RELATION_SCHEMA = (
    "id bigint, inkey array<bigint>, outkey array<bigint>, inoutkey array<bigint>, "
    "controltype string, relationship string, attributes bigint, num_refs int"
)
EVIDENCE_SCHEMA = "id bigint, " + ", ".join(f"{name} string" for name in PROPERTIES)

_CHANGE_FIELDS = (
    "change_id bigint, changed_at timestamp, logged_at timestamp, op string"
)
RELATION_CHANGE_SCHEMA = f"{_CHANGE_FIELDS}, {RELATION_SCHEMA}"
ENTITY_CHANGE_SCHEMA = f"{_CHANGE_FIELDS}, {ENTITY_SCHEMA}"
EVIDENCE_EVENT_SCHEMA = (
    f"event_id bigint, found_at timestamp, logged_at timestamp, {EVIDENCE_SCHEMA}"
)

_EDGE_NUMERIC_TYPES = {
    "rel_id": "bigint",
    "src": "bigint",
    "ref_count": "int",
    "dst": "bigint",
}
EDGE_SCHEMA = ", ".join(
    f"{name} {_EDGE_NUMERIC_TYPES.get(name, 'string')}" for name in EDGE_COLUMNS
)

RAW_RECORD_SCHEMA = "record_id bigint, record string"
DUMP_LINE_SCHEMA = "line_id bigint, file_name string, line string"


def with_properties(schema: str, columns: Iterable[str]) -> str:
    """Extend a DDL schema with the properties present in `columns`, matched case-insensitively."""
    present = {column.lower() for column in columns}
    return ", ".join(
        [schema, *[f"{name} string" for name in PROPERTIES if name in present]]
    )
