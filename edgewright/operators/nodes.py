"""Build the node table and recover records embedded in names by misparsed legacy files.

When a file written without quoting is read by a quote-aware reader, an unmatched opening quote
causes subsequent lines to be parsed into the name, as in `beta|Protein\\n3|gamma|Disease\\n4|delta`.
The row containing such a corrupted name is identified by `carrier_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    posexplode,
    size,
    split,
    struct,
    when,
)

from edgewright.functions.records import SEPARATOR, split_plain
from edgewright.functions.text import coerce_integer, sanitize_name, strip, upper_label
from edgewright.operators.extracts import build_node_extract
from edgewright.operators.tables import ValidationResult, validate_rows
from edgewright.schemas import NODE_COLUMNS


def normalize_nodes(nodes: DataFrame) -> DataFrame:
    """Strip names and labels, upper-case labels and sanitize semicolons in names."""
    return nodes.withColumns(
        {"name": sanitize_name(strip("name")), "label": upper_label("label")}
    )


def node_table(entities: DataFrame) -> DataFrame:
    """Build the final nodes directly from the source entities, keeping duplicate rows and ids."""
    return normalize_nodes(build_node_extract(entities))


def deduplicate_nodes(nodes: DataFrame) -> DataFrame:
    """Deduplicate the final nodes by id, since importers require unique ids.

    Keep each id's most frequent (name, label) pair, breaking ties by code-point order.
    """
    counts = nodes.groupBy(*NODE_COLUMNS).count()
    most_frequent = F.min(struct(-col("count"), "name", "label"))
    return counts.groupBy("id").agg(
        most_frequent["name"].alias("name"), most_frequent["label"].alias("label")
    )


def node_labels(nodes: DataFrame) -> DataFrame:
    """Return one `label` per `id`, choosing the first in code-point order."""
    return nodes.groupBy("id").agg(F.min("label").alias("label"))


def get_ids_with_label(entities: DataFrame, label: str) -> DataFrame:
    """Return the distinct ids of entities with this label, ignoring case and padding."""
    matching = entities.filter(
        col("id").isNotNull() & (upper_label("nodetype") == label.upper())
    )
    return matching.select("id").distinct()


def label_flags(entities: DataFrame, *labels: str) -> DataFrame:
    """Return one row per id that has any of these labels, with a boolean column per label."""
    label = upper_label("nodetype")
    matching = entities.filter(
        col("id").isNotNull() & label.isin(*map(str.upper, labels))
    )
    flags = [F.max(label == name.upper()).alias(name) for name in labels]
    return matching.groupBy("id").agg(*flags)


def has_embedded_records() -> Column:
    """Check whether a row's name contains embedded records."""
    return col("name").contains("\n") & col("name").contains(SEPARATOR)


def extract_embedded_records(nodes: DataFrame) -> DataFrame:
    """Explode corrupted names into one row per line, with its text and first three fields.

    The first line belongs to the containing row, so that row's id is prepended to it.
    """
    text = concat(col("id").cast("string"), lit(SEPARATOR), "name")
    lines = nodes.filter(col("id").isNotNull() & has_embedded_records()).select(
        col("id").alias("carrier_id"),
        posexplode(split(text, r"\r?\n")).alias("position", "line"),
    )
    fields = split_plain("line")
    return lines.select(
        "carrier_id",
        (col("position") + 1).alias("line_no"),
        size(fields).alias("n_fields"),
        get(fields, 0).alias("id_text"),
        get(fields, 1).alias("name"),
        get(fields, 2).alias("label"),
        "line",
    )


def repair_nodes(nodes: DataFrame) -> ValidationResult:
    """Replace corrupted rows in a node extract with their embedded nodes, and normalize all nodes.

    `recovered` flags the rows parsed from a corrupted name. Lines that are not valid node records,
    such as a final line without a label, are rejected.
    """
    lines = extract_embedded_records(nodes).withColumn("id", coerce_integer("id_text"))
    accepted, rejected = validate_rows(
        lines,
        when(col("n_fields") != len(NODE_COLUMNS), "malformed").when(
            col("id").isNull(), "bad_id"
        ),
    )
    intact = nodes.filter(~has_embedded_records()).select(
        *NODE_COLUMNS, lit(False).alias("recovered")
    )
    recovered = accepted.select(*NODE_COLUMNS, lit(True).alias("recovered"))
    return ValidationResult(
        normalize_nodes(intact.unionByName(recovered)),
        rejected.select("carrier_id", "line_no", "line", "reason"),
    )
