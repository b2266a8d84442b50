"""Node quality reports: entity lookups, names sanitized on export, and duplicate ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from edgewright.functions.relations import participants
from edgewright.functions.text import sanitize_name
from edgewright.operators.tables import strip_strings, union_by_name
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_lookup


def count_node_references(relations: DataFrame) -> DataFrame:
    """Count the relations that reference each node `id` in any key list, as `n_relations`."""
    references = relations.select(explode(participants()).alias("id")).dropna()
    return references.groupBy("id").agg(count("*").alias("n_relations"))


def look_up_nodes(
    ids: DataFrame, entities: DataFrame, relations: DataFrame
) -> DataFrame:
    """Return each id's entity rows and relation count. Unknown ids get one `found=False` row."""
    lookup = (
        ids.select("id").distinct().join(count_node_references(relations), "id", "left")
    )
    lookup = materialize(lookup.fillna(0, ["n_relations"]))
    matched = join_lookup(entities, lookup, "id").withColumn("found", lit(True))
    unmatched = lookup.join(entities.select("id").distinct(), "id", "anti")
    result = union_by_name([matched, unmatched.withColumn("found", lit(False))])
    return result.select("id", "found", "name", "nodetype", "n_relations")


def find_semicolon_names(nodes: DataFrame) -> DataFrame:
    """Find extracted nodes whose name contains a semicolon, with their sanitized export name."""
    return strip_strings(nodes.filter(col("name").contains(";")), ["name"]).select(
        "id",
        "name",
        col("name").contains(";;").alias("has_double"),
        sanitize_name("name").alias("export_name"),
    )


def find_id_conflicts(nodes: DataFrame) -> DataFrame:
    """Find duplicate ids in the final nodes, classified as a `label`, `name` or `copy` conflict."""
    id_stats = nodes.groupBy("id").agg(
        count("*").alias("n_rows"),
        count_distinct("name").alias("n_names"),
        sort_array(collect_set("label")).alias("labels"),
    )
    conflict = when(size("labels") > 1, "label").when(col("n_names") > 1, "name")
    return id_stats.filter(col("n_rows") > 1).withColumn(
        "conflict", conflict.otherwise("copy")
    )
