"""Entity resolution: merge node ids that share a normalized name and label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    lower,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from edgewright.functions.relations import participants
from edgewright.functions.text import stated_value, upper_label
from edgewright.graph.components import connected_components
from edgewright.operators.extracts import build_node_extract
from edgewright.quality.nodes import count_node_references
from edgewright.runtime.scratch import save_table
from edgewright.runtime.skew import join_lookup
from edgewright.schemas import KEY_LISTS


def group_by_name(entities: DataFrame) -> DataFrame:
    """Map each `id` to `merged_id`, the minimum id in its group, along with the `group_size`.

    Ids that share a normalized name and label are the same entity. Matching is transitive because
    an id may have several rows. Each id is linked only to its name's minimum id, not pairwise.
    """
    name = lower(stated_value("name"))
    match_key = struct(name.alias("name"), upper_label("label").alias("label"))
    named_nodes = build_node_extract(entities).filter(name.isNotNull())
    keyed_ids = named_nodes.select(col("id").alias("dst"), match_key.alias("naming"))
    duplicate_keys = (
        keyed_ids.groupBy("naming")
        .agg(F.min("dst").alias("src"), F.max("dst").alias("last"))
        .filter(col("src") != col("last"))
    )
    edges = join_lookup(keyed_ids, duplicate_keys, "naming").filter(
        col("src") != col("dst")
    )
    components = connected_components(edges.select("src", "dst").distinct(), entities)
    return components.toDF("id", "merged_id", "group_size")


def remap_relation_keys(relations: DataFrame, id_map: DataFrame) -> DataFrame:
    """Map each key array element to its `merged_id`, preserving order, nulls and length."""
    changed_ids = id_map.filter(col("id") != col("merged_id")).select("id", "merged_id")
    node_refs = relations.select("id", explode(participants()).alias("node"))
    replacements = (
        join_lookup(node_refs, changed_ids.withColumnRenamed("id", "node"), "node")
        .groupBy("id")
        .agg(map_from_entries(collect_list(struct("node", "merged_id"))).alias("moves"))
    )

    def remap_key(key: Column) -> Column:
        return coalesce(try_element_at("moves", key), key)

    remapped_cols = {name: transform(name, remap_key) for name in KEY_LISTS}
    return (
        relations.join(replacements, "id", "left")
        .withColumns(remapped_cols)
        .drop("moves")
    )


def merge_same_names(
    entities: DataFrame, relations: DataFrame, out_dir: str
) -> DataFrame:
    """Write `id_map` and the remapped `relations`; return the map with `n_rewired` for each id."""
    id_map = save_table(group_by_name(entities), f"{out_dir}/id_map")
    save_table(remap_relation_keys(relations, id_map), f"{out_dir}/relations")
    n_rewired = when(col("id") != col("merged_id"), col("n_relations"))
    with_ref_counts = id_map.join(count_node_references(relations), "id", "left")
    return with_ref_counts.select(
        *id_map.columns, zeroifnull(n_rewired).alias("n_rewired")
    )
