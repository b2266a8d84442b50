"""Graph views of the source relations.

An *arc* is a directed edge from `src` to a different `dst`. A *link* is an undirected edge, stored
once with `src < dst`. Both are deduplicated, and their endpoints need not be known entities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    posexplode,
)

from edgewright.functions.relations import array_endpoint, endpoints, is_directed


def directed_relations(relations: DataFrame) -> DataFrame:
    """Return the directed relations with their endpoints added as `src` and `dst`."""
    endpoint_columns = {"src": array_endpoint("inkey"), "dst": array_endpoint("outkey")}
    return relations.filter(is_directed()).withColumns(endpoint_columns)


def binary_relations(relations: DataFrame) -> DataFrame:
    """Return the relations with two endpoints, adding `src`, `dst` and `directed`.

    Undirected relations use the smaller endpoint as `src`.
    """
    first, second = endpoints()
    with_endpoints = relations.withColumns(
        {"src": first, "dst": second, "directed": is_directed()}
    )
    return with_endpoints.dropna(subset=["src", "dst"]).withColumns(
        {
            "src": expr("IF(directed, src, least(src, dst))"),
            "dst": expr("IF(directed, dst, greatest(src, dst))"),
        }
    )


def is_self_loop() -> Column:
    """Return a predicate matching rows where `src` equals `dst`."""
    return expr("src = dst")


def as_arcs(pairs: DataFrame) -> DataFrame:
    """Convert `src`, `dst` pairs to arcs by dropping self-loops and duplicates."""
    return pairs.filter(~is_self_loop()).select("src", "dst").distinct()


def sort_endpoints(pairs: DataFrame) -> DataFrame:
    """Order each row's endpoints so that `src <= dst`."""
    return pairs.withColumns(
        {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    )


def as_links(pairs: DataFrame) -> DataFrame:
    """Convert `src`, `dst` pairs to deduplicated undirected links."""
    return as_arcs(sort_endpoints(pairs))


def relations_to_links(relations: DataFrame) -> DataFrame:
    """Build links from relations of any type and direction."""
    return as_links(binary_relations(relations))


def symmetrize(pairs: DataFrame) -> DataFrame:
    """Emit each row in both directions, in a single pass over the input."""
    other_columns = [name for name in pairs.columns if name not in ("src", "dst")]
    both_directions = "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    return pairs.selectExpr(both_directions, *other_columns)


def explode_endpoints(pairs: DataFrame) -> DataFrame:
    """Explode each pair into one `id` row per endpoint."""
    return pairs.select(explode(array("src", "dst")).alias("id"))


def compute_degrees(links: DataFrame) -> DataFrame:
    """Count the neighbours of each linked `id` as `degree`."""
    return explode_endpoints(links).groupBy("id").agg(count("*").alias("degree"))


def arc_degrees(arcs: DataFrame) -> DataFrame:
    """Return the in-degree `n_in` and out-degree `n_out` of each `id` on an arc."""
    arc_endpoints = arcs.select(posexplode(array("dst", "src")).alias("is_start", "id"))
    n_out = F.sum("is_start")
    return arc_endpoints.groupBy("id").agg(
        (count("*") - n_out).alias("n_in"), n_out.alias("n_out")
    )


def with_self_loops(arcs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a self-loop for each distinct `id`, with nulls in the other columns."""
    self_loops = (
        nodes.select(col("id").alias("src")).distinct().withColumn("dst", col("src"))
    )
    return arcs.unionByName(self_loops, allowMissingColumns=True)
