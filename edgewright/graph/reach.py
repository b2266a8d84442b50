"""Approximate k-hop neighbourhood sizes using HyperLogLog sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from edgewright.graph.network import Network, own
from edgewright.runtime.scratch import materialize

# 2^9 buckets: at most about half a kilobyte per node, for a standard error of 4.6 percent.
SKETCH_BITS = 9


def neighbourhood_sizes(links: DataFrame, max_hops: int = 3) -> DataFrame:
    """Return the exact `degree` and estimated `reach_2` to `reach_<max_hops>` per linked `id`.

    A node's (h + 1)-hop neighbourhood is the union of its neighbours' h-hop neighbourhoods.
    Fixed-size sketches approximate those sets (Boldi, Rosa and Vigna, 2011), so a path through a
    hub costs no more than any other.
    """
    links = materialize(links)
    size_columns = ["degree"]
    with Network.of_links(links) as network:
        messages = network.send(network.senders()).groupBy("id")
        nodes = messages.agg(
            hll_sketch_agg("src", SKETCH_BITS).alias("sketch"),
            (count("*") - 1).alias("degree"),
        )
        for hops in range(2, max_hops + 1):
            previous_sizes = [own(name).alias(name) for name in size_columns]
            messages = network.send(nodes).groupBy("id")
            nodes = messages.agg(
                hll_union_agg("sketch").alias("sketch"), *previous_sizes
            ).withColumn(
                f"reach_{hops}",
                greatest(hll_sketch_estimate("sketch") - 1, size_columns[-1]),
            )
            size_columns.append(f"reach_{hops}")
        return materialize(nodes.select("id", *size_columns))
