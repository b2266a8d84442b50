"""Message passing for iterative graph algorithms, implemented as a join of node values to arcs.

The arcs are partitioned, sorted and cached once, so an iteration shuffles node values and
pre-aggregated messages but never the arcs. A hub's arcs are salted across all partitions.

A node carries its own value forward through a self-loop. Each iteration therefore reads the
previous one only once, and several iterations fit into one Spark job between checkpoints.
"""

import math
from collections.abc import Callable
from itertools import count
from types import TracebackType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct, when, xxhash64

from edgewright.graph.links import (
    symmetrize,
    explode_endpoints,
    is_self_loop,
    with_self_loops,
)
from edgewright.runtime.scratch import IterationCheckpoint
from edgewright.runtime.sizing import estimate_partitions, shuffle_partitions
from edgewright.runtime.skew import SALT, explode_salts, find_hot_keys, assign_salt

CHECKPOINT_INTERVAL = 5
ARCS_PER_LIST = 1024


class Network:
    """Context manager that caches arcs for message passing.

    The cache is backed by a checkpoint, from which partitions are rebuilt after executor loss.
    Both are released on exit, so materialize every result inside the `with` block.
    """

    def __init__(self, arcs: DataFrame) -> None:
        self._stored = IterationCheckpoint()
        arcs = self._stored.save(arcs)
        parallelism = arcs.sparkSession.sparkContext.defaultParallelism
        self._partitions = estimate_partitions(arcs, at_least=parallelism)
        self._hubs = find_hot_keys(arcs, ["src"])
        self._key = ["src", SALT] if self._hubs else ["src"]
        if self._hubs:
            arcs = arcs.withColumn(
                SALT, assign_salt(["src"], self._hubs, F.hash("dst"))
            )
        packed = self._pack(arcs.repartition(self._partitions, *self._key))
        self._arcs = packed.sortWithinPartitions(*self._key).persist()

    @classmethod
    def of_links(cls, links: DataFrame) -> "Network":
        """Build a network with arcs in both directions and a self-loop on every linked node."""
        return cls(with_self_loops(symmetrize(links), explode_endpoints(links)))

    def __enter__(self) -> "Network":
        return self

    def __exit__(
        self,
        exc_type: type[BaseException] | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._arcs.unpersist()
        self._stored.discard()

    def senders(self) -> DataFrame:
        """Return each distinct `id` that is the source of an arc or self-loop."""
        return self._arcs.select(col("src").alias("id")).distinct()

    def send(self, nodes: DataFrame) -> DataFrame:
        """Emit one message per outgoing arc of `nodes`, which are keyed by `id`.

        A message has the receiver as `id`, the sender as `src`, the arc's other columns and the
        sender's other columns.
        """
        senders = nodes.withColumnRenamed("id", "src")
        if self._hubs:
            senders = senders.withColumn(SALT, explode_salts(["src"], self._hubs))
        if self._partitions != shuffle_partitions(nodes.sparkSession):
            senders = senders.repartition(self._partitions, *self._key)
        messages = self._unpack(self._arcs.join(senders.hint("merge"), self._key))
        return messages.drop(SALT).withColumnRenamed("dst", "id")

    def gather(
        self, messages: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply consecutive aggregations keyed by the receiver's `id` with a single shuffle.

        Messages to hubs skip the repartition and use the aggregations' own shuffles, which
        pre-aggregate them map-side. Hubs are detected by out-degree, so this assumes symmetric arcs.
        """
        if not self._hubs:
            return aggregate(messages.repartition("id"))
        is_hub_message = xxhash64("id").isin(list(self._hubs))
        non_hub_results = aggregate(messages.filter(~is_hub_message).repartition("id"))
        return non_hub_results.unionByName(aggregate(messages.filter(is_hub_message)))

    def _pack(self, arcs: DataFrame) -> DataFrame:
        return arcs

    def _unpack(self, joined: DataFrame) -> DataFrame:
        return joined


class DeltaNetwork(Network):
    """A network in which nodes that have not `changed` send messages only to themselves.

    Arcs are packed into adjacency lists of at most ARCS_PER_LIST. An iteration joins one row per
    list and explodes only those of changed nodes, so the final iterations emit very few messages.
    """

    def _pack(self, arcs: DataFrame) -> DataFrame:
        value_columns = arcs.drop(*self._key).columns
        sorted_arcs = arcs.sortWithinPartitions(*self._key, *value_columns).withColumn(
            "arc", struct(*value_columns)
        )
        page = expr(f"monotonically_increasing_id() DIV {ARCS_PER_LIST}")
        pages = sorted_arcs.withColumn("page", page).groupBy(*self._key, "page")
        self_loops = collect_list(when(is_self_loop(), col("arc"))).alias("loops")
        return pages.agg(collect_list("arc").alias("arcs"), self_loops).drop("page")

    def _unpack(self, joined: DataFrame) -> DataFrame:
        return joined.selectExpr(
            "* EXCEPT (arcs, loops)", "inline(IF(changed, arcs, loops))"
        )


def is_self_message() -> Column:
    """Return a predicate matching messages sent over a self-loop."""
    return expr("src = id")


def own(column: str) -> Column:
    """Return an aggregate expression that selects `column` from a node's self-message."""
    return F.min(when(is_self_message(), col(column)))


def has_converged(nodes: DataFrame) -> bool:
    """Return True if the last iteration marked no row as `changed`."""
    return nodes.filter("changed").count() == 0


def iterate_until_converged(
    nodes: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    max_iterations: float = math.inf,
) -> DataFrame:
    """Repeatedly apply `step`, which must set a `changed` column, until no row changes.

    Callers that set `max_iterations` must check the result with `has_converged`.
    """
    checkpoint = IterationCheckpoint()
    for iteration in count(1):
        nodes = step(nodes)
        if iteration % CHECKPOINT_INTERVAL == 0:
            nodes = checkpoint.save(nodes)
            if iteration >= max_iterations or has_converged(nodes):
                return nodes
