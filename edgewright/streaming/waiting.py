"""Buffer newly inserted relations until both of their endpoint nodes have arrived.

A relation can stay pending indefinitely, and very many can depend on one hub node, so pending
relations are stored in a table rather than in per-key streaming state. Each micro-batch evaluates
its own inserts and the relations waiting on its nodes, and looks up only their endpoints in the
known nodes table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from edgewright.functions.relations import endpoints
from edgewright.graph.links import explode_endpoints
from edgewright.operators.changes import is_delete
from edgewright.runtime.scratch import materialize
from edgewright.runtime.skew import join_endpoints, join_lookup
from edgewright.sources.keyed_table import KeyedTable
from edgewright.streaming.runner import start_merge_stream

_INSERT_COLUMNS = ("change_id", "rel_id", "src", "dst", "logged_at")
_RELATION_SCHEMA = (
    "change_id bigint, rel_id bigint, src bigint, dst bigint, logged_at timestamp, "
    "ready_at timestamp, status string"
)


def get_inserted_relations_table(spark: SparkSession, out_dir: str) -> KeyedTable:
    """Return the table maintained by `release_when_ready`.

    A relation's `status` is `pending` until both nodes are known. It then becomes `ready` if they
    were known when it was logged, and `waited` otherwise. `ready_at` records when it became ready.
    """
    return KeyedTable(spark, f"{out_dir}/relations", "change_id", bucketed=True)


def release_when_ready(
    relation_changes: DataFrame,
    entity_changes: DataFrame,
    entities: DataFrame,
    out_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Consume both change streams, ignoring deletes, with `entities` as the initial known nodes."""
    spark = entities.sparkSession
    relations = get_inserted_relations_table(spark, out_dir)
    relations.create_empty(_RELATION_SCHEMA)
    known_nodes = KeyedTable(spark, f"{out_dir}/known_nodes", "id", bucketed=True)
    initial_since = lit(None).cast("timestamp").alias("since")
    known_nodes.create(
        entities.select("id", initial_since).dropna(subset="id").distinct()
    )

    def merge_batch(batch: DataFrame, version: int) -> None:
        min_logged_at = F.min("logged_at").alias("logged_at")
        batch_nodes = materialize(
            batch.dropna(subset="id").groupBy("id").agg(min_logged_at)
        )
        node_updates = materialize(
            _get_new_or_earlier_nodes(
                batch_nodes, known_nodes.rows_of(batch_nodes, before=version)
            )
        )
        known_nodes.merge(node_updates, version=version)
        inserts = batch.dropna(subset="change_id").select(*_INSERT_COLUMNS)
        affected_relations = _get_affected_relations(
            relations.read(before=version), node_updates
        )
        candidates = materialize(inserts.unionByName(affected_relations).distinct())
        relations.merge(
            _compute_readiness(
                candidates, known_nodes.rows_of(explode_endpoints(candidates))
            ),
            version=version,
        )

    src, dst = endpoints()
    relation_inserts = relation_changes.filter(col("op") == "insert")
    new_relations = relation_inserts.select(
        "change_id", "id", src, dst, "logged_at"
    ).toDF(*_INSERT_COLUMNS)
    new_nodes = entity_changes.filter(~is_delete()).select("id", "logged_at")
    combined_changes = new_relations.dropna().unionByName(
        new_nodes, allowMissingColumns=True
    )
    return start_merge_stream(combined_changes, merge_batch, out_dir, interval)


def _get_new_or_earlier_nodes(
    batch_nodes: DataFrame, known_nodes: DataFrame
) -> DataFrame:
    """Return nodes that are new or were logged before their stored `since` timestamp."""
    joined = batch_nodes.join(known_nodes.withColumn("known", lit(True)), "id", "left")
    node_updates = joined.filter(
        col("known").isNull() | (col("logged_at") < col("since"))
    )
    return node_updates.select("id", col("logged_at").alias("since"))


def _get_affected_relations(
    stored_relations: DataFrame, node_updates: DataFrame
) -> DataFrame:
    """Return the stored relations whose `ready_at` may be changed by `node_updates`."""
    relations_by_endpoint = stored_relations.filter("status != 'ready'").withColumn(
        "id", explode(array("src", "dst"))
    )
    return join_lookup(relations_by_endpoint, node_updates, "id", "semi").select(
        *_INSERT_COLUMNS
    )


def _compute_readiness(candidates: DataFrame, known_nodes: DataFrame) -> DataFrame:
    with_nodes = join_endpoints(
        candidates, known_nodes.withColumn("known", lit(True)), "left"
    )
    ready_at = when(
        col("src_known") & col("dst_known"),
        greatest("logged_at", "src_since", "dst_since"),
    )
    status = when(ready_at.isNull(), "pending").when(
        ready_at == col("logged_at"), "ready"
    )
    return with_nodes.select(
        *_INSERT_COLUMNS,
        ready_at.alias("ready_at"),
        status.otherwise("waited").alias("status"),
    )
