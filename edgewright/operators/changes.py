"""Change data capture (CDC) operators: latest state, entity history and edge diffs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    equal_null,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from edgewright.runtime.ordering import (
    count_before,
    range_partition,
    max_before,
    min_after,
    with_running_aggregates,
)
from edgewright.schemas import EDGE_COLUMNS

# Changes are applied in this order, regardless of when they were logged or delivered.
CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    """Return whether a change is a delete. All other operations are full-row upserts."""
    return col("op").eqNullSafe("delete")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each `id` in a batch or streaming DataFrame.

    Uses an aggregation rather than a window, so each task shuffles only one change per ID.
    """
    value_cols = [name for name in changes.columns if name != "id"]
    latest = max_by(struct(*value_cols), struct(*CHANGE_ORDER))
    return changes.groupBy("id").agg(latest.alias("latest")).select("id", "latest.*")


def as_initial_changes(df: DataFrame) -> DataFrame:
    """Convert source rows to changes with null timestamps, so any real change supersedes them."""
    cdc_types = {"changed_at": "timestamp", "change_id": "bigint", "op": "string"}
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in cdc_types.items()}
    )


def build_entity_history(changes: DataFrame) -> DataFrame:
    """Build each entity's SCD Type 2 history, with validity periods and versions numbered from 1.

    No-op changes do not create a new version. A delete closes the current version.
    """
    state = when(~is_delete(), struct("name", "nodetype"))
    deduplicated = changes.select("id", *CHANGE_ORDER, state.alias("state")).distinct()
    partitioned = range_partition(deduplicated, ["id", *CHANGE_ORDER])
    lagged = with_running_aggregates(
        partitioned,
        "id",
        CHANGE_ORDER,
        previous=max_before(struct(*CHANGE_ORDER, "state")),
    )
    transitions = lagged.filter(~col("state").eqNullSafe(col("previous.state"))).drop(
        "previous"
    )
    is_upsert = col("state").isNotNull()
    periods = with_running_aggregates(
        transitions,
        "id",
        CHANGE_ORDER,
        earlier_versions=count_before(is_upsert),
        valid_to=min_after(col("changed_at")),
    )
    return periods.filter(is_upsert).select(
        "id",
        (col("earlier_versions") + 1).cast("int").alias("version"),
        "state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def compare_edges(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return relations whose edges differ, with their `old` and `new` edges as sorted arrays.

    The arrays stay small because a relation has at most two edges in an edge table.
    """
    edges = sort_array(collect_list(struct(*EDGE_COLUMNS)))
    before = old.groupBy("rel_id").agg(edges.alias("old"))
    after = new.groupBy("rel_id").agg(edges.alias("new"))
    differences = before.join(after, "rel_id", "full").filter(~equal_null("old", "new"))
    return differences.withColumns(
        {side: coalesce(side, array()) for side in ("old", "new")}
    )


def describe_differences(differences: DataFrame) -> DataFrame:
    """Classify each `compare_edges` row as added, removed or changed, and list changed columns."""

    def distinct_values(side: str, column: str) -> Column:
        return sort_array(array_distinct(col(side)[column]))

    n_old = size("old").cast("bigint")
    n_new = size("new").cast("bigint")
    in_both = (n_old > 0) & (n_new > 0)
    changed_cols = [
        when(
            in_both
            & (distinct_values("old", column) != distinct_values("new", column)),
            column,
        )
        for column in sorted(EDGE_COLUMNS)
    ]
    change_type = (
        when(in_both, "changed").when(n_old == 0, "added").otherwise("removed")
    )
    return differences.select(
        "rel_id",
        change_type.alias("change"),
        n_old.alias("n_old"),
        n_new.alias("n_new"),
        array_compact(array(*changed_cols)).alias("changed_columns"),
    )
