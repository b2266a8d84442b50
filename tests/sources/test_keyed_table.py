import pytest
from pyspark.sql.functions import col

from edgewright.runtime.jobs import JobError
from edgewright.sources import keyed_table
from edgewright.sources.keyed_table import KeyedTable
from tests.support import to_multiset, get_operator_output_columns, table

SCHEMA = "id bigint, name string"
INITIAL_ROWS = [(1, "a"), (1, "a again"), (2, "b"), (3, "c")]


@pytest.fixture
def stored(spark, tmp_path):
    target_table = KeyedTable(spark, str(tmp_path), "id")
    target_table.create(table(spark, SCHEMA, INITIAL_ROWS))
    return target_table


def merge(target_table, *rows, version=None):
    target_table.merge(
        table(target_table.spark, SCHEMA, rows), col("name").isNull(), version
    )


def test_merge_replaces_deletes_and_reinserts_all_rows_per_key(stored):
    merge(stored, (1, "new"), (2, None), (9, None))
    assert to_multiset(stored.read()) == to_multiset([(1, "new"), (3, "c")])
    merge(stored, (1, None), (2, "back"), (2, "back"))
    assert to_multiset(stored.read()) == to_multiset(
        [(2, "back"), (2, "back"), (3, "c")]
    )
    assert to_multiset(stored.read(before=1)) == to_multiset(INITIAL_ROWS)


def test_failed_merge_leaves_previous_version_readable(spark, stored):
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "id", "IF(id < 7, 'x', raise_error('stop')) AS name"
    )
    with pytest.raises(JobError):
        stored.merge(failing_df)
    assert to_multiset(stored.read()) == to_multiset(INITIAL_ROWS)
    merge(stored, (4, "d"))
    assert to_multiset(stored.read()) == to_multiset([*INITIAL_ROWS, (4, "d")])


def test_replayed_version_overwrites_first_attempt(stored):
    merge(stored, (4, "first attempt"), version=1)
    merge(stored, (5, "second attempt"), version=1)
    assert to_multiset(stored.read()) == to_multiset(
        [*INITIAL_ROWS, (5, "second attempt")]
    )


def test_merge_rejects_older_version_after_checkpoint_loss(stored):
    merge(stored, (4, "d"), version=5)
    with pytest.raises(JobError, match="which is at 5"):
        merge(stored, (4, "e"), version=1)


def test_compaction_preserves_rows(stored, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_CHANGE_SETS", 2)
    for key in (1, 2, 7):
        merge(stored, (key, "new"))
    assert all("00000003-snapshot" in path for path in stored.read().inputFiles())
    assert to_multiset(stored.read()) == to_multiset(
        [(1, "new"), (2, "new"), (3, "c"), (7, "new")]
    )
    assert to_multiset(stored.read(before=3)) == to_multiset(
        [(1, "new"), (2, "new"), (3, "c")]
    )


def test_create_empty_preserves_existing_rows(stored):
    stored.create_empty(SCHEMA)
    assert to_multiset(stored.read()) == to_multiset(INITIAL_ROWS)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(JobError, match="No table"):
        KeyedTable(spark, str(tmp_path / "absent"), "id").read()


def test_lookup_and_read_do_not_sort_snapshot(spark, as_at_scale, tmp_path):
    bucketed_table = KeyedTable(spark, str(tmp_path), "id", bucketed=True)
    bucketed_table.create(table(spark, SCHEMA, INITIAL_ROWS))
    keys_df = table(spark, "id bigint", [(1,), (2,)])
    assert not get_operator_output_columns(bucketed_table.rows_of(keys_df), "Sort")
    merge(bucketed_table, (2, "new"))
    assert not get_operator_output_columns(bucketed_table.read(), "Sort")
    matched_df = bucketed_table.rows_of(keys_df)
    assert to_multiset(matched_df) == to_multiset(
        [(1, "a"), (1, "a again"), (2, "new")]
    )
    assert not get_operator_output_columns(matched_df, "Union")
