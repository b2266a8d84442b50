import pytest

from edgewright.runtime.files import list_names
from edgewright.runtime.jobs import run_concurrently
from edgewright.runtime.scratch import (
    keeps_only_result,
    materialize,
    save_table,
    scratch_root,
    scratch_scope,
)


def list_scratch_tables(spark) -> set[str]:
    return set(list_names(spark, scratch_root(spark)))


def test_failed_scope_deletes_only_its_own_scratch_tables(spark, tmp_path):
    existing_df = materialize(spark.range(2))
    tables_before = list_scratch_tables(spark)
    with pytest.raises(ZeroDivisionError), scratch_scope():
        (thread_df,) = run_concurrently(spark, lambda: materialize(spark.range(3)))
        result_df = save_table(thread_df, str(tmp_path / "result"))
        raise ZeroDivisionError
    assert list_scratch_tables(spark) == tables_before
    assert (existing_df.count(), result_df.count()) == (2, 3)


def test_job_result_is_retained_until_enclosing_scope_exits(spark):
    tables_before = list_scratch_tables(spark)
    with scratch_scope():
        result_df = keeps_only_result(
            lambda: materialize(materialize(spark.range(3)))
        )()
        assert result_df.count() == 3
        assert len(list_scratch_tables(spark) - tables_before) == 1
    assert list_scratch_tables(spark) == tables_before
