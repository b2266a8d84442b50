from types import SimpleNamespace

import pytest

from edgewright.runtime import files
from edgewright.runtime.jobs import JobError, run_concurrently
from edgewright.runtime.scratch import (
    IterationCheckpoint,
    materialize,
    scratch_root,
    stored_for_now,
)


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_root_uses_cluster_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_root(session) == "hdfs:///shared"


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        scratch_root(make_fake_cluster_session({}))


def test_materialize_writes_under_scratch_root(spark):
    assert all(
        scratch_root(spark) in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_iteration_checkpoint_retains_only_latest_state(spark):
    checkpoint = IterationCheckpoint()
    first_df = checkpoint.save(spark.range(3))
    first_files = first_df.inputFiles()
    second_df = checkpoint.save(first_df.union(first_df))
    assert second_df.count() == 6
    assert not any(files.exists(spark, path) for path in first_files)


def test_temporary_table_is_deleted_on_context_exit(spark):
    with stored_for_now(spark.range(3)) as temp_df:
        paths = temp_df.inputFiles()
        assert temp_df.count() == 3
    assert paths and not any(files.exists(spark, path) for path in paths)


def test_run_concurrently_propagates_failure(spark):
    def fail():
        materialize(
            spark.range(1).selectExpr("CAST(raise_error('broken') AS INT) AS x")
        )

    with pytest.raises(JobError, match="Could not write the table"):
        run_concurrently(spark, spark.range(3).count, fail)
