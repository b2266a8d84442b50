"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates the lineage of a long job, protects against executor loss, and gives
Spark's planner accurate size statistics for choosing broadcast joins.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any, NamedTuple, ParamSpec

from pyspark.sql import Column, DataFrame, SparkSession

from edgewright.runtime.files import resolve_path
from edgewright.runtime.jobs import JobError, attempt

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")


class _OwnFolder(NamedTuple):
    """A uniquely named directory owned by this run. Cleanup never deletes any other path."""

    spark: SparkSession
    path: str

    @classmethod
    def new(cls, spark: SparkSession, prefix: str) -> "_OwnFolder":
        return cls(spark, f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}")

    def tie_to_scope(self) -> "_OwnFolder":
        if (scratch_dirs := _SCOPE.get()) is not None:
            scratch_dirs.append(self)
        return self

    def remove(self) -> None:
        fs, hadoop_path = resolve_path(self.spark, self.path)
        fs.delete(hadoop_path, True)


_SCOPE: ContextVar[list[_OwnFolder] | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise JobError(f"Set {CHECKPOINT_SETTING} to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="edgewright-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return _OwnFolder.new(spark, prefix).tie_to_scope().path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all scratch directories created within this context.

    DataFrames backed by them become unreadable, so write results to their destination first.
    """
    scratch_dirs: list[_OwnFolder] = []
    token = _SCOPE.set(scratch_dirs)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def keeps_only_result(
    job: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate scratch tables."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with scratch_scope():
            rows = job(*args, **kwargs)
            result_dir = _OwnFolder.new(rows.sparkSession, "table")
            result = save_table(rows, result_dir.path)
        result_dir.tie_to_scope()
        return result

    return wrapper


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite `path` with `rows` as Parquet and return a DataFrame that reads it back."""
    with attempt(f"write the table {path}"):
        rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table to avoid recomputation, and return that table."""
    return save_table(rows, scratch_folder(rows.sparkSession, "table"))


def collect_metrics(rows: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Evaluate named aggregates over all rows and return them as a dict."""
    return (
        rows.agg(*[expr.alias(name) for name, expr in metrics.items()]).first().asDict()
    )


class IterationCheckpoint:
    """A checkpoint for iterative jobs that retains only the latest state on disk."""

    def __init__(self) -> None:
        self._folder: _OwnFolder | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Write the new state, then delete the previous checkpoint."""
        state_dir = _OwnFolder.new(rows.sparkSession, "state").tie_to_scope()
        saved = save_table(rows, state_dir.path)
        self.discard()
        self._folder = state_dir
        return saved

    def discard(self) -> None:
        """Delete the latest checkpoint, if any."""
        if self._folder is not None:
            self._folder.remove()
            self._folder = None


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` in a temporary scratch table that is deleted on exit."""
    checkpoint = IterationCheckpoint()
    try:
        yield checkpoint.save(rows)
    finally:
        checkpoint.discard()
