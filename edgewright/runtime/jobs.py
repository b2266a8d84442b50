"""Concurrent execution and error reporting for Spark actions."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession


class JobError(RuntimeError):
    """Raised when a job step fails. The message names the step; the cause has the details."""


@contextmanager
def attempt(action: str) -> Iterator[None]:
    """Re-raise Spark failures as a `JobError` with the message "Could not <action>: <reason>"."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        cause = error.java_exception if isinstance(error, Py4JJavaError) else error
        reason = str(cause).partition("\n")[0]
        raise JobError(f"Could not {action}: {reason}") from error


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns their results in order. If any fail, the first failure is raised after all finish.
    """
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
