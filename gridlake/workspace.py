"""Shared storage for intermediate job data that must survive executor failures."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gridlake.sources.files import resolve_hadoop_path

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

_DESTINATION: ContextVar[str | None] = ContextVar("destination", default=None)
_DISCARDED: ContextVar[list[str] | None] = ContextVar("discarded", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without one; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="gridlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path inside the shared folder."""
    path = _unused_path(spark, prefix)
    if (cleanup_paths := _DISCARDED.get()) is not None:
        cleanup_paths.append(path)
    return path


def _unused_path(spark: SparkSession, prefix: str) -> str:
    return f"{shared_folder(spark)}/gridlake/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def discarding_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, even after an error, delete only the scratch folders created in this context.

    Write results to an :func:`output_folder`, or to a scratch folder allocated before entering.
    """
    cleanup_paths: list[str] = []
    token = _DISCARDED.set(cleanup_paths)
    try:
        yield
    finally:
        _DISCARDED.reset(token)
        for path in cleanup_paths:
            file_system, hadoop_path = resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)


@contextmanager
def storing_in(folder: str) -> Iterator[None]:
    """Set ``folder`` as the output root for the tables and models of jobs run in this context."""
    token = _DESTINATION.set(folder.rstrip("/"))
    try:
        yield
    finally:
        _DESTINATION.reset(token)


def output_folder(spark: SparkSession, name: str | None = None) -> str:
    """Return a job's output path under the :func:`storing_in` root, or else a new unique folder."""
    root = _DESTINATION.get() or _unused_path(spark, "output")
    return f"{root}/{name}" if name else root


def checkpointed(table: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``table`` to the shared folder, truncating its lineage."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def written(table: DataFrame) -> DataFrame:
    """Materialize ``table`` as Parquet so the optimizer gets accurate size statistics.

    :func:`checkpointed` keeps the original plan's estimate, which iterative self-joins inflate.
    """
    path = scratch_folder(table.sparkSession, "intermediate")
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``action`` on the items concurrently so that small tables do not leave the cluster idle.

    Returns the results in input order, or raises the first failure after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
