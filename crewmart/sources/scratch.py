"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from crewmart.sources.filesystem import TemporaryFolder
from crewmart.sources.partitions import write_partitioned

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str, *, scoped: bool = True) -> str:
    """Return a unique path in the cluster's shared folder.

    Data written there is deleted when the application ends or, if ``scoped``, when the enclosing ``scratch_scope`` exits.
    """
    scope = _scope.get() if scoped else None
    return (scope or _get_application_folder(spark)).resolve(
        f"{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit. DataFrames derived from them must not be used afterwards."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).uri, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(
    frame: DataFrame, label: str = "step", partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to the shared folder as Parquet and read it back, so it is computed only once.

    This truncates the lineage, enables column pruning in later reads and gives Spark accurate size statistics.
    """
    return _write_and_read(frame, scratch_path(frame.sparkSession, label), partition_by)


def materialize_result(
    spark: SparkSession, job: Callable[[], DataFrame], label: str = "result"
) -> DataFrame:
    """Materialize the result of a multi-step job and clean up its intermediate results and shuffle files."""
    path = scratch_path(spark, label)
    with scratch_scope(spark):
        result = _write_and_read(job(), path)
    release_shuffles(spark)
    return result


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection on the driver so that executors can delete unused shuffle files.

    Spark detects unused shuffles only during garbage collection, which may otherwise not run for 30 minutes.
    """
    spark._jvm.System.gc()


def _write_and_read(
    frame: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    if partition_by:
        write_partitioned(frame, path, partition_by)
    else:
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        shared_folder = f"file://{tempfile.gettempdir()}"
    return _create_folder_with_exit_cleanup(spark, shared_folder)


@cache
def _create_folder_with_exit_cleanup(
    spark: SparkSession, shared: str
) -> TemporaryFolder:
    folder = TemporaryFolder(spark, shared, "crewmart")
    folder.remove_on_exit()
    return folder
