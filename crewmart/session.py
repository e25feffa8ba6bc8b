"""Spark session setup and concurrent execution of independent actions."""

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create the Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    defaults = {
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
        # A load generates more classes than the default cache size of 100 and reuses them in every batch.
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.python.sql.dataFrameDebugging.enabled": False,
    }
    builder = SparkSession.builder.appName("crewmart").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def with_isolated_session(df: DataFrame, settings: Mapping[str, Any]) -> DataFrame:
    """Bind a batch or streaming DataFrame to a new session with ``settings``, leaving the caller's config unchanged."""
    source_session = df.sparkSession
    view_name = f"frame_{uuid.uuid4().hex}"
    isolated_session = source_session.newSession()
    for key, value in {**source_session.conf.getAll, **settings}.items():
        # Copy non-Spark settings too, since file systems and data formats use them.
        if not key.startswith("spark.") or source_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        reader = (
            isolated_session.readStream if df.isStreaming else isolated_session.read
        )
        return reader.table(
            f"{source_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        source_session.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent actions concurrently and return their results in submission order.

    A dimension write uses only one or two tasks, so running nine sequentially underutilizes the cluster.
    The actions inherit the caller's scratch scope and job group, and can be cancelled through that group.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
