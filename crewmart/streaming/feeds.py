"""Streaming sources for employee records."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crewmart.model import SCHEMAS, SNAPSHOTS
from crewmart.sources.frames import to_ddl
from crewmart.sources.scratch import scratch_path, scratch_scope
from crewmart.sources.warehouse import Tables, Warehouse, open_tables
from crewmart.streaming.sinks import await_stream

REPLAY_BATCHES = 3
FILES_PER_REPLAY_BATCH = 4


def watch_deliveries(
    spark: SparkSession, inbox: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, using the snapshots table's schema."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[SNAPSHOTS]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(inbox))


def replay_deliveries(
    spark: SparkSession, folder: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay the stored snapshots as a stream of about ``num_batches`` micro-batches.

    A single-part table with enough files is streamed in place. Any other is first rewritten to scratch files.
    """
    tables = open_tables(spark, folder)
    snapshots_df = tables[SNAPSHOTS]
    part_paths = list(tables.parts(SNAPSHOTS).values())
    inbox = tables.folder.resolve(part_paths[0])
    if len(snapshots_df.inputFiles()) < max(num_batches, 2) or len(part_paths) > 1:
        inbox = scratch_path(spark, "replay")
        rows_per_file = math.ceil(
            snapshots_df.count() / (num_batches * FILES_PER_REPLAY_BATCH)
        )
        snapshots_df.write.option("maxRecordsPerFile", rows_per_file).parquet(inbox)
    files = spark.read.schema(snapshots_df.schema).parquet(inbox).inputFiles()
    return watch_deliveries(spark, inbox, math.ceil(len(files) / num_batches))


def run_replay(
    start_query: Callable[[DataFrame, Warehouse], StreamingQuery],
    folder: str,
    target: Warehouse,
) -> Tables:
    """Run a streaming query over all stored snapshots and return the resulting tables."""
    with scratch_scope(target.spark):
        return await_stream(
            start_query(replay_deliveries(target.spark, folder), target), target
        )
