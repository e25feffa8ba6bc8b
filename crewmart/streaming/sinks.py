"""Exactly-once micro-batch writes to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crewmart.session import with_isolated_session
from crewmart.sources.scratch import scratch_scope
from crewmart.sources.warehouse import Draft, Tables, Warehouse

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def start_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Draft, DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``apply_batch(draft, batch_df, batch_name)`` for each micro-batch and publish its changes.

    The batch id is committed with the tables, so a batch that Spark replays after a failure is
    detected and skipped. With a trigger ``interval`` such as ``"1 minute"``, the query keeps running.
    Without one, it stops after processing all available data.
    """
    last_batch_key = f"last_batch_of_{name}"

    def apply_once(draft: Draft, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > draft.state.get(last_batch_key, -1):
            apply_batch(draft, batch_df, f"{name}-{batch_id}")
            draft.state[last_batch_key] = batch_id
        else:
            # A stateful query commits its state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            warehouse.update(lambda draft: apply_once(draft, batch_df, batch_id))

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=warehouse.folder.resolve(f"streams/{name}"))


def with_state_partitions(stream_df: DataFrame, num_partitions: int) -> DataFrame:
    """Return the stream in an isolated session with ``num_partitions`` state store partitions.

    A query inherits its session's shuffle partition count at startup and writes files for every partition
    in every batch. The thousands of partitions used for batch loads would be excessive for small state.
    """
    return with_isolated_session(
        stream_df, {SHUFFLE_PARTITIONS_SETTING: num_partitions}
    )


def await_stream(query: StreamingQuery, warehouse: Warehouse) -> Tables:
    """Wait for a query started without a trigger interval to finish, and return the resulting tables."""
    query.awaitTermination()
    return warehouse.read()
