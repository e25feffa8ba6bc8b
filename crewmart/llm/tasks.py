"""Helpers for running NumPy code over corpus partitions in chunks of bounded size."""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, spark_partition_id

from crewmart.llm.kernels.texts import CHUNK_BYTES, chunk_slices

# Maximum number of partial sums per merge. Each can be several megabytes.
VECTOR_FAN_IN = 8

Shared = TypeVar("Shared")
Chunks = Iterator[pa.RecordBatch]


def broadcast_model(spark: SparkSession, model: Shared) -> Callable[[], Shared]:
    """Broadcast a model of bounded size. A task calls the returned function to get its own copy."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
    return lambda: cloudpickle.loads(pickled.value)


def map_chunks(
    df: DataFrame, func: Callable[[Chunks], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition in chunks sized by the ``text`` column. ``func`` yields dicts of columns."""

    def process_partition(batches: Chunks) -> Chunks:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_slices(batch["text"])
        )
        return (pa.record_batch(columns) for columns in func(chunks))

    return df.mapInArrow(process_partition, schema)


def apply_to_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], dict],
    text: Column,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to each chunk of texts and return a struct column. ``func`` and its model are broadcast."""
    get_func = broadcast_model(spark, func)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_chunk = get_func()
        for batch in batches:
            for chunk_slice in chunk_slices(batch, chunk_bytes):
                yield pa.record_batch(
                    process_chunk(batch[chunk_slice])
                ).to_struct_array()

    @arrow_udf(schema)
    def process_texts_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from process_batches(batches)
        # The Python worker is reused across jobs, and its allocators would otherwise retain this task's peak memory.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on the result.
    return process_texts_udf.asNondeterministic()(text)


def sum_over_partitions(
    df: DataFrame, func: Callable[[Chunks], np.ndarray], vector_size: int
) -> np.ndarray:
    """Sum the vectors of length ``vector_size`` that ``func`` returns per partition, using tree aggregation.

    Adjacent partitions are summed in order, so floating-point rounding does not depend on task completion order.
    """

    def serialize_vector(vector: np.ndarray) -> dict:
        return {"vector": [vector.astype(np.float64).tobytes()]}

    def sum_vectors(partials: pa.Table) -> np.ndarray:
        return sum(
            (
                np.frombuffer(vector.as_py())
                for vector in partials.sort_by("place")["vector"]
            ),
            np.zeros(vector_size),
        )

    def merge_partials(partials: pa.Table) -> pa.Table:
        return pa.table(
            {**serialize_vector(sum_vectors(partials)), "place": partials["parent"][:1]}
        )

    partial_sums = map_chunks(
        df, lambda chunks: [serialize_vector(func(chunks))], "vector binary"
    )
    partial_sums = partial_sums.withColumn("place", spark_partition_id())
    num_partials = df.rdd.getNumPartitions()
    while num_partials > VECTOR_FAN_IN:
        num_partials = math.ceil(num_partials / VECTOR_FAN_IN)
        grouped = partial_sums.withColumn(
            "parent", expr(f"place DIV {VECTOR_FAN_IN}")
        ).groupBy("parent")
        partial_sums = grouped.applyInArrow(
            merge_partials, "vector binary, place bigint"
        )
    return sum_vectors(partial_sums.toArrow())
