"""Exact top-k inner product search using tiled matrix multiplication, partial selection and tree aggregation."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    flatten,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from crewmart.llm.kernels.arrays import lengths_to_offsets
from crewmart.sources.scratch import materialize

# Maximum number of scores a task holds in memory at once.
MAX_SCORES_PER_BATCH = 1 << 20

# Maximum number of partial top-k lists per query in one merge.
FAN_IN = 32

MAX_SCORE = 2**63 - 1


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    exclude_own_id: bool = True,
    tile_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``match_id`` and ``score``.

    Queries and candidates are hash-partitioned into groups of about ``tile_rows``. Each pair of groups is a tile,
    whose task multiplies their matrices and keeps the top ``k`` scores per query. These lists are merged by tree
    aggregation. Nothing is broadcast, and duplicate vectors or ids do not cause skew.

    Ties are broken by the smaller id. If both inputs have integer vectors, scores are exact integers that saturate
    at the bigint limits. Shorter vectors are treated as zero-padded, so an empty vector scores 0. Rows with a null
    id, a null vector, or a null or non-finite component are ignored. Each duplicate query row gets its own
    results, and duplicate candidate rows can occupy several ranks.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    inputs = [
        df.select(id_col, vector_col).toDF("id", "vector")
        for df in (queries, candidates)
    ]
    is_integral = all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in inputs
    )
    element_type = "bigint" if is_integral else "double"
    blocks, num_blocks = _assign_groups(inputs[0], element_type, "block", tile_rows)
    shards, num_shards = _assign_groups(inputs[1], element_type, "shard", tile_rows)

    def replicate_to_tiles(df: DataFrame, group_col: str, num_groups: int):
        return df.withColumn(
            group_col, explode(sequence(lit(0), lit(num_groups - 1)))
        ).groupBy("block", "shard")

    query_type, match_type = (df.schema["id"].dataType.simpleString() for df in inputs)
    tiles = replicate_to_tiles(blocks, "shard", num_shards).cogroup(
        replicate_to_tiles(shards, "block", num_blocks)
    )
    top_k_lists = tiles.applyInArrow(
        lambda block, shard: _search_tile(block, shard, k, exclude_own_id),
        f"row bigint, id {query_type}, shard int, best array<struct<loss: {element_type}, match: {match_type}>>",
    )
    merged_top_k = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias(
        "best"
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / FAN_IN)
        top_k_lists = top_k_lists.groupBy(
            "row", "id", (col("shard") % num_shards).alias("shard")
        ).agg(merged_top_k)
    ranked = top_k_lists.select("id", posexplode(sort_array("best")))
    return ranked.selectExpr(
        "id AS query_id",
        "pos + 1 AS rank",
        "col.match AS match_id",
        "0 - col.loss AS score",
    )


def _assign_groups(
    df: DataFrame, element_type: str, group_col: str, group_size: int
) -> tuple[DataFrame, int]:
    """Assign valid rows to groups of about ``group_size`` and return them with the number of groups."""
    typed = df.withColumn("vector", col("vector").cast(f"array<{element_type}>"))
    is_finite = forall(
        "vector", lambda component: F.abs(component.cast("double")) < math.inf
    )
    valid_rows = typed.where(col("id").isNotNull() & is_finite)
    # Materialize so that the generated row ids are stable across task retries.
    materialized = materialize(
        valid_rows.withColumn("row", monotonically_increasing_id()), "vectors"
    )
    num_groups = max(1, math.ceil(materialized.count() / group_size))
    return (
        materialized.withColumn(
            group_col, pmod(xxhash64("row"), lit(num_groups)).cast("int")
        ),
        num_groups,
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    """Find each query's top ``k`` candidates in one shard. Scores are negated as ``loss`` so the best sorts first."""
    shard = shard.sort_by("id")
    queries, candidates = _to_matrices(block["vector"], shard["vector"])
    query_codes, candidate_codes = (
        pc.index_in(table["id"], shard["id"]).fill_null(-1).to_numpy()
        for table in (block, shard)
    )
    dtype = block["vector"].type.value_type.to_pandas_dtype()
    counts = np.zeros(len(block), np.int64)
    matches = [np.zeros(0, np.int64)]
    losses = [np.zeros(0, dtype)]
    batch_size = max(1, MAX_SCORES_PER_BATCH // max(1, len(shard)))
    for start in range(0, len(block) if len(shard) else 0, batch_size):
        batch_slice = slice(start, start + batch_size)
        scores = queries[batch_slice] @ candidates.T
        if scores.dtype == object:
            scores = scores.clip(-MAX_SCORE, MAX_SCORE)
        if exclude_own_id:
            scores[query_codes[batch_slice, None] == candidate_codes] = -math.inf
        rows, columns = _select_top_k(scores, min(k, len(shard)))
        counts[batch_slice] = np.bincount(rows, minlength=len(scores))
        matches.append(columns)
        losses.append(-scores[rows, columns].astype(dtype))
    top_k = {
        "loss": np.concatenate(losses),
        "match": shard["id"].take(np.concatenate(matches)).combine_chunks(),
    }
    top_k_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(counts), pa.record_batch(top_k).to_struct_array()
    )
    return block.select(["row", "id", "shard"]).append_column("best", top_k_lists)


def _to_matrices(*vector_arrays: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector arrays to equal-width matrices, using the fastest dtype that keeps integer products exact."""
    lengths_by_array = [
        pc.list_value_length(vectors).to_numpy() for vectors in vector_arrays
    ]
    width = min(int(lengths.max(initial=0)) for lengths in lengths_by_array)
    matrices = []
    for vectors, lengths in zip(vector_arrays, lengths_by_array):
        components = pc.list_flatten(vectors).to_numpy()
        indices = (lengths_to_offsets(lengths)[:-1, None] + np.arange(width)).clip(
            max=len(components) - 1
        )
        matrices.append(components[indices] * (np.arange(width) < lengths[:, None]))
    doubles = [matrix.astype(np.float64) for matrix in matrices]
    score_bound = width * math.prod(
        float(np.abs(matrix).max(initial=0)) for matrix in doubles
    )
    return (
        doubles
        if score_bound < 2**53 or matrices[0].dtype.kind == "f"
        else [matrix.astype(object) for matrix in matrices]
    )


def _select_top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``k`` highest scores per row, without sorting. Ties go to the earlier column."""
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > threshold
    is_tied = (scores == threshold) & (threshold > -math.inf)
    return np.nonzero(
        is_above
        | is_tied
        & (
            is_tied.cumsum(axis=1, dtype=np.int32)
            <= k - is_above.sum(axis=1, keepdims=True)
        )
    )
