"""Duplicate detection and deduplication by key.

These use aggregations instead of window functions, so partial aggregation reduces a hot key to one row
per task before the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, xxhash64

from crewmart.operators.key_filter import KeyBloomFilter
from crewmart.sources.scratch import materialize


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row count in ``copies``. Null keys are ignored."""
    key_counts = (
        rows.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("copies"))
    )
    return key_counts.filter("copies > 1")


def get_rows_with_unique_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once."""
    non_key_aggs = [
        expr(f"first(`{name}`) AS `{name}`")
        for name in rows.columns
        if name not in keys
    ]
    grouped = rows.groupBy(*keys).agg(F.count("*").alias("_copies"), *non_key_aggs)
    return grouped.filter("_copies = 1").drop("_copies")


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order`` values."""
    return _deduplicate_by_key(rows, keys, order, F.max)


def earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the smallest ``order`` values."""
    return _deduplicate_by_key(rows, keys, order, F.min)


def resolve_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    dedup_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Deduplicate with ``dedup_fn`` (``latest`` or ``earliest``), optimized for wide rows with few duplicates.

    Only rows that pass a Bloom filter of duplicate key hashes are sorted and shuffled; the rest bypass the
    shuffle. ``rows`` is scanned several times, so it should come from a materialized table.
    """
    hashed = rows.withColumn("_key_hash", xxhash64(*keys))
    flagged = KeyBloomFilter(
        find_duplicate_keys(hashed, ["_key_hash"]), "_key_hash"
    ).flag(hashed, "_may_repeat")
    deduped = materialize(
        dedup_fn(
            flagged.filter("_may_repeat").drop("_key_hash", "_may_repeat"), keys, order
        ),
        "chosen",
    )
    return (
        flagged.filter("NOT _may_repeat")
        .drop("_key_hash", "_may_repeat")
        .union(deduped)
    )


def most_frequent(column: str, count: str) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    return expr(
        f"min(struct(-{count} AS rank, {column} AS choice)) FILTER (WHERE {column} IS NOT NULL)"
    )["choice"]


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_fn: Callable[[Column], Column],
) -> DataFrame:
    row_struct = struct(
        *order, *(name for name in rows.columns if name not in (*keys, *order))
    )
    deduped = rows.groupBy(*keys).agg(agg_fn(row_struct).alias("_row"))
    return deduped.selectExpr(
        *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in rows.columns)
    )
