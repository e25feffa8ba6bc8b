"""Lookup joins that broadcast small tables and fall back to salted joins to handle key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    sequence,
    spark_partition_id,
)

from crewmart.operators.key_filter import KeyBloomFilter
from crewmart.sources.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.crewmart.broadcastBytes"
BROADCAST_BYTES = 16 * 1024 * 1024

# Maximum size to process in a single task, as a fraction of the broadcast threshold.
SINGLE_TASK_FRACTION = 1 / 16

# The most frequent keys are salted. Any other key then has under 0.1% of the rows.
MAX_HOT_KEYS = 1000
NUM_SALTS = 256


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame is small enough to broadcast.

    The size is estimated from the source files and ignores filters and aggregations, so it may be
    an overestimate. ``materialize`` the DataFrame first for an accurate size.
    """
    return _size_in_bytes(df) <= _broadcast_limit(df)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether a DataFrame is too small to justify the overhead of multiple tasks."""
    return _size_in_bytes(df) <= _broadcast_limit(df) * SINGLE_TASK_FRACTION


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition, so Spark can aggregate, join and sort it without a shuffle."""
    return df.coalesce(1) if fits_one_task(df) else df


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per join key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. A null key matches nothing unless
    ``null_safe`` is set. A small table is broadcast to avoid shuffling ``rows``. Otherwise both
    sides are shuffled, and hot keys are salted to spread them across tasks.
    """
    if not fits_broadcast(table):
        table = materialize(table, "lookup")
        if not fits_broadcast(table):
            return _salted_join(rows, table, on, how, null_safe)
    return join_on(rows, broadcast(table), on, how, null_safe=null_safe)


def sparse_lookup(
    rows: DataFrame, table: DataFrame, on: str, how: str = "left"
) -> DataFrame:
    """Run a ``left`` or ``inner`` ``lookup`` against a table that matches only a small fraction of the rows.

    If the table is too large to broadcast, a fixed-size Bloom filter selects the candidate rows.
    These are shuffled once and their join result is materialized. All other rows bypass the shuffle.
    """
    if not fits_broadcast(table):
        table = materialize(table, "lookup")
    if fits_broadcast(table):
        return lookup(rows, table, [on], how)
    flagged = KeyBloomFilter(table, on).flag(rows, "_candidate")
    joined = materialize(
        _salted_join(flagged.filter("_candidate"), table, [on], how, null_safe=False),
        "candidates",
    )
    return (
        joined
        if how == "inner"
        else union_all([joined, flagged.filter("NOT _candidate")])
    ).drop("_candidate")


def join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, *, null_safe: bool
) -> DataFrame:
    """Join on shared column names, keeping the left side's join keys. With ``null_safe``, null keys match."""
    if not null_safe:
        return left.join(right, list(on), how)
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _size_in_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES)))


def _salted_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    top_keys = (
        rows.groupBy(*on)
        .agg(count("*").alias("_hot"))
        .orderBy(desc("_hot"))
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(materialize(top_keys, "hot-keys"))
    num_salts = least(coalesce("_hot", lit(1)), lit(NUM_SALTS))
    # Salting by partition id spreads even identical rows, and is deterministic across task retries.
    salted = join_on(rows, hot_keys, on, "left", null_safe=True).withColumn(
        "_salt", spark_partition_id() % num_salts
    )
    replicated = join_on(table, hot_keys, on, "left", null_safe=True).withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    joined = join_on(
        salted.drop("_hot"),
        replicated.drop("_hot"),
        [*on, "_salt"],
        how,
        null_safe=null_safe,
    )
    return joined.drop("_salt")
