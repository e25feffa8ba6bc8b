"""Incremental appends and upserts that apply a micro-batch without rewriting the whole table.

A batch adds parts named ``<prefix>-<batch number>``. Small parts with the same prefix are compacted once their
total size is large relative to the preceding part. As a result, the part count and write amplification grow
only logarithmically with table size.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_format,
    isnotnull,
    isnull,
    lit,
    struct,
)

from crewmart.operators.duplicates import earliest, latest, resolve_duplicates
from crewmart.operators.joins import lookup, union_all
from crewmart.operators.key_filter import KeyBloomFilter
from crewmart.session import run_concurrently
from crewmart.sources.partitions import MAX_OPEN_FILES
from crewmart.sources.scratch import materialize
from crewmart.sources.warehouse import DEFAULT_PART, Draft

# A part is compacted with later parts once there are at least this many, totalling this many times its size.
COMPACTION_SIZE_RATIO = 3

# Maximum number of prefixes compacted per batch. The rest are deferred until their next write.
MERGES_PER_BATCH = 16


class UpsertResult(NamedTuple):
    """The rows written by an upsert, and the key, ordering and ``recall`` columns of the rows they replace."""

    added: DataFrame
    replaced: DataFrame


def append(draft: Draft, table: str, batch_name: str, df: DataFrame) -> DataFrame:
    """Append rows to a table and read them back from storage."""
    draft.put(table, batch_name, df)
    added_df = draft.read_parts(table, [batch_name])
    compact(draft, table, [batch_name])
    return added_df


def append_deduplicated(
    draft: Draft, table: str, batch_name: str, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate a batch, append the rows with new keys, and return the whole deduplicated batch.

    Duplicates are identical in all columns, including ``received_at``. Parts are therefore prefixed by arrival
    date, and only the keys for the batch's dates are read, however late a duplicate arrives.

    Duplicates are detected by key alone. Full rows are shuffled only if they may be duplicated within the batch,
    if their date is a small share of the batch, or if the batch repeats too many existing keys to broadcast.
    """
    arrival_day = coalesce(date_format("received_at", "yyyyMMdd"), lit("undated"))
    batch_df = materialize(df, "batch")
    deduplicated_df, day_counts = run_concurrently(
        draft.spark,
        lambda: resolve_duplicates(batch_df, keys, [], earliest),
        lambda: dict(batch_df.groupBy(arrival_day).count().collect()),
    )
    new_df = deduplicated_df
    total_rows = sum(day_counts.values())
    # A part without a date prefix may contain rows from any date.
    if parts := [
        part
        for part in draft.parts(table)
        if "_" not in part or part.partition("_")[0] in day_counts
    ]:
        existing_keys_df = (
            draft.read_parts(table, parts)
            .select(*keys)
            .join(batch_df, list(keys), "semi")
        )
        new_df = lookup(
            deduplicated_df, materialize(existing_keys_df, "seen"), keys, "anti"
        ).select(*df.columns)
    large_parts = [
        f"{day}_{batch_name}"
        for day, count in day_counts.items()
        if count * MAX_OPEN_FILES > total_rows
    ]
    draft.put_by(table, concat(arrival_day, lit(f"_{batch_name}")), new_df, large_parts)
    compact(draft, table, (f"{day}_{batch_name}" for day in day_counts))
    return deduplicated_df


def upsert(
    draft: Draft,
    table: str,
    batch_name: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    keep_first: bool = False,
    recall: Sequence[str] = (),
) -> UpsertResult:
    """Upsert a batch, keeping the row with the highest ``order_by`` values per key (lowest with ``keep_first``).

    Only the key, ordering and ``recall`` columns of the target are read. If it has more rows than the batch, a
    Bloom filter on the batch's keys prunes it before the shuffle. Only inserts and updates are written, superseding
    existing rows. ``df`` is shuffled once but read several times, so it should be materialized.
    """
    if DEFAULT_PART in draft.parts(table):
        raise ValueError(
            f"{table} was written by a full load, so a stream cannot keep it"
        )
    if table in draft:
        target_df = draft.read_parts(table, draft.parts(table))
        if target_df.count() > df.count():
            target_df = (
                KeyBloomFilter(df, keys[0])
                .flag(target_df, "_offered")
                .filter(col("_offered") | isnull(keys[0]))
            )
        changes_df = _find_keys_to_upsert(
            df, target_df.select(*keys, *order_by, *recall), keys, order_by, keep_first
        )
        changes_df = materialize(changes_df, "won") if recall else changes_df
        upserts_df = changes_df.select(*keys, "offer.*").select(*df.columns)
        replaced_df = changes_df.filter("rival IS NOT NULL").select(*keys, "rival.*")
    else:
        upserts_df = (earliest if keep_first else latest)(df, keys, order_by)
        replaced_df = df.select(*keys, *order_by, *recall).limit(0)
    draft.overlay(table, batch_name, upserts_df, keys)
    added_df = draft.read_parts(table, [batch_name])
    compact(draft, table, [batch_name])
    return UpsertResult(added_df, replaced_df)


def compact(draft: Draft, table: str, new_parts: Iterable[str]) -> None:
    """For each prefix in ``new_parts``, merge the most recent parts if they meet the compaction threshold."""
    prefixes = {_get_part_prefix(part) for part in new_parts}
    parts_by_prefix = defaultdict(list)
    for part in draft.parts(table):
        if _get_part_prefix(part) in prefixes:
            parts_by_prefix[_get_part_prefix(part)].append(part)
    candidates = sorted(
        filter(
            None,
            (
                _select_parts_to_compact(draft, table, parts)
                for parts in parts_by_prefix.values()
            ),
        ),
        key=len,
        reverse=True,
    )
    if candidates:
        run_concurrently(
            draft.spark,
            *(
                partial(draft.merge_parts, table, parts)
                for parts in candidates[:MERGES_PER_BATCH]
            ),
        )


def _find_keys_to_upsert(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    keep_first: bool,
) -> DataFrame:
    """Return keys that are new, or whose top source row (``offer``) supersedes the top target row (``rival``)."""

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(
            *keys, struct(*order_by, *df.drop(*keys, *order_by).columns).alias(name)
        )

    sides = ("offer", "rival")
    agg_func = F.min if keep_first else F.max
    combined_df = union_all(map(pack_as_struct, (source_df, target_df), sides))
    paired_df = combined_df.groupBy(*keys).agg(
        *(agg_func(side).alias(side) for side in sides)
    )
    source_order, target_order = (
        struct(*(col(side)[name].alias(name) for name in order_by)) for side in sides
    )
    return paired_df.filter(
        isnotnull("offer")
        & (
            isnull("rival")
            | (
                source_order < target_order
                if keep_first
                else source_order > target_order
            )
        )
    )


def _select_parts_to_compact(draft: Draft, table: str, parts: list[str]) -> list[str]:
    if len(parts) <= COMPACTION_SIZE_RATIO:
        return []
    sizes = [draft.folder.size(draft.parts(table)[part]) for part in parts]
    start_indices = (
        i
        for i in range(len(parts) - COMPACTION_SIZE_RATIO)
        if COMPACTION_SIZE_RATIO * sizes[i] <= sum(sizes[i + 1 :])
    )
    return parts[next(start_indices, len(parts)) :]


def _get_part_prefix(part: str) -> str:
    return part.rpartition("-")[0]
