"""Deduplication of long substrings across a corpus, using run-length compressed suffix indexes.

An index of the whole corpus would not fit on one machine, so the corpus is partitioned such that identical
windows (substrings of the minimum length) are co-located:

1. Each window has an *anchor*, shared by identical windows. Windows whose anchor occurs only once are pruned.
2. Each remaining anchor is assigned a *bucket* (the ``home`` column), keyed by a block of a document containing
   it or, for a frequent anchor, by the anchor itself. Adjacent windows in the same bucket are extracted as one
   *passage*, so duplicated regions are shuffled as a unit.
3. The distinct passages of several buckets form a highly repetitive shard. Its task builds the run-length
   compressed Burrows-Wheeler transform, streams the matching statistics and flags the long matches.

A bucket too large for one index, such as at the boundary of boilerplate shared by millions of documents,
is split into individual windows, which are counted by hash.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sort_array,
    struct,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)

from crewmart.llm.documents import (
    join_results,
    select_keyed_texts,
    row_key,
    sanitize_utf8,
)
from crewmart.llm.kernels.arrays import (
    lengths_to_offsets,
    is_run_start,
    lengths_to_row_indices,
    concat_ranges,
)
from crewmart.llm.kernels.passages import iter_anchored_runs, find_repeated_runs
from crewmart.llm.kernels.texts import Texts
from crewmart.llm.tasks import Chunks, map_chunks
from crewmart.operators.key_filter import KeyBloomFilter
from crewmart.sources.scratch import materialize, materialize_result

BLOCK_BYTES = 2048
FREQUENT_ANCHOR_THRESHOLD = 128
SHARD_BYTES = 1 << 17
MAX_BUCKET_BYTES = 1 << 21


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    max_home_bytes: int = MAX_BUCKET_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Adds ``removed_spans`` (maximal runs, with ``start`` and ``stop`` as UTF-8 byte offsets), ``n_removed``,
    ``kept_bytes`` and ``kept_text``. Partially removed characters are also dropped from ``kept_text``.

    All occurrences are removed, including overlapping ones and repeats within a document. Substrings are matched
    against the original input and never cross document boundaries. A null text is treated as empty, but its
    ``kept_text`` is null. Each row is a separate document regardless of id, so duplicate rows also count as repeats.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    spark = docs.sparkSession
    texts = select_keyed_texts(docs, id_col, text_col)

    def find_spans() -> DataFrame:
        passages = materialize_result(
            spark, lambda: _extract_candidate_passages(texts, min_bytes), "passages"
        )
        repeats = materialize(
            _find_repeats(passages, min_bytes, max_home_bytes), "marks"
        )
        span = expr(
            f"struct(start + first AS start, start + first + count + {min_bytes - 1} AS stop)"
        )
        doc_spans = (
            passages.drop("text")
            .join(repeats, ["home", "digest"])
            .select("key", span.alias("span"))
        )
        spans = doc_spans.groupBy("key").agg(
            sort_array(collect_set("span")).alias("spans")
        )
        return spans.select("key", _merge_spans(col("spans")).alias("removed_spans"))

    docs_with_spans = join_results(
        docs, row_key(id_col, text_col), materialize_result(spark, find_spans, "spans")
    )
    spans = coalesce("removed_spans", array())
    parts = _split_around_spans(sanitize_utf8(text_col).cast("binary"), spans)
    return docs_with_spans.withColumns(
        {
            "removed_spans": spans,
            "n_removed": aggregate(
                spans,
                lit(0).cast("bigint"),
                lambda acc, span: acc + span["stop"] - span["start"],
            ),
            "kept_bytes": array_join(parts, "").cast("binary"),
            "kept_text": when(
                col(text_col).isNotNull(),
                array_join(transform(parts, _trim_partial_characters), ""),
            ),
        }
    )


def _extract_candidate_passages(texts: DataFrame, window_bytes: int) -> DataFrame:
    """Extract the passages that may contain a repeated window.

    Returns the columns ``key``, ``start``, ``home``, ``text``, ``size`` and ``digest``.
    """
    candidate_runs = materialize_result(
        texts.sparkSession, lambda: _find_candidate_runs(texts, window_bytes), "wanted"
    )
    candidate_docs = (
        KeyBloomFilter(candidate_runs, "key").keep(texts).join(candidate_runs, "key")
    )
    passages = map_chunks(
        candidate_docs,
        lambda chunks: _slice_passages(chunks, window_bytes),
        "key binary, start int, home bigint, text binary",
    )
    return passages.withColumns({"size": length("text"), "digest": xxhash64("text")})


def _find_candidate_runs(texts: DataFrame, window_bytes: int) -> DataFrame:
    """Return each document's sorted ``runs`` of windows with a non-unique anchor, each with its bucket."""
    schema = "key binary, firsts array<int>, counts array<int>, anchors array<bigint>"
    doc_anchors = materialize(
        map_chunks(
            texts, lambda chunks: _compute_anchors(chunks, window_bytes), schema
        ),
        "anchors",
    )
    runs = doc_anchors.selectExpr(
        "key", "posexplode(anchors) AS (place, anchor)", "firsts", "counts"
    ).selectExpr("key", "anchor", "firsts[place] AS first", "counts[place] AS count")
    repeated_anchors = materialize(
        runs.groupBy("anchor").count().filter("count > 1").drop("count"), "shared"
    )
    runs = materialize(KeyBloomFilter(repeated_anchors, "anchor").keep(runs), "runs")

    # Taking the minimum hash selects the same document throughout a region shared by several documents.
    block_key = expr(f"min(xxhash64(key) ^ (first DIV {BLOCK_BYTES}))")
    bucket_key = when(count("*") > FREQUENT_ANCHOR_THRESHOLD, col("anchor")).when(
        count("*") > 1, block_key
    )
    anchor_buckets = materialize(
        runs.groupBy("anchor").agg(bucket_key.alias("home")).dropna(), "homes"
    )
    sorted_runs = sort_array(collect_set(struct("first", "count", "home")))
    return (
        runs.join(anchor_buckets, "anchor")
        .groupBy("key")
        .agg(sorted_runs.alias("runs"))
    )


def _find_repeats(
    passages: DataFrame, window_bytes: int, max_home_bytes: int
) -> DataFrame:
    """Find the runs of repeated windows (``first``, ``count``) in each distinct passage (``home``, ``digest``)."""
    bucket_sizes = (
        passages.select("home", "digest", "size")
        .distinct()
        .groupBy("home")
        .agg(F.sum("size").alias("load"))
    )
    bucket_sizes = materialize(bucket_sizes, "loads")
    total_bytes, largest_bytes = bucket_sizes.agg(
        coalesce(F.sum("load"), lit(1)), coalesce(F.max("load"), lit(0))
    ).first()
    num_shards = math.ceil(total_bytes / SHARD_BYTES)
    if largest_bytes <= max_home_bytes:
        return _find_repeats_by_index(passages, window_bytes, num_shards)
    skewed_buckets = materialize(
        bucket_sizes.filter(col("load") > max_home_bytes), "crowded"
    )
    indexed_repeats = _find_repeats_by_index(
        passages.join(skewed_buckets, "home", "anti"), window_bytes, num_shards
    )
    return indexed_repeats.unionByName(
        _find_repeats_by_window(
            passages.join(skewed_buckets, "home", "semi"), window_bytes
        )
    )


def _find_repeats_by_index(
    passages: DataFrame, window_bytes: int, num_shards: int
) -> DataFrame:
    def find_shard_repeats(shard: pa.Table) -> pa.Table:
        texts = Texts.of(shard["text"].combine_chunks())
        rows, starts, counts = find_repeated_runs(
            texts, shard["copies"].to_numpy(), window_bytes
        )
        return pa.table(
            {
                **{name: shard[name].take(rows) for name in ("home", "digest")},
                "first": starts,
                "count": counts,
            }
        )

    sharded = _deduplicate_passages(passages).withColumn(
        "shard", pmod(xxhash64("home"), lit(num_shards))
    )
    return sharded.groupBy("shard").applyInArrow(
        find_shard_repeats, "home bigint, digest bigint, first int, count int"
    )


def _find_repeats_by_window(passages: DataFrame, window_bytes: int) -> DataFrame:
    def hash_windows(chunks: Chunks) -> Iterator[dict]:
        for chunk in chunks:
            for (rows, starts, _), hashes in iter_anchored_runs(
                Texts.of(chunk["text"]), window_bytes, anchor_bytes=window_bytes
            ):
                passage_columns = {
                    name: chunk[name].take(rows)
                    for name in ("home", "digest", "copies")
                }
                yield {**passage_columns, "first": starts, "hash": hashes}

    schema = "home bigint, digest bigint, copies bigint, first int, hash bigint"
    windows = materialize(
        map_chunks(_deduplicate_passages(passages), hash_windows, schema), "windows"
    )
    hash_counts = windows.groupBy("home", "hash").agg(F.sum("copies").alias("total"))
    repeated = windows.join(
        materialize(hash_counts.filter("total > 1"), "repeated"),
        ["home", "hash"],
        "semi",
    )
    # Merge adjacent windows so a heavily duplicated passage does not join to one row per window for every copy.
    unit_spans = sort_array(
        collect_list(expr("struct(first AS start, first + 1 AS stop)"))
    )
    passage_spans = repeated.groupBy("home", "digest").agg(unit_spans.alias("singles"))
    runs = passage_spans.select("home", "digest", inline(_merge_spans(col("singles"))))
    return runs.selectExpr("home", "digest", "start AS first", "stop - start AS count")


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    return passages.groupBy("home", "digest", "text").agg(count("*").alias("copies"))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and stops must be in ascending order."""
    first_spans = F.filter(
        spans,
        lambda span, i: ~(get(spans, i - 1)["stop"] >= span["start"]).eqNullSafe(True),
    )
    last_spans = F.filter(
        spans,
        lambda span, i: ~(get(spans, i + 1)["start"] <= span["stop"]).eqNullSafe(True),
    )
    return zip_with(
        first_spans,
        last_spans,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _split_around_spans(content: Column, spans: Column) -> Column:
    """Return the substrings before, between and after the spans. They may start or end mid-character."""
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], length(content))

    def extract_parts(data: Column) -> Column:
        return zip_with(
            starts,
            stops,
            lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
        )

    # Bind the content to a lambda variable so it is evaluated once rather than once per part.
    return transform(array(content), extract_parts)[0]


def _trim_partial_characters(part: Column) -> Column:
    return coalesce(
        try_validate_utf8(part),
        btrim(make_valid_utf8(part), lit("\N{REPLACEMENT CHARACTER}")),
    )


def _compute_anchors(chunks: Chunks, window_bytes: int) -> Iterator[dict]:
    for chunk in chunks:
        for (rows, *runs), anchors in iter_anchored_runs(
            Texts.of(chunk["text"]), window_bytes, math.ceil(window_bytes * 0.32)
        ):
            doc_starts = np.flatnonzero(is_run_start(rows))
            list_arrays = (
                pa.ListArray.from_arrays(np.append(doc_starts, len(rows)), values)
                for values in (*runs, anchors)
            )
            yield {
                "key": chunk["key"].take(rows[doc_starts]),
                **dict(zip(("firsts", "counts", "anchors"), list_arrays)),
            }


def _slice_passages(chunks: Chunks, window_bytes: int) -> Iterator[dict]:
    """Merge each document's adjacent runs in the same bucket and extract the bytes their windows cover."""
    for chunk in chunks:
        texts = Texts.of(chunk["text"])
        rows = lengths_to_row_indices(pc.list_value_length(chunk["runs"]).to_numpy())
        starts, counts, buckets = (
            field.to_numpy() for field in chunk["runs"].flatten().flatten()
        )
        is_passage_start = (
            is_run_start(rows)
            | is_run_start(buckets)
            | (starts != np.roll(starts + counts, 1))
        )
        sizes = (
            np.add.reduceat(counts, np.flatnonzero(is_passage_start), dtype=np.int64)
            + window_bytes
            - 1
        )
        content = texts.data[
            concat_ranges(
                texts.offsets[rows[is_passage_start]] + starts[is_passage_start], sizes
            )
        ]
        yield {
            "key": chunk["key"].take(rows[is_passage_start]),
            "start": starts[is_passage_start],
            "home": buckets[is_passage_start],
            "text": Texts(content, lengths_to_offsets(sizes))
            .to_arrow()
            .cast(pa.binary()),
        }
