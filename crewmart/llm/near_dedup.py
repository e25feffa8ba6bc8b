"""Near-duplicate detection using fast similarity sketching, LSH banding and exact verification.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates add no further cost.
2. Nodes whose sketches match in a band share a *bucket*. Each member is verified against only the bucket's
   representative (its *hub*), using the full shingle sets. The resulting edges form connected components.
3. Two non-hub members of a bucket that end up in different components may still be similar. All such
   nodes go through an exact prefix-filter join that looks only for cross-component edges.

This yields the same components as verifying all pairs in every bucket, without ever collecting a bucket
in one task or expanding it into pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    monotonically_increasing_id,
    row_number,
    struct,
)

from crewmart.llm.documents import (
    join_results,
    select_one_row_per_key,
    row_key,
    sanitize_utf8,
    with_texts,
    exclude_keys,
)
from crewmart.llm.kernels.arrays import lengths_to_row_indices
from crewmart.llm.kernels.sketches import ShingleSets, band_hashes
from crewmart.llm.tasks import Chunks, map_chunks
from crewmart.operators.graphs import connected_components
from crewmart.operators.key_filter import KeyBloomFilter
from crewmart.sources.scratch import materialize, materialize_result, release_shuffles

BINS_PER_BAND = 5

# Target false negative rate: the band count is set so that a pair at the threshold shares no bucket about this often.
MISS_RATE = 1e-6


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are near-duplicates if the Jaccard similarity of their shingle sets is at least ``threshold``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words`` consecutive
    words, or all words of a shorter text, and is identified by a 52-bit hash.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0.5 <= self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and the threshold must be from 0.5 to 1"
            )

    @property
    def bands(self) -> int:
        return (
            1
            if self.threshold == 1
            else math.ceil(math.log(MISS_RATE, 1 - self.threshold**BINS_PER_BAND))
        )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def group_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Null texts and texts without words have no shingles and never match. Texts are compared in full,
    regardless of length. Each row is matched on its own text, even if its id is null or duplicated.
    ``component_id`` is null only if every id in the group is null.
    """
    groups = _build_duplicate_groups(docs, config, id_col, text_col)
    return join_results(
        docs,
        row_key(id_col, text_col),
        groups.selectExpr("key", "n_shingles", "keeper.id AS component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one unmodified row per ``group_near_duplicates`` group, choosing one with the smallest id.

    Rows without words are all kept, except that they are deduplicated by id and text.
    """
    key = row_key(id_col, text_col)
    groups = _build_duplicate_groups(docs, config, id_col, text_col)
    unique_docs = exclude_keys(
        docs, key, groups.filter("key <> keeper.key OR repeated")
    )
    duplicate_keys = groups.filter("key = keeper.key AND repeated")
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.union(select_one_row_per_key(docs, key, duplicate_keys))
    )


def _build_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return ``n_shingles``, a ``repeated`` flag and the group's canonical id and key (``keeper``) for each ``key``."""
    key = row_key(id_col, text_col).alias("key")
    text = sanitize_utf8(text_col).alias("text")
    texts = docs.select(key, col(id_col).alias("id"), text)
    id_type = texts.schema["id"].dataType.simpleString()
    schema = f"key binary, id {id_type}, size bigint, fingerprint binary, buckets array<bigint>"

    def build_groups() -> DataFrame:
        raw_sketches = map_chunks(
            texts, lambda chunks: _sketch_chunks(chunks, config), schema
        )
        sketches = materialize(
            raw_sketches.withColumn("row", monotonically_increasing_id()), "sketches"
        )
        first_doc = F.min(
            struct(col("id").isNull().alias("unnamed"), "id", "key")
        ).alias("first")
        nodes = sketches.filter("size > 0").groupBy("fingerprint", "size")
        nodes = materialize(
            nodes.agg(
                F.min("row").alias("node"), first_doc, first("buckets").alias("buckets")
            ),
            "nodes",
        )

        components = _with_roots(
            nodes.select("fingerprint", "node", "first"),
            _find_components(nodes, texts, config),
        )
        components = materialize(components, "rooted")
        canonical_docs = materialize(
            components.groupBy("root").agg(F.min("first").alias("keeper")), "keepers"
        )
        assignments = sketches.join(
            components.join(canonical_docs, "root"), "fingerprint", "left"
        )
        canonical = coalesce(
            "keeper", struct(col("id").isNull().alias("unnamed"), "id", "key")
        ).alias("keeper")
        return assignments.groupBy(
            "key", col("size").alias("n_shingles"), canonical
        ).agg(expr("count(*) > 1 AS repeated"))

    return materialize_result(docs.sparkSession, build_groups, "groups")


def _find_components(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is directly or transitively connected to a smaller node."""
    members = _get_bucket_members(nodes)
    candidate_nodes = nodes.join(members.select("node").distinct(), "node").select(
        "first.key", "node", "size"
    )
    node_texts = with_texts(materialize(candidate_nodes, "wanted"), texts.drop("id"))
    node_texts = materialize(node_texts.drop("key"), "node-texts")
    release_shuffles(nodes.sparkSession)

    hub_pairs = members.filter("node <> hub")
    roots = connected_components(
        _verify_pairs(hub_pairs.select("node", "hub"), node_texts, config)
    )
    release_shuffles(nodes.sparkSession)

    member_roots = materialize(_with_roots(hub_pairs, roots), "spokes")
    split_buckets = (
        member_roots.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("divided"))
        .filter("divided")
    )
    unresolved_nodes = (
        member_roots.join(materialize(split_buckets, "divided"), "bucket")
        .select("node", "root")
        .distinct()
    )
    pairs = materialize(
        _find_prefix_pairs(node_texts.join(unresolved_nodes, "node"), config), "pairs"
    )
    if pairs.isEmpty():
        return roots
    return connected_components(roots.union(_verify_pairs(pairs, node_texts, config)))


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the ``bucket``, ``node`` and ``hub`` for each member of a bucket with more than one node.

    The hub is the member with the largest total bucket size, since it is the most likely to match the others.
    """
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    members = (
        KeyBloomFilter(shared_buckets, "bucket")
        .keep(entries)
        .join(shared_buckets, "bucket")
    )
    members = materialize(
        members.withColumn("company", F.sum("count").over(Window.partitionBy("node"))),
        "members",
    )
    hubs = members.groupBy("bucket").agg(
        F.min(struct(-col("company"), "size", "node"))["node"].alias("hub")
    )
    return materialize(
        members.join(materialize(hubs, "hubs"), "bucket").select(
            "bucket", "node", "hub"
        ),
        "stars",
    )


def _find_prefix_pairs(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return all cross-component candidate pairs that pass the PPJoin positional filter (Xiao et al., 2008).

    Only shingles that occur in multiple components are considered, ordered by ascending frequency. The overlap
    of two sets is at most the suffix length (``rest``) of either set from their first shared shingle, which gives
    an upper bound (``room``) on the other set's size. Boilerplate sorts last and so generates no candidates.
    Each shingle's largest component, which holds the bulk of the near-duplicates, is not joined with itself.
    """
    numerator, denominator = config.ratio
    schema = "node bigint, root bigint, size bigint, shingle bigint"
    shingles = materialize(
        map_chunks(nodes, lambda chunks: _explode_shingles(chunks, config), schema),
        "shingles",
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("frequency"), expr("min(root) < max(root) AS crosses")
    )
    shared_shingles = materialize(
        shingle_stats.filter("crosses").drop("crosses"), "crossing"
    )
    suffix_len = row_number().over(
        Window.partitionBy("node").orderBy(desc("frequency"), desc("shingle"))
    )
    ranked_df = (
        KeyBloomFilter(shared_shingles, "shingle")
        .keep(shingles)
        .join(shared_shingles, "shingle")
        .withColumn("rest", suffix_len.cast("long"))
    )
    prefixes = ranked_df.filter(
        f"rest * {denominator} >= size * {numerator}"
    ).selectExpr(
        "shingle",
        "node",
        "root",
        "size",
        f"rest * {numerator + denominator} DIV {numerator} - size AS room",
    )
    prefixes = materialize(prefixes, "prefixes")

    component_stats = prefixes.groupBy("shingle", "root").agg(
        count("*").alias("members"), F.min("size").alias("size")
    )
    prefix_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("members", "root"))["root"].alias("largest"),
        F.min("size").alias("smallest"),
    )
    eligible_prefixes = prefixes.join(
        materialize(prefix_stats, "leaders"), "shingle"
    ).filter("room >= smallest")
    left_df = materialize(eligible_prefixes.filter("root <> largest"), "seekers")
    right_df = prefixes.toDF(
        "shingle", "other", "other_root", "other_size", "other_room"
    )
    cross_component_pairs = left_df.join(right_df, "shingle").filter(
        "root <> other_root"
    )
    candidates = cross_component_pairs.filter(
        "room >= other_size AND other_room >= size"
    )
    return candidates.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other"
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold, filtering by size before shuffling text."""
    numerator, denominator = config.ratio
    left_df = node_texts.select("node", "size", "text")
    right_df = left_df.toDF("other", "other_size", "other_text")
    distinct_pairs = pairs.toDF("node", "other").distinct()
    pair_sizes = distinct_pairs.join(left_df.drop("text"), "node").join(
        right_df.drop("other_text"), "other"
    )
    candidates = pair_sizes.filter(
        f"least(size, other_size) * {denominator} >= greatest(size, other_size) * {numerator}"
    )
    pair_texts = (
        candidates.select("node", "other")
        .join(left_df.drop("size"), "node")
        .join(right_df.drop("other_size"), "other")
    )
    return map_chunks(
        pair_texts,
        lambda chunks: _verify_chunks(chunks, config),
        "node bigint, other bigint",
    )


def _with_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))


def _sketch_chunks(chunks: Chunks, config: SimilarityConfig) -> Iterator[dict]:
    for chunk in chunks:
        shingle_sets = ShingleSets.of(chunk["text"], config.shingle_words)
        buckets = band_hashes(
            shingle_sets.sketches(config.bands * BINS_PER_BAND), config.bands
        )
        yield {
            "key": chunk["key"],
            "id": chunk["id"],
            "size": shingle_sets.sizes,
            "fingerprint": shingle_sets.fingerprints(),
            "buckets": pa.ListArray.from_arrays(
                np.arange(len(chunk) + 1) * config.bands, buckets.ravel()
            ),
        }


def _explode_shingles(chunks: Chunks, config: SimilarityConfig) -> Iterator[dict]:
    for chunk in chunks:
        shingle_sets = ShingleSets.of(chunk["text"], config.shingle_words)
        row_indices = lengths_to_row_indices(shingle_sets.sizes)
        node_columns = {
            name: chunk[name].take(row_indices) for name in ("node", "root", "size")
        }
        yield {**node_columns, "shingle": shingle_sets.hashes.view(np.int64)}


def _verify_chunks(chunks: Chunks, config: SimilarityConfig) -> Iterator[dict]:
    numerator, denominator = config.ratio
    for chunk in chunks:
        left, right = (
            ShingleSets.of(chunk[name], config.shingle_words)
            for name in ("text", "other_text")
        )
        intersection_sizes = left.overlaps(right)
        is_match = (
            intersection_sizes * denominator
            >= (left.sizes + right.sizes - intersection_sizes) * numerator
        )
        yield {name: chunk[name].filter(is_match) for name in ("node", "other")}
