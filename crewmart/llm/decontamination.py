"""Detection of short benchmark items in long documents using size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its distinct word shingles found in that document.
Jaccard similarity is unsuitable because even a complete item is a tiny part of a long document. Following Zhu et
al., "LSH Ensemble" (2016), the indexed sets are partitioned by size and each partition is tuned by its bounds:

* The upper bound sets the length of the items' bottom-k MinHash sketches. The sketch length exceeds the
  number of shingles a matching document can be missing, so there are no false negatives.
* The lower bound determines which documents are large enough to probe the partition. A document probes with its
  own MinHash sketch, which holds all its hashes up to the partition's maximum and so grows with the document.

An item shorter than the shingle width is treated as a single shingle. These items are partitioned by word
count, and documents probe each such partition with n-grams of that width.

Pairs with enough sketch overlap are verified against the actual shingles. Only DataFrame functions are used.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crewmart.llm.documents import (
    join_results,
    select_keyed_texts,
    row_key,
    with_texts,
    exclude_keys,
)
from crewmart.llm.words import ngram_starts, ngram_words
from crewmart.operators.joins import lookup, union_all
from crewmart.sources.scratch import materialize, materialize_result

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Sketch values beyond the number a match may be missing, so one common phrase does not produce a candidate.
EXTRA_SKETCH_VALUES = 3

# Prevents floating-point error from rounding a product such as 0.8 * 15 up past its true value.
TOLERANCE = 1e-9


def flag_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted matching ``item_ids`` and their maximum ``containment``.

    ``items`` must have ``item_id`` and ``text`` columns. An item matches if its containment is at least
    ``threshold``, regardless of where its shingles occur. Documents with no match get an empty list and
    containment 0. Words are lowercased runs of letters and digits. An item with fewer than ``shingle_words``
    words matches with containment 1 if they occur consecutively. Texts with no words, including null and empty
    ones, never match. Null IDs are kept, duplicate item IDs are listed once, and rows that share a document
    ID are each evaluated on their own text.
    """
    matches = _find_contamination(
        docs, items, id_col, text_col, shingle_words, threshold
    )
    matches_by_doc = matches.groupBy("key").agg(
        sort_array(collect_set(struct("item_id")))["item_id"].alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    return join_results(
        docs, row_key(id_col, text_col), materialize(matches_by_doc, "contaminated")
    ).withColumns(
        {
            "contaminated": col("containment").isNotNull(),
            "item_ids": coalesce("item_ids", array()),
            "containment": coalesce("containment", lit(0.0)),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag and return the rest unchanged."""
    matches = _find_contamination(
        docs, items, id_col, text_col, shingle_words, threshold
    )
    return exclude_keys(docs, row_key(id_col, text_col), matches)


def _find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str,
    text_col: str,
    width: int,
    threshold: float,
) -> DataFrame:
    """Return the document ``key``, ``item_id`` and ``containment`` of each matching document-item pair."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must be above 0 and at most 1"
        )
    texts = select_keyed_texts(docs, id_col, text_col)

    def find_matches() -> DataFrame:
        sketches = materialize(_sketch_items(items, width, threshold), "item-sketches")
        cutoffs = _compute_hash_cutoffs(sketches, width, threshold)
        candidates = materialize(
            _find_candidates(texts, sketches, cutoffs), "candidates"
        )
        return _verify_candidates(
            with_texts(candidates, texts), sketches, list(cutoffs)
        )

    return materialize_result(docs.sparkSession, find_matches, "matches")


def _sketch_items(items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compute each item's shingles, their ``width``, minimum overlap (``needed``), size ``partition`` and ``sketch``."""
    tokenized = items.select(
        row_key("item_id", "text").alias("item"), "item_id", _words().alias("words")
    )
    tokenized = tokenized.filter(size("words") > 0).withColumn(
        "width", least(size("words"), lit(width))
    )
    shingled = tokenized.select(
        "item", "item_id", "width", _build_shingles(col("width")).alias("shingles")
    )
    num_shingles = size("shingles")
    partitioned_items = shingled.dropDuplicates(["item"]).withColumns(
        {
            "needed": _min_required_overlap(num_shingles, threshold),
            "partition": length(F.bin(num_shingles)) - 1,
        }
    )
    max_shingles = (F.pow(2, col("partition") + 1) - 1).cast("bigint")
    sketch_length = (
        max_shingles
        - _min_required_overlap(max_shingles, threshold)
        + EXTRA_SKETCH_VALUES
    ).cast("int")
    hashes = transform("shingles", lambda shingle: xxhash64(split(shingle, " ")))
    return partitioned_items.withColumn(
        "sketch", F.slice(sort_array(hashes), 1, sketch_length)
    )


def _compute_hash_cutoffs(
    sketches: DataFrame, full_width: int, threshold: float
) -> dict[int, Column]:
    """Map each shingle width to a document's maximum probe hash, which is null if it has too few ``words``."""
    null_cutoff = lit(None).cast("bigint")
    cutoffs = {full_width: null_cutoff}
    for width, partition, max_hash in (
        sketches.groupBy("width", "partition").agg(F.max(array_max("sketch"))).collect()
    ):
        min_words = math.ceil(threshold * 2**partition - TOLERANCE) + width - 1
        cutoffs[width] = greatest(
            cutoffs.get(width, null_cutoff),
            when(size("words") >= min_words, lit(max_hash)),
        )
    return cutoffs


def _build_probe_hashes(texts: DataFrame, width: int, cutoff: Column) -> DataFrame:
    tokenized = texts.select("key", _words().alias("words")).withColumn(
        "cutoff", cutoff
    )
    starts = tokenized.withColumn("start", explode(ngram_starts(col("words"), width)))
    hashed = starts.withColumn(
        "hash", xxhash64(*ngram_words(col("words"), col("start"), width))
    )
    return hashed.filter("hash <= cutoff").select("key", "hash")


def _find_candidates(
    texts: DataFrame, sketches: DataFrame, cutoffs: dict[int, Column]
) -> DataFrame:
    """Return, per document ``key``, the ``items`` with no more missing sketch values than allowed missing shingles."""
    probes = union_all(
        _build_probe_hashes(texts, width, cutoff) for width, cutoff in cutoffs.items()
    )
    postings = sketches.selectExpr(
        "explode(sketch) AS hash",
        "item",
        "size(sketch) - size(shingles) + needed AS quorum",
    )
    inverted_index = materialize(
        postings.groupBy("hash").agg(
            collect_list(struct("item", "quorum")).alias("holders")
        )
    )
    hits = lookup(probes, inverted_index, ["hash"], "inner").select(
        "key", "hash", inline("holders")
    )
    hit_counts = hits.groupBy("key", "item", "quorum").agg(
        count_distinct("hash").alias("votes")
    )
    return (
        hit_counts.filter("votes >= quorum")
        .groupBy("key")
        .agg(collect_list("item").alias("items"))
    )


def _verify_candidates(
    candidates: DataFrame, sketches: DataFrame, widths: list[int]
) -> DataFrame:
    """Verify candidate pairs by exact shingle overlap. Each document is shingled once for all its candidate items."""
    tokenized = materialize(
        candidates.select("key", "items", _words().alias("words")), "candidate-words"
    )
    doc_shingles = union_all(
        tokenized.select("key", explode(_build_shingles(width)).alias("shingle"))
        for width in widths
    )
    pairs = lookup(
        tokenized.select("key", explode("items").alias("item")),
        sketches.drop("sketch"),
        ["item"],
        "inner",
    )
    pair_cols = ["key", "item", "item_id", "needed", "size"]
    item_shingles = pairs.withColumn("size", size("shingles")).select(
        *pair_cols, explode("shingles").alias("shingle")
    )
    overlap_counts = (
        item_shingles.join(doc_shingles, ["key", "shingle"], "semi")
        .groupBy(*pair_cols)
        .count()
    )
    return overlap_counts.filter("count >= needed").selectExpr(
        "key", "item_id", "count / size AS containment"
    )


def _words() -> Column:
    return regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)


def _build_shingles(width: int | Column) -> Column:
    starts = ngram_starts(col("words"), width)
    return array_distinct(
        transform(
            starts, lambda start: array_join(F.slice("words", start + 1, width), " ")
        )
    )


def _min_required_overlap(num_shingles: Column, threshold: float) -> Column:
    return greatest(lit(1), ceil(num_shingles * threshold - TOLERANCE))
