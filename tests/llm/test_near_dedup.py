from collections import defaultdict
from itertools import combinations

import pytest

from crewmart.llm.near_dedup import (
    SimilarityConfig,
    _find_prefix_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from crewmart.llm.queries import near_duplicate_groups, read_table
from tests.llm.corpora import (
    Rows,
    collect_and_verify,
    replace_random_words,
    make_corpus_df,
    make_edge_case_rows,
    make_random_text,
    tokenize_on_whitespace,
)


def shingles(text: str | None, shingle_size: int) -> frozenset:
    tokens = tokenize_on_whitespace(text)
    return frozenset(
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, min(len(tokens), 1)))
    )


def is_near_duplicate(left: frozenset, right: frozenset) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 5 * overlap >= 4 * (len(left) + len(right) - overlap)


def brute_force_clusters(rows: Rows, shingle_size: int) -> dict[tuple, tuple]:
    """Map each row to its shingle count and its cluster's minimum ID, using all-pairs comparison."""
    shingle_sets = {row: shingles(row[1], shingle_size) for row in rows}
    clusters = {row: {row} for row in shingle_sets}
    for left, right in combinations(
        sorted(shingle_sets, key=lambda row: len(shingle_sets[row])), 2
    ):
        if 5 * len(shingle_sets[left]) >= 4 * len(
            shingle_sets[right]
        ) and is_near_duplicate(shingle_sets[left], shingle_sets[right]):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        row: (
            len(shingle_sets[row]),
            min(
                (doc_id for doc_id, _ in clusters[row] if doc_id is not None),
                default=None,
            ),
        )
        for row in shingle_sets
    }


def make_near_duplicate_rows() -> Rows:
    """Build rows with transitive chains, near-duplicates around the threshold, shared boilerplate and very short texts."""
    tokens = make_random_text(1, 600).split()
    base_text = make_random_text(2, 150)
    boilerplate = make_random_text(3, 60)
    texts = [
        " ".join(tokens[start : start + 103])
        for start in (*range(0, 150, 11), *range(300, 400, 12))
    ]
    texts += [
        replace_random_words(base_text, 1 + seed % 5, seed) for seed in range(120)
    ]
    texts += [
        replace_random_words(make_random_text(4, 130), 2, seed) for seed in range(60)
    ]
    texts += [
        f"{boilerplate} {make_random_text(100 + n, 3 + n % 25)}" for n in range(90)
    ]
    texts += [
        make_random_text(5, 13),
        make_random_text(5, 11),
        make_random_text(5, 10)[1:],
        "a b",
        "A  b\n",
        "a b c",
        "a b a b a b",
        "b a b a b",
    ]
    rows = list(zip(range(len(texts), 0, -1), texts))
    return [
        *rows,
        *((500 + n, boilerplate + " x" * 40) for n in range(30)),
        (None, "a b c"),
        *make_edge_case_rows(),
    ]


def test_clusters_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    expected = brute_force_clusters(rows, 4)
    for row in collect_and_verify(
        group_near_duplicates(make_corpus_df(spark, rows), SimilarityConfig(4)), rows
    ):
        assert (row.n_shingles, row.component_id) == expected[row[:2]]


def test_prefix_join_finds_all_cross_component_matches(spark):
    shingle_sets = {
        doc_id: shingles(text, 4) for doc_id, text in make_near_duplicate_rows()[:290]
    }
    nodes = [
        (doc_id, doc_id % 7 * (doc_id % 2), len(shingle_sets[doc_id]), text)
        for doc_id, text in make_near_duplicate_rows()[:290]
    ]
    nodes_df = spark.createDataFrame(
        nodes, "node bigint, root bigint, size bigint, text string"
    )
    candidate_pairs = {
        tuple(row)
        for row in _find_prefix_pairs(nodes_df, SimilarityConfig(4)).collect()
    }
    cross_component_pairs = [
        (left[0], right[0])
        for left, right in combinations(sorted(nodes), 2)
        if left[1] != right[1]
    ]
    assert (
        set()
        < {
            pair
            for pair in cross_component_pairs
            if is_near_duplicate(*map(shingle_sets.get, pair))
        }
        <= candidate_pairs
        <= set(cross_component_pairs)
    )
    assert len(candidate_pairs) < len(cross_component_pairs) / 5


def test_keeps_one_row_per_cluster(spark, either_size):
    text = make_random_text(1, 200)
    duplicates = [
        (5, text),
        (5, text),
        (5, replace_random_words(text, 1, 1)),
        (None, text),
        (6, text.upper()),
    ]
    docs_df = make_corpus_df(spark, [*duplicates, *make_edge_case_rows()])
    deduplicated_df = drop_near_duplicates(docs_df)
    rows_by_duplicate_flag = defaultdict(list)
    for row in deduplicated_df.collect():
        rows_by_duplicate_flag[row[:2] in duplicates].append(row[:2])
    assert deduplicated_df.columns == docs_df.columns and [
        doc_id for doc_id, _ in rows_by_duplicate_flag[True]
    ] == [5]
    assert sorted(rows_by_duplicate_flag[False], key=repr) == sorted(
        set(make_edge_case_rows()), key=repr
    )


def test_empty_corpus(spark):
    assert group_near_duplicates(make_corpus_df(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_lsh_banding():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0.2)


def test_job_matches_brute_force(spark, folders):
    rows = [
        tuple(row)
        for row in read_table(spark, folders["sf0.01"], "documents")
        .select("doc_id", "text")
        .collect()
    ]
    expected = [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for (doc_id, _), (n_shingles, component_id) in brute_force_clusters(
            rows, 4
        ).items()
    ]
    assert sorted(near_duplicate_groups(spark, folders["sf0.01"]).collect()) == sorted(
        expected
    )
