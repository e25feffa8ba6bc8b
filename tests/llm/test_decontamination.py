import random
import re
from fractions import Fraction

import pytest

from crewmart.llm.decontamination import drop_contaminated, flag_contamination
from crewmart.llm.queries import benchmark_contamination, read_table
from tests.llm.corpora import (
    Rows,
    collect_and_verify,
    replace_random_words,
    make_corpus_df,
    make_edge_case_rows,
    make_random_text,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def shingles(text: str | None, width: int = 5) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
        if words
    }


def assert_matches_brute_force(
    row, text: str | None, items: list[tuple[int, set]]
) -> None:
    doc_shingles = set().union(*(shingles(text, width) for width in range(1, 6)))
    containments = [
        (item_id, Fraction(len(item_shingles & doc_shingles), len(item_shingles)))
        for item_id, item_shingles in items
        if item_shingles
    ]
    matches = [
        (item_id, containment)
        for item_id, containment in containments
        if containment >= Fraction(4, 5)
    ]
    assert row.item_ids == sorted(
        {item_id for item_id, _ in matches},
        key=lambda item_id: -1 if item_id is None else item_id,
    )
    assert row.containment == pytest.approx(
        float(max((containment for _, containment in matches), default=0))
    )
    assert row.contaminated == bool(matches)


def make_contaminated_corpus() -> tuple[Rows, Rows]:
    """Return (documents, items), with full, partial, edited and fragmented copies of benchmark items of varying length."""
    items = [
        (size, make_random_text(size, size))
        for size in (4, 5, 6, 9, 14, 19, 20, 35, 36, 67, 68, 300)
    ]
    items += [
        (None, make_random_text(1, 30)),
        (1, None),
        (2, ""),
        items[5],
        (19, make_random_text(2, 25)),
        (3, "ha " * 40),
    ]
    texts, rng = [], random.Random(0)
    for _, text in items:
        words = (text or "").split()
        texts += [
            f"{make_random_text(7, 400)} {' '.join(words).upper()}, {make_random_text(8, 90)}",
            replace_random_words(text or "x", 1, 1),
        ]
        texts += [
            " ".join(words[: round((len(words) - 4) * containment) + 4])
            for containment in (0.7, 0.79, 0.8, 0.84)
        ]
        ngrams = [" ".join(words[start : start + 5]) for start in range(len(words) - 4)]
        texts.append(" gap ".join(rng.sample(ngrams, -(-4 * len(ngrams) // 5))))
    texts.append(" ".join(text or "" for _, text in items))
    return [
        *enumerate(texts),
        (7, texts[7]),
        (None, texts[14]),
        *make_edge_case_rows(),
    ], items


def test_flag_contamination_matches_brute_force(spark, either_size, without_python):
    rows, items = make_contaminated_corpus()
    actual_rows = collect_and_verify(
        flag_contamination(
            make_corpus_df(spark, rows), make_corpus_df(spark, items, ITEMS_SCHEMA)
        ),
        rows,
    )
    shingled_items = [(item_id, shingles(text)) for item_id, text in items]
    for row in actual_rows:
        assert_matches_brute_force(row, row.text, shingled_items)
    assert 30 < sum(row.contaminated for row in actual_rows) < len(rows) - 30


def test_drop_contaminated_preserves_clean_rows(spark, either_size):
    clean_rows = make_edge_case_rows()
    benchmark_text = make_random_text(77, 20)
    docs_df = make_corpus_df(
        spark,
        [*clean_rows, (9000, f"before {benchmark_text} after"), (None, benchmark_text)],
    )
    clean_df = drop_contaminated(
        docs_df, make_corpus_df(spark, [(1, benchmark_text)], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns and collect_and_verify(
        clean_df, clean_rows
    )


def test_items_shorter_than_a_shingle_require_a_full_match(spark):
    # Synthetic benchmark items.
    short_texts = [
        "Zorp",
        "blim flam",
        "one quux two",
        "who ate the wug?",
        "甲乙丙丁，戊己庚辛。",
        "?!",
    ]
    items_df = make_corpus_df(
        spark, list(enumerate([*short_texts, make_random_text(77, 20)])), ITEMS_SCHEMA
    )
    contaminated_rows = [
        (n, f"{make_random_text(n, 30)} {text.upper()} {make_random_text(9, 30)}")
        for n, text in enumerate(short_texts[:5])
    ]
    contaminated_rows += [(5, "zorp"), (6, f"{make_random_text(77, 20)} blim, flam")]
    clean_rows = list(
        enumerate(
            [
                "zorps",
                "flam blim",
                "one quux and two",
                "who ate the",
                "甲乙丙丁",
                "?!",
                "",
                None,
            ],
            10,
        )
    )
    docs_df = make_corpus_df(spark, contaminated_rows + clean_rows)
    flagged_df = (
        flag_contamination(docs_df, items_df)
        .filter("contaminated")
        .select("doc_id", "item_ids", "containment")
    )
    assert sorted(map(tuple, flagged_df.collect())) == [
        *((n, [n], 1) for n in range(5)),
        (5, [0], 1),
        (6, [1, 6], 1),
    ]
    assert collect_and_verify(drop_contaminated(docs_df, items_df), clean_rows)


def test_empty_tables(spark):
    rows = [(1, make_random_text(1, 20))]
    assert (
        flag_contamination(
            make_corpus_df(spark, []), make_corpus_df(spark, rows, ITEMS_SCHEMA)
        ).collect()
        == []
    )
    (row,) = flag_contamination(
        make_corpus_df(spark, rows), make_corpus_df(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert (row.contaminated, row.item_ids, row.containment) == (False, [], 0)


def test_job_matches_brute_force(spark, folders):
    folder = folders["sf0.01"]
    texts = dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )
    items = [
        (row.item_id, shingles(row.text))
        for row in read_table(spark, folder, "benchmark").collect()
    ]
    rows = benchmark_contamination(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.contaminated for row in rows)
    for row in rows:
        assert_matches_brute_force(row, texts[row.doc_id], items)
