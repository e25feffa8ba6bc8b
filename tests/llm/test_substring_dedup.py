import hashlib
import re
from collections import Counter

import pytest

from crewmart.llm.queries import read_table, repeated_string_removal
from crewmart.llm.substring_dedup import MAX_BUCKET_BYTES, remove_repeated_strings
from tests.llm.corpora import (
    Rows,
    collect_and_verify,
    replace_random_words,
    make_corpus_df,
    make_edge_case_rows,
    make_random_text,
)


def brute_force_dedup(texts: list[str | None], length: int) -> dict:
    """Map each text to its removed spans and retained segments by counting every sliding window of bytes."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        encoded[offset : offset + length]
        for encoded in encoded_texts
        for offset in range(len(encoded) - length + 1)
    )
    results = {}
    for text, encoded in zip(texts, encoded_texts):
        duplicate_mask = bytearray(len(encoded))
        for offset in range(len(encoded) - length + 1):
            if window_counts[encoded[offset : offset + length]] > 1:
                duplicate_mask[offset : offset + length] = b"\1" * length
        segments = [
            encoded[slice(*match.span())]
            for match in re.finditer(b"\0+", duplicate_mask)
        ]
        results[text] = (
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            segments,
        )
    return results


def make_repetitive_rows(length: int) -> Rows:
    base_text = make_random_text(1, 1500)
    footer = make_random_text(2, 45)
    accented_text = make_random_text(3, 60, "éèêë")
    at_threshold = make_random_text(4, 99)[:length]
    below_threshold = make_random_text(5, 99)[: length - 1]
    texts = [
        base_text,
        replace_random_words(base_text, 12, 1),
        replace_random_words(base_text, 90, 2),
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    texts += [
        f"{make_random_text(6, 50)} and again {make_random_text(6, 50)}",
        "q" * length,
        "r" * (length + 1),
        "xyz" * length,
    ]
    texts += [f"kept é{accented_text}é kept", f"also ũ{accented_text}è too"]
    texts += [
        make_random_text(7, 99)[:150],
        make_random_text(7, 99)[150:300],
        make_random_text(7, 99),
    ]
    texts += [
        f"{make_random_text(100 + n, 30)} {footer} {make_random_text(400 + n % 70, 40)}"
        for n in range(150)
    ]
    return [
        *enumerate(texts),
        *((1000 + n, make_random_text(8, 70)) for n in range(140)),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    ("length", "max_home_bytes"),
    [(200, MAX_BUCKET_BYTES), (200, 3000), (9, MAX_BUCKET_BYTES)],
)
def test_deduplication_matches_brute_force(spark, length, max_home_bytes):
    rows = make_repetitive_rows(length)
    expected = brute_force_dedup([text for _, text in rows], length)
    for row in collect_and_verify(
        remove_repeated_strings(
            make_corpus_df(spark, rows), length, max_home_bytes=max_home_bytes
        ),
        rows,
    ):
        spans, segments = expected[row.text]
        assert (row.removed_spans, row.n_removed) == (
            spans,
            sum(stop - start for start, stop in spans),
        )
        assert row.kept_bytes == b"".join(segments)
        assert row.kept_text == (
            row.text
            and "".join(segment.decode(errors="ignore") for segment in segments)
        )


def test_empty_corpus(spark):
    assert remove_repeated_strings(make_corpus_df(spark, [])).collect() == []


def test_job_matches_brute_force(spark, folders):
    texts_by_id = dict(
        read_table(spark, folders["sf0.001"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    results = brute_force_dedup(list(texts_by_id.values()), 200)
    expected = []
    for doc_id, text in texts_by_id.items():
        spans = results[text][0]
        kept_bytes = b"".join(results[text][1])
        n_bytes = len(text.encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(kept_bytes),
                len(spans),
                hashlib.sha256(kept_bytes).hexdigest(),
            )
        )
    assert sorted(
        repeated_string_removal(spark, folders["sf0.001"]).collect()
    ) == sorted(expected)
