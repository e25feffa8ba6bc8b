import re

import pytest

from crewmart.llm.license_scan import scan_licenses
from crewmart.llm.license_templates import NOTICES, TEMPLATES, Template
from crewmart.llm.queries import license_findings, read_table
from tests.llm.corpora import (
    ASCII_LOWER,
    collect_and_verify,
    make_corpus_df,
    make_edge_case_rows,
    make_random_text,
)

COMMON_LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def test_notices_match_within_edit_tolerance(spark, either_size, without_python):
    # Intentionally corrupt the notice to cover each kind of edit the scan should accept or reject.
    notice = words(NOTICES[0].text)
    num_words = len(notice)
    cases = {
        "verbatim": (notice, [(50, num_words, 0)]),
        "twice": (
            notice + notice,
            [(50, num_words, 0), (50 + num_words, num_words, 0)],
        ),
        "replaced": ([*notice[:9], "other", *notice[10:]], [(50, num_words, 1)]),
        "inserted": (
            [*notice[:9], "one", *notice[9:18], "two", "more", *notice[18:]],
            [(50, num_words + 3, 3)],
        ),
        "left out": (
            [*notice[:8], *notice[10:20], *notice[21:]],
            [(50, num_words - 3, 3)],
        ),
        "half": (notice[: num_words // 2 + 2], []),
        "reordered": (notice[num_words // 2 :] + notice[: num_words // 2], []),
    }
    spans_by_text = {
        " ".join([make_random_text(1, 50), *variant, make_random_text(2, 20)]): spans
        for variant, spans in cases.values()
    }
    spans_by_text[" ".join(notice[2:-1])] = [(0, num_words - 3, 3)]
    spans_by_text[f"{make_random_text(3, 30_000)}\n# {NOTICES[0].text.upper()}"] = [
        (30_000, num_words, 0)
    ]
    rows = [
        *enumerate(spans_by_text),
        (0, next(iter(spans_by_text))),
        *make_edge_case_rows(),
    ]
    for row in collect_and_verify(scan_licenses(make_corpus_df(spark, rows)), rows):
        expected = [
            (start, count, pytest.approx(1 - edits / num_words))
            for start, count, edits in spans_by_text.get(row.text, [])
        ]
        assert [
            (span.start, span.words, span.similarity) for span in row.license_spans
        ] == expected
        assert (row.n_words, row.licenses) == (
            len(words(row.text)),
            ["mit"] if expected else [],
        )


def test_every_template_matches_its_own_text(spark):
    rows = [(index, template.text) for index, template in enumerate(TEMPLATES)]
    for row in scan_licenses(make_corpus_df(spark, rows)).collect():
        assert (
            0,
            row.n_words,
            row.doc_id,
            TEMPLATES[row.doc_id].label,
            1.0,
        ) in row.license_spans


def test_empty_tables(spark):
    assert scan_licenses(make_corpus_df(spark, [])).collect() == []
    assert (
        scan_licenses(
            make_corpus_df(spark, [(1, "MIT License")]), [Template("none", "...")]
        )
        .first()
        .licenses
        == []
    )


def test_job_counts_all_occurrences_of_common_license_phrases(spark, folders, tmp_path):
    edge_cases = [
        "MIT license mit-LICENSE, mit mit license",
        "mit licensed",
        "mit licenseé",
        "mit license",
        "license",
    ]
    edge_cases += [
        "MİT License",
        "general public general public_license apache\nlicense",
        "Licensed under CC BY-NC 4.0.",
    ]
    source_rows = (
        read_table(spark, folders["sf0.01"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    texts = dict([*source_rows, *enumerate([*edge_cases, None, ""], 5000)])
    make_corpus_df(spark, list(texts.items())).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows_by_id = {
        row.doc_id: row for row in license_findings(spark, str(tmp_path)).collect()
    }
    for doc_id, text in texts.items():
        doc_words, row = words(text), rows_by_id[doc_id]
        labels_by_position = {
            n: COMMON_LICENSE_PHRASES[phrase]
            for phrase in COMMON_LICENSE_PHRASES
            for n in range(len(doc_words))
            if tuple(doc_words[n : n + len(phrase)]) == phrase
        }
        assert (row.n_words, row.n_base) == (len(doc_words), len(labels_by_position))
        assert (row.first_word, row.last_word) == (
            min(labels_by_position, default=None),
            max(labels_by_position, default=None),
        )
        assert row.base_labels == ",".join(sorted(set(labels_by_position.values())))
        assert set(labels_by_position.values()) <= set(row.labels.split(",")) and (
            row.score > 0
        ) == bool(row.labels)
    assert rows_by_id[5007].labels == "cc-by-nc"
