import re
from collections import Counter

import pytest

from crewmart.llm.queries import read_table, toxicity_scores
from crewmart.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpora import (
    collect_and_verify,
    make_corpus_df,
    make_edge_case_rows,
    make_random_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic insults for the tests.
INSULTS = ("grubnick", "snarfül", "blathergast")


def words(text: str | None) -> set[str]:
    return set(re.findall(r"[^\W_]+", (text or "").lower()))


def test_scores_and_evidence_with_edge_cases(spark):
    training_rows = [
        (n, f"{make_random_text(n, 30, 'abc')} {INSULTS[n % 3] if n < 90 else ''}")
        for n in range(400)
    ]
    labels = [
        *((n, int(n < 90)) for n in range(400)),
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (9051, 0),
        (77_777, 1),
    ]
    model = train_toxicity_model(
        make_corpus_df(spark, [*training_rows, *make_edge_case_rows()]),
        make_corpus_df(spark, labels, LABELS_SCHEMA),
        max_examples=300,
    )
    sampled_ids = set(model.ids.to_pylist())
    example_term_sets = [
        words(text)
        for doc_id, text in [*training_rows, *make_edge_case_rows()]
        if doc_id in sampled_ids
    ]
    assert (
        len(model.terms) == len(set().union(*example_term_sets))
        and len(model.labels) == 300
    )

    toxic_texts = [
        "you “SNARFÜL”!",
        f"{make_random_text(1, 30_000)} grubnick,blathergast",
    ]
    rows = [
        *enumerate([*toxic_texts, make_random_text(999, 30, "abc")]),
        *make_edge_case_rows(),
    ]
    for row in collect_and_verify(
        score_toxicity(make_corpus_df(spark, rows), model), rows
    ):
        if row.text in toxic_texts:
            assert row.toxicity > 0.8 and len(row.evidence) == 3
            assert all(
                example.id < 90 and INSULTS[example.id % 3] in row.text.lower()
                for example in row.evidence
            )
        else:
            doc_terms = words(row.text)
            assert 0 < row.toxicity < 0.05
            assert len(row.evidence) == min(
                3, sum(not doc_terms.isdisjoint(terms) for terms in example_term_sets)
            )


def test_indexes_all_toxic_terms_or_raises_over_postings_limit(spark, monkeypatch):
    insults = [f"{INSULTS[0]}{n}" for n in range(1200)]
    training_rows = [
        (
            n,
            " ".join(
                [
                    make_random_text(n, 30, "abc"),
                    *(insults[n % 10 :: 10] if n < 150 else []),
                ]
            ),
        )
        for n in range(900)
    ]
    docs_df = make_corpus_df(spark, training_rows)
    labels_df = make_corpus_df(
        spark, [(n, int(n < 150)) for n in range(900)], LABELS_SCHEMA
    )
    model = train_toxicity_model(docs_df, labels_df)
    for row in score_toxicity(
        make_corpus_df(spark, list(enumerate(insults))), model
    ).collect():
        assert [example.id % 10 for example in row.evidence] == [row.doc_id % 10] * 3

    monkeypatch.setattr("crewmart.llm.toxicity.MAX_POSTINGS", 1000)
    with pytest.raises(
        ValueError,
        match=f"{sum(len(words(text)) for _, text in training_rows)} postings",
    ):
        train_toxicity_model(docs_df, labels_df)


def test_finds_neighbours_for_rare_insults_and_benign_terms(spark):
    insults = [INSULTS[0]] * 57 + [INSULTS[1]] * 3 + [""] * 340
    training_rows = [
        (n, f"{make_random_text(n, 30)} {insult}") for n, insult in enumerate(insults)
    ]
    labels_df = make_corpus_df(
        spark, [(n, int(n < 60)) for n in range(400)], LABELS_SCHEMA
    )
    model = train_toxicity_model(make_corpus_df(spark, training_rows), labels_df)
    docs_df = make_corpus_df(
        spark,
        [
            (0, f"{make_random_text(999, 30)} {INSULTS[1]}"),
            (1, training_rows[200][1]),
            (2, ""),
        ],
    )
    rare_insult_row, benign_row, empty_row = sorted(
        score_toxicity(docs_df, model).collect()
    )
    assert {example.id for example in rare_insult_row.evidence} == {
        57,
        58,
        59,
    } and rare_insult_row.toxicity > 0.5
    assert benign_row.evidence[0].id == 200 and benign_row.evidence[
        0
    ].cosine == pytest.approx(1, abs=1e-5)
    assert benign_row.toxicity < 0.05 and empty_row.evidence == []


def test_returns_neutral_scores_without_labels(spark):
    docs_df = make_corpus_df(spark, [(1, "some words"), (2, None)])
    model = train_toxicity_model(docs_df, make_corpus_df(spark, [], LABELS_SCHEMA))
    assert [
        (row.toxicity, row.evidence) for row in score_toxicity(docs_df, model).collect()
    ] == [(0.5, [])] * 2
    assert score_toxicity(make_corpus_df(spark, []), model).collect() == []


def test_job_precision_recall_and_calibration_on_held_out_documents(spark, folders):
    labels_df = read_table(spark, folders["sf0.1"], "labels")
    rows = (
        toxicity_scores(spark, folders["sf0.1"])
        .join(labels_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert true_positives > 0.9 * sum(
        row.predicted for row in rows
    ) and true_positives > 0.75 * sum(row.toxic for row in rows)
    assert sum(row.score for row in rows) == pytest.approx(
        sum(row.toxic for row in rows), rel=0.15
    )


# The smaller corpus has only 36 toxic examples, too few to detect its four toxic German documents.
@pytest.mark.parametrize(
    ("size", "languages"),
    [("sf0.01", ["en", "fr"]), ("sf0.1", ["de", "en", "es", "fr"])],
)
def test_job_recall_per_language_on_held_out_documents(spark, folders, size, languages):
    docs_df, labels_df = (
        read_table(spark, folders[size], name) for name in ("documents", "labels")
    )
    scored_df = toxicity_scores(spark, folders[size]).join(
        docs_df.select("doc_id", "lang"), "doc_id"
    )
    rows = (
        scored_df.join(labels_df, "doc_id").filter("held_out AND toxic = 1").collect()
    )
    toxic_counts = Counter(row.lang for row in rows)
    true_positives = Counter(row.lang for row in rows if row.predicted)
    assert all(
        true_positives[lang] >= 0.8 * toxic_counts[lang] > 0 for lang in languages
    ), (true_positives, toxic_counts)
    assert all(row.evidence for row in rows)
