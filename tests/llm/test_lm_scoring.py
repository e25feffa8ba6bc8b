import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from crewmart.llm.lm_scoring import score_documents, train_language_model
from crewmart.llm.queries import language_model_scores, read_table
from crewmart.llm.tasks import VECTOR_FAN_IN, sum_over_partitions
from tests.llm.corpora import (
    collect_and_verify,
    make_corpus_df,
    make_edge_case_rows,
    make_random_text,
    tokenize_on_whitespace,
)


def tokens(text: str | None) -> list:
    return [*tokenize_on_whitespace(text), None]


def assert_counts(row, text: str | None, counts: Counter) -> None:
    doc_tokens = tokens(text)
    smoothed_total = counts.total() + len(counts) + 1
    assert (row.n_tokens, row.n_known) == (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
    )
    assert row.base_score == pytest.approx(
        sum(math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens),
        abs=1e-6,
    )
    assert -math.inf < row.score < 0


def test_counts_are_exact_for_tokens_outside_broadcast_vocabulary(spark):
    training_rows = [
        *((n, make_random_text(n, 80, "abAB")) for n in range(60)),
        *make_edge_case_rows(),
    ]
    rows = [*training_rows, (100, make_random_text(100, 200, "abc"))]
    model = train_language_model(
        make_corpus_df(spark, training_rows), own_units=8, head_words=20
    )
    assert len(model.vocabulary.words) <= 21 and model.vocabulary.floor > 1
    assert (
        model.vocabulary.unit_weights.sum() == model.tokens + model.distinct_tokens + 1
    )
    counts = Counter(token for _, text in training_rows for token in tokens(text))
    for row in collect_and_verify(
        score_documents(make_corpus_df(spark, rows), model), rows
    ):
        assert_counts(row, row.text, counts)


def test_model_scores_training_word_order_above_shuffled(spark):
    cycle = make_random_text(0, 30).split()
    rng = random.Random(0)
    training_rows = [(n, " ".join((cycle * 5)[n % 30 :][:100])) for n in range(600)]
    rows = [(0, " ".join(cycle)), (1, " ".join(rng.sample(cycle, 30)))]
    model = train_language_model(make_corpus_df(spark, training_rows))
    ordered, shuffled = sorted(
        score_documents(make_corpus_df(spark, rows), model).collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        ordered.score > ordered.base_score / 2 and shuffled.score < shuffled.base_score
    )


def test_empty_training_set(spark):
    model = train_language_model(make_corpus_df(spark, []))
    (row,) = score_documents(make_corpus_df(spark, [(1, "two words")]), model).collect()
    assert_counts(row, "two words", Counter())
    assert score_documents(make_corpus_df(spark, []), model).collect() == []


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, folders):
    texts = dict(
        read_table(spark, folders["sf0.01"], "documents")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokens(texts[doc_id])
    )
    rows = language_model_scores(spark, folders["sf0.01"]).collect()
    assert len(rows) == len(texts) and {row.train_tokens for row in rows} == {
        counts.total()
    }
    held_out_rows = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out_rows} == held_out_ids
    for row in held_out_rows:
        assert_counts(row, texts[row.doc_id], counts)
    assert sum(row.score - row.base_score for row in held_out_rows) > 0.1 * sum(
        row.n_tokens for row in held_out_rows
    )


def test_tree_aggregation_sums_partition_vectors(spark):
    df = spark.range(0, 500, numPartitions=4 * VECTOR_FAN_IN + 1).selectExpr(
        "string(id) AS text"
    )
    assert sum_over_partitions(
        df, lambda chunks: np.array([sum(map(len, chunks)), 1]), 2
    ).tolist() == [500, 33]
