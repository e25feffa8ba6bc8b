import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as some

from crewmart.llm.kernels.arrays import SparseRows
from crewmart.llm.kernels.block_max import BlockMaxIndex
from crewmart.llm.kernels.classifiers import (
    Ftrl,
    fit_sigmoid,
    fit_temperature,
    compute_logits,
    sigmoid,
    softmax,
)
from crewmart.llm.kernels.gru import END, Gru, Trainer
from crewmart.llm.kernels.passages import WINDOW_BATCH_SIZE, iter_anchored_runs
from crewmart.llm.kernels.sketches import EMPTY_BIN, ShingleSets
from crewmart.llm.kernels.suffixes import (
    RunLengthIndex,
    sort_with_indices,
    build_suffix_array,
)
from crewmart.llm.kernels.texts import (
    ROW_BITS,
    Texts,
    chunk_slices,
    hash_whitespace_tokens,
)
from tests.llm import corpora
from tests.llm.corpora import replace_random_words, make_random_text

repetitive_bytes = some.text("ab\x00", max_size=80).map(
    lambda text: text.encode() + b"\xff"
)
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, columns = np.nonzero(matrix)
    return SparseRows(np.count_nonzero(matrix, axis=1), columns, matrix[rows, columns])


@hypothesis_settings
@given(
    some.lists(
        some.none() | some.text("aAbé \t\n\x0b\x00\x1c", max_size=40), min_size=1
    )
)
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    hashes, lengths = hash_whitespace_tokens(
        pa.array(["cut off", *texts], pa.string())[1:]
    )
    tokenized_texts = [corpora.tokenize_on_whitespace(text) for text in texts]
    all_tokens = [token for doc_tokens in tokenized_texts for token in doc_tokens]
    assert lengths.tolist() == [len(doc_tokens) for doc_tokens in tokenized_texts]
    assert len(set(zip(all_tokens, hashes))) == len(set(all_tokens)) == len(set(hashes))


def test_chunks_cover_all_rows_within_size_limits():
    column = pa.array([None] * 9000 + ["x" * 700] * 10)
    chunks = list(chunk_slices(column, 1000))
    assert [row for chunk in chunks for row in range(chunk.start, chunk.stop)] == list(
        range(len(column))
    )
    assert all(
        len(column[chunk]) <= 1 << ROW_BITS and len(Texts.of(column[chunk]).data) < 1700
        for chunk in chunks
    )


def test_sort_handles_keys_too_wide_for_bit_packing():
    keys = np.array([1 << 62, 5, 1 << 62, 0])
    assert [array.tolist() for array in sort_with_indices(keys)] == [
        [0, 5, 1 << 62, 1 << 62],
        [3, 1, 0, 2],
    ]


@hypothesis_settings
@given(repetitive_bytes)
def test_run_length_index_matches_naive_suffix_sort(text):
    data = np.frombuffer(text, np.uint8)
    positions = range(len(text))
    suffix_array = sorted(positions, key=lambda position: text[position:])
    assert build_suffix_array(data).tolist() == suffix_array
    index = RunLengthIndex.build(data)
    assert np.repeat(index.heads, index.lengths).tolist() == [
        text[position - 1] if position else -1 for position in suffix_array
    ]
    assert index.matching_statistics(data).tolist() == [
        max(
            (
                len(os.path.commonprefix([text[i:], text[j:]]))
                for j in positions
                if j != i
            ),
            default=0,
        )
        for i in positions
    ]


def test_repeated_text_adds_few_bwt_runs():
    def count_runs(copies: int) -> int:
        return len(
            RunLengthIndex.build(
                np.frombuffer(make_random_text(1, 300).encode() * copies, np.uint8)
            ).heads
        )

    assert count_runs(50) <= count_runs(1) + 4


def test_each_window_has_one_anchor_determined_by_its_content():
    passage = make_random_text(1, 40)
    texts = [
        make_random_text(2, WINDOW_BATCH_SIZE // 4)[: WINDOW_BATCH_SIZE - 90] + passage,
        "short",
        "",
        passage + "ab" * 90,
        "b" + "ab" * 70 + passage,
    ]
    seen, anchor_by_window = [], {}
    for (rows, starts, counts), anchors in iter_anchored_runs(
        Texts.of(pa.array(texts)), 50, 16
    ):
        for row, start, count, anchor in zip(rows, starts, counts, anchors):
            for position in range(start, start + count):
                seen.append((row, position))
                assert (
                    anchor_by_window.setdefault(
                        texts[row][position : position + 50], anchor
                    )
                    == anchor
                )
    assert seen == [
        (row, position)
        for row, text in enumerate(texts)
        for position in range(len(text) - 49)
    ]


@pytest.mark.parametrize("words", [5, 30, 2000])
def test_sketches_are_dense_and_estimate_jaccard_similarity(words):
    texts = [make_random_text(seed, words) for seed in range(100)]
    original, edited = (
        ShingleSets.of(pa.array(batch), 1)
        for batch in (texts, [replace_random_words(t, words // 5, 1) for t in texts])
    )
    overlaps = original.overlaps(edited)
    errors = (original.sketches(180) == edited.sketches(180)).mean(
        axis=1
    ) - overlaps / (original.sizes + edited.sizes - overlaps)
    assert (original.sketches(180) != EMPTY_BIN).all()
    assert abs(errors.mean()) < 0.012 and errors.std() < 0.5 / 180**0.5 * 1.15


def test_single_shingle_sketch_is_dense_and_independent_of_batch():
    single, batched = (
        ShingleSets.of(pa.array(texts), 4).sketches(64)
        for texts in (["one"], ["two words", "", "ONE"])
    )
    assert (
        (single != EMPTY_BIN).all()
        and (single[0] == batched[2]).all()
        and (batched[1] == EMPTY_BIN).all()
    )


def test_block_max_search_matches_brute_force(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 4, (2200, 40)) * (rng.random((2200, 40)) < 0.06)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
    queries = vectors[:200]
    examples = vectors[200:][np.argsort(vectors[200:].argmax(axis=1), kind="stable")]
    index = BlockMaxIndex(to_sparse_rows(examples), 40)
    scored_block_counts = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda rows, blocks: scored_block_counts.append(len(blocks))
        or original_score(rows, blocks),
    )

    nearest, cosines = index.search(to_sparse_rows(queries), 7)
    exact_scores = np.rint(queries * 2**21) @ np.rint(examples * 2**21).T
    expected = np.argsort(-exact_scores, axis=1, kind="stable")[:, :7]
    assert (
        nearest
        == np.where(np.take_along_axis(exact_scores, expected, 1) > 0, expected, -1)
    ).all()
    assert cosines == pytest.approx(-np.sort(-queries @ examples.T)[:, :7], abs=1e-5)
    assert sum(scored_block_counts) < 0.7 * len(queries) * index.blocks


@pytest.mark.parametrize(("count", "k"), [(3, 70), (700, 7)])
def test_block_max_search_is_exact_over_common_and_rare_terms(monkeypatch, count, k):
    monkeypatch.setattr("crewmart.llm.kernels.block_max.GROUP_CELLS", 20_000)
    rng = np.random.default_rng(0)
    shape = (100 + count, 300)
    vectors = rng.integers(1, 4, shape) * (rng.random(shape) < 1 / np.arange(2, 302))
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1)
    queries = vectors[:100]
    examples = np.tile(vectors[100:], (3, 1))

    nearest, cosines = BlockMaxIndex(to_sparse_rows(examples), 300).search(
        to_sparse_rows(queries), k
    )
    exact_scores = np.pad(
        np.rint(queries * 2**21) @ np.rint(examples * 2**21).T, ((0, 0), (0, k))
    )
    expected = np.argsort(-exact_scores, axis=1, kind="stable")[:, :k]
    top_scores = np.take_along_axis(exact_scores, expected, 1)
    assert (nearest == np.where(top_scores > 0, expected, -1)).all() and (
        cosines == top_scores / 4**21
    ).all()


def test_elastic_net_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 300)
    features = to_sparse_rows(
        np.hstack([np.eye(3)[labels], 0.2 * (rng.random((300, 200)) < 0.05)]).astype(
            np.float32
        )
    )
    lasso, ridge = (Ftrl(l1=l1).fit(features, labels, 203, 3) for l1 in (0.5, 0.0))
    assert (compute_logits(features, lasso).argmax(axis=1) == labels).all()
    assert np.count_nonzero(lasso[:, 3:]) < 6 and np.count_nonzero(ridge[:, 3:]) > 500


def test_calibration_recovers_true_parameters():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (5000, 3))
    votes = rng.random(5000)
    labels = (softmax(logits).cumsum(axis=1) < rng.random((5000, 1))).sum(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
    assert fit_sigmoid(
        votes, 1.0 * (rng.random(5000) < sigmoid(6 * votes - 4))
    ) == pytest.approx((6, -4), rel=0.1)


def make_random_gru() -> Gru:
    initial_network = Gru.initial(np.arange(12, 0, -1.0), width=3, classes=4)
    return Gru(
        3,
        initial_network.class_bounds,
        np.random.default_rng(1).normal(0, 0.7, len(initial_network.parameters)),
    )


def test_gradient_matches_finite_differences():
    network = make_random_gru()
    units = np.array([3, 11, 7, END, 5, 5, 9, 1, END])
    lengths = np.array([4, 5])
    gradient, _ = network.gradient(
        np.roll(units, 1)[:, None], units[:, None], np.zeros((3, 1))
    )

    def compute_loss(parameters: np.ndarray) -> float:
        return -Gru(3, network.class_bounds, parameters).log_likelihoods(
            units, lengths
        ).sum() / len(units)

    steps = 1e-6 * np.eye(len(gradient))
    expected = [
        (
            compute_loss(network.parameters + step)
            - compute_loss(network.parameters - step)
        )
        / 2e-6
        for step in steps
    ]
    assert gradient == pytest.approx(expected, abs=1e-7)


def test_factored_softmax_sums_to_one():
    network = make_random_gru()
    states = np.tile(np.array([0.3, -0.9, 0.5])[None, :, None], (1, 1, 12))
    log_probs = network._predict(
        network.layers(network.parameters), states, np.arange(12)[None]
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_likelihoods_are_independent_of_window_size_and_batching(monkeypatch):
    network, rng = make_random_gru(), random.Random(0)
    documents = [
        [*rng.choices(range(1, 12), k=length), END] for length in (0, 40, 3, 97, 1)
    ]
    unbatched = [
        network.log_likelihoods(np.array(units), np.array([len(units)]))[0]
        for units in documents
    ]
    monkeypatch.setattr("crewmart.llm.kernels.gru.WINDOW_UNITS", 7)
    batched = network.log_likelihoods(
        np.concatenate(documents), np.array([len(units) for units in documents])
    )
    assert batched == pytest.approx(unbatched)


def test_gru_learns_long_range_dependencies():
    rng = random.Random(0)
    documents = [
        [first_unit, 5, 5, 5, 5, first_unit + 2, END]
        for first_unit in rng.choices((1, 2), k=2000)
    ]
    trainer = Trainer(
        Gru.initial(np.ones(6), width=8, classes=2), learning_rate=0.02, window=16
    )
    for _ in range(4):
        trainer.learn(np.concatenate(documents))
    eval_units = np.array([1, 5, 5, 5, 5, 3, END, 1, 5, 5, 5, 5, 4, END])
    correct_prob, incorrect_prob = np.exp(
        trainer.network.log_likelihoods(eval_units, np.array([7, 7]))
    )
    assert correct_prob > 0.4 and incorrect_prob < 0.02
