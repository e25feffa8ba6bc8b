"""Full-document scoring with a GRU language model trained on the corpus.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end-of-document token.
Words are identified by their 64-bit hash. The probability of a token is

    P(class | state) * P(unit | class, state) * P(token | unit).

The network predicts the first two factors. The most frequent words each have a dedicated unit. All other words
share one unit per frequency band, weighted by add-one smoothed counts; out-of-vocabulary words count as one
extra word in the rarest band. Every corpus word therefore has its own probability, and the distribution sums to 1.

The full word counts stay in a DataFrame. Only a bounded head of frequent words is broadcast; the tail is joined.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    xxhash64,
)

from crewmart.llm.documents import join_results, select_keyed_texts, row_key
from crewmart.llm.kernels.arrays import lengths_to_offsets, row_sums, unique_counts
from crewmart.llm.kernels.gru import END, Gru, Trainer
from crewmart.llm.kernels.texts import hash_whitespace_tokens
from crewmart.llm.tasks import Chunks, map_chunks, broadcast_model, sum_over_partitions
from crewmart.sources.scratch import materialize, materialize_result

# The hash of the empty string, which never occurs as a word.
END_TOKEN = 0

# Approximate number of tokens a task processes at a time.
BLOCK_TOKENS = 1 << 21

# (document fraction, learning rate) for each training pass. The first pass is short so that the
# per-partition models learn a shared feature representation before they diverge.
TRAINING_SCHEDULE = ((1 / 16, 0.02), (5 / 16, 0.01), (10 / 16, 0.004))


@dataclass(frozen=True)
class Vocabulary:
    """The head vocabulary: the end token and every word with a count above ``floor``.

    ``counts`` and ``units`` have an extra trailing entry, with count 0, for all other words.
    ``unit_weights`` holds each unit's sum of add-one smoothed counts, including words outside the head.
    """

    words: np.ndarray
    counts: np.ndarray
    units: np.ndarray
    unit_weights: np.ndarray
    floor: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model. ``word_counts`` holds the ``count`` of each ``word`` in the training corpus."""

    word_counts: DataFrame
    tokens: int
    distinct_tokens: int
    vocabulary: Vocabulary
    network: Gru


def train_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    hidden_size: int = 16,
    own_units: int = 2048,
    n_classes: int = 48,
    bptt_steps: int = 16,
    head_words: int = 1 << 18,
    schedule: Sequence[tuple[float, float]] = TRAINING_SCHEDULE,
) -> LanguageModel:
    """Count all tokens and train the network on them with truncated backpropagation through time (BPTT).

    Each pass in ``schedule`` uses the next fraction of the documents, wrapping around if the fractions sum to
    more than 1. Each partition trains a copy of the network on windows of ``bptt_steps`` tokens, and the copies
    are averaged, weighted by token count. The network, unlike the counts, therefore depends slightly on the
    partitioning. Duplicate rows count each time. For empty input, the vocabulary contains only the end token.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    partial_counts = map_chunks(
        texts.select("text"), _count_tokens, "word bigint, count bigint"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    n_tokens, n_distinct_tokens = word_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    vocabulary = _build_vocabulary(
        word_counts, n_tokens + n_distinct_tokens + 1, own_units, head_words
    )

    network = Gru.initial(vocabulary.unit_weights, hidden_size, n_classes)
    normalized_hash = pmod(xxhash64("key"), lit(1 << 30)) / (1 << 30)
    hash_ranges = pairwise(
        accumulate((fraction for fraction, _ in schedule), initial=0)
    )
    for (low, high), (_, learning_rate) in zip(hash_ranges, schedule):
        train_df = texts.where(
            pmod(normalized_hash - low, lit(1.0)) < high - low
        ).select("text")
        network = _train_with_averaging(
            train_df, vocabulary, Trainer(network, learning_rate, bptt_steps)
        )
    return LanguageModel(word_counts, n_tokens, n_distinct_tokens, vocabulary, network)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, the model's log10 probability of the full text, and related metrics.

    The metrics are ``n_tokens``, ``n_known`` (tokens seen in training), per-token ``perplexity`` and
    ``base_score``, the log10 probability under an add-one smoothed unigram model. A null or empty
    text consists of only the end token. The hidden state is carried across the full text, regardless of
    length. Rows with null or duplicate ids are scored like any other.
    """
    texts = select_keyed_texts(docs, id_col, text_col)
    scores = materialize_result(
        docs.sparkSession, lambda: _compute_scores(texts, model), "scores"
    )
    return join_results(docs, row_key(id_col, text_col), scores)


def _compute_scores(texts: DataFrame, model: LanguageModel) -> DataFrame:
    load_model = broadcast_model(texts.sparkSession, (model.vocabulary, model.network))
    schema = "key binary, n_tokens bigint, unit_score double, head_score double, rare array<bigint>"
    head_scores = map_chunks(
        texts, lambda chunks: _score_chunks(chunks, *load_model()), schema
    )
    head_scores = materialize(
        head_scores.withColumns(
            {"row": monotonically_increasing_id(), "n_rare": size("rare")}
        )
    )

    # Only out-of-vocabulary words can be hot keys in this join, and Spark splits the skewed partitions.
    tail_counts = model.word_counts.where(col("count") <= model.vocabulary.floor)
    matches = head_scores.select("row", explode("rare").alias("word")).join(
        tail_counts, "word"
    )
    tail_scores = matches.groupBy("row").agg(
        count("*").alias("n_tail"), expr("sum(log10(count + 1)) AS tail_score")
    )

    log_count_sum = col("head_score") + coalesce("tail_score", lit(0.0))
    score = log_count_sum + col("unit_score")
    scores = head_scores.join(tail_scores, "row", "left").select(
        "key",
        "n_tokens",
        expr("n_tokens - n_rare + coalesce(n_tail, 0) AS n_known"),
        (
            log_count_sum
            - col("n_tokens") * math.log10(model.tokens + model.distinct_tokens + 1)
        ).alias("base_score"),
        score.alias("score"),
        F.pow(10.0, -score / col("n_tokens")).alias("perplexity"),
    )
    return scores.dropDuplicates(["key"])


def _build_vocabulary(
    word_counts: DataFrame, total_weight: int, own_units: int, head_words: int
) -> Vocabulary:
    # Derive the count cutoff from a histogram to avoid sorting all words.
    histogram = word_counts.groupBy("count").agg(count("*").alias("words"))
    top_bins = histogram.orderBy(desc("count")).limit(head_words + 1).toArrow()
    exceeds_limit = np.cumsum(top_bins["words"].to_numpy()) > head_words
    count_cutoff = int(top_bins["count"].to_numpy()[exceeds_limit].max(initial=1))

    head = word_counts.where(
        (col("count") > count_cutoff) | (col("word") == END_TOKEN)
    ).toArrow()
    words = head["word"].to_numpy()
    counts = head["count"].to_numpy()
    order = np.lexsort((words, -counts))
    order = order[words[order] != END_TOKEN]
    words, counts = np.append(END_TOKEN, words[order]), np.append(
        counts[words == END_TOKEN].sum(), counts[order]
    )

    n_dedicated = min(own_units, len(words))
    bands, band_ids = np.unique(
        -np.log2(counts[n_dedicated:]).astype(int), return_inverse=True
    )
    units = np.concatenate(
        [
            END + np.arange(n_dedicated),
            n_dedicated + band_ids,
            [n_dedicated + len(bands)],
        ]
    ).astype(np.int32)
    weights = np.append(counts + 1, max(1, total_weight - (counts + 1).sum()))
    return Vocabulary(
        words, np.append(counts, 0), units, np.bincount(units, weights), count_cutoff
    )


def _train_with_averaging(
    texts: DataFrame, vocabulary: Vocabulary, trainer: Trainer
) -> Gru:
    load_model = broadcast_model(texts.sparkSession, (vocabulary, trainer))

    def train_partition(chunks: Chunks) -> np.ndarray:
        local_vocabulary, local_trainer = load_model()
        index = pd.Index(local_vocabulary.words)
        for tokens, _ in _iter_token_blocks(map(_tokenize_chunk, chunks)):
            local_trainer.learn(local_vocabulary.units[index.get_indexer(tokens)])
        return local_trainer.units_seen * np.append(
            local_trainer.network.parameters, 1.0
        )

    network = trainer.network
    total = sum_over_partitions(texts, train_partition, len(network.parameters) + 1)
    return (
        replace(network, parameters=(total[:-1] / total[-1]).astype(np.float32))
        if total[-1]
        else network
    )


def _count_tokens(chunks: Chunks) -> Iterator[dict]:
    for tokens, _ in _iter_token_blocks(map(_tokenize_chunk, chunks)):
        yield dict(zip(("word", "count"), unique_counts(tokens)))


def _score_chunks(
    chunks: Chunks, vocabulary: Vocabulary, network: Gru
) -> Iterator[dict]:
    """Compute partial document scores from the head vocabulary and list the remaining words in ``rare``."""
    index = pd.Index(vocabulary.words)
    log_counts = np.log10(vocabulary.counts + 1)
    log_weights = np.log10(vocabulary.unit_weights)
    keyed_tokens = (
        (*_tokenize_chunk(chunk), chunk["key"].to_numpy(zero_copy_only=False))
        for chunk in chunks
    )
    for tokens, lengths, keys in _iter_token_blocks(keyed_tokens):
        token_ids = index.get_indexer(tokens)
        token_log_counts = log_counts[token_ids]
        units = vocabulary.units[token_ids]
        rare_indices = np.flatnonzero(token_log_counts == 0)
        network_scores = network.log_likelihoods(units, lengths) / math.log(10)
        yield {
            "key": keys,
            "n_tokens": lengths,
            "unit_score": network_scores - row_sums(log_weights[units], lengths),
            "head_score": row_sums(token_log_counts, lengths),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, lengths_to_offsets(lengths)),
                tokens[rare_indices],
            ),
        }


def _tokenize_chunk(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, lengths = hash_whitespace_tokens(chunk["text"])
    return (
        np.insert(word_hashes.view(np.int64), np.cumsum(lengths), END_TOKEN),
        lengths + 1,
    )


def _iter_token_blocks(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate consecutive chunks into blocks, flushing when the first array (tokens) reaches ``BLOCK_TOKENS``."""
    buffer: list[tuple[np.ndarray, ...]] = []
    for arrays in chunks:
        buffer.append(arrays)
        if sum(len(tokens) for tokens, *_ in buffer) >= BLOCK_TOKENS:
            block, buffer = [np.concatenate(parts) for parts in zip(*buffer)], []
            yield block
    if buffer:
        yield [np.concatenate(parts) for parts in zip(*buffer)]
