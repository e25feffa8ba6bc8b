"""Toxicity scoring by k-nearest neighbours, with the nearest labelled examples returned as evidence.

Texts are TF-IDF vectors over the examples' full vocabulary, with words upweighted by their association with toxic
labels. With TF-IDF alone, the nearest examples would be those on the same topic, since the few words that make
a text toxic contribute little to cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    when,
    xxhash64,
)

from crewmart.llm.documents import sanitize_utf8, with_struct_fields
from crewmart.llm.kernels.arrays import (
    SparseRows,
    inverse_document_frequency,
    lengths_to_offsets,
    lengths_to_row_indices,
    unique_counts,
)
from crewmart.llm.kernels.block_max import BlockMaxIndex
from crewmart.llm.kernels.classifiers import fit_sigmoid, sigmoid
from crewmart.llm.kernels.texts import Texts
from crewmart.llm.sampling import stratified_hash_sample
from crewmart.llm.tasks import (
    Chunks,
    apply_to_texts,
    map_chunks,
    broadcast_model,
    sum_over_partitions,
)
from crewmart.sources.scratch import materialize, scratch_scope

# A neighbour at cosine distance d has weight (1 - d) / (d + DISTANCE_SMOOTHING).
DISTANCE_SMOOTHING = 0.25

# Weight of the non-toxic prior, which prevents a few distant neighbours from dominating the vote.
PRIOR_WEIGHT = 1.0

NUM_EVIDENCE_EXAMPLES = 3

# Maximum size of the broadcast index. A posting takes 6 to 8 bytes for a rare word and up to 48 for a common one.
MAX_POSTINGS = 1 << 23


@dataclass(frozen=True)
class ToxicityModel:
    """A k-nearest-neighbour toxicity classifier.

    ``terms`` are word hashes, whose ``weights`` include the IDF. ``ids`` and ``labels`` describe the indexed examples.
    """

    terms: pd.Index
    weights: np.ndarray
    index: BlockMaxIndex
    ids: pa.Array
    id_type: str
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    offset: float = 0.0

    def predict(self, texts: pa.Array) -> dict:
        nearest, cosines = self.index.search(
            _count_terms(texts, self.terms).tf_idf(self.weights), self.neighbours
        )
        is_evidence = (nearest >= 0) & (
            np.arange(self.neighbours) < NUM_EVIDENCE_EXAMPLES
        )
        evidence = {
            "id": self.ids.take(nearest[is_evidence]),
            "cosine": cosines[is_evidence],
            "label": self.labels[nearest[is_evidence]],
        }
        evidence_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(is_evidence.sum(axis=1)),
            pa.record_batch(evidence).to_struct_array(),
        )
        votes = _compute_votes(nearest, cosines, self.labels)
        return {
            "toxicity": sigmoid(self.slope * votes + self.offset),
            "evidence": evidence_lists,
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    *,
    max_examples: int = 20_000,
    neighbours: int = 15,
) -> ToxicityModel:
    """Train a model by indexing at most ``max_examples`` labelled texts, sampled by id hash.

    The vocabulary includes every word in these examples, regardless of label, and is never pruned. If the index is
    too large to broadcast, training raises a ``ValueError`` asking for fewer examples. Document frequencies are
    computed over all ``docs``. Scores are calibrated on leave-one-out votes.

    A label above 0 means toxic. Rows with a null id or label are not used as examples. Duplicate texts count as one
    example, and conflicting labels are averaged. With no examples, every score is 0.5.
    """
    texts = docs.select(col(id_col).alias("id"), sanitize_utf8(text_col).alias("text"))
    binary_labels = labels.select(
        col(id_col).alias("id"),
        (col(label_col).cast("double") > 0).cast("int").alias("label"),
    )
    with scratch_scope(docs.sparkSession):
        examples = _sample_examples(texts, binary_labels.dropna(), max_examples)
        terms, boosts = _compute_term_weights(examples)
        doc_freqs = sum_over_partitions(
            texts.drop("id"),
            lambda chunks: _document_frequencies(chunks, terms),
            len(terms) + 1,
        )
        weights = boosts * inverse_document_frequency(doc_freqs[:-1], doc_freqs[-1])
        return _calibrate_model(
            examples, *_build_indexed_model(examples, terms, weights, neighbours)
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Score each full text, adding a calibrated ``toxicity`` probability and its supporting ``evidence``.

    The evidence lists the nearest examples with their ``id``, ``cosine`` and ``label``. Words are lowercased runs of
    letters and digits. A text that shares no word with any example, such as a null or empty one,
    has no evidence and the lowest score. Ties between examples are broken by their fixed order in the index,
    so the result depends only on the text. No shuffle is needed.
    """
    schema = f"toxicity double, evidence array<struct<id: {model.id_type}, cosine: double, label: double>>"
    return with_struct_fields(
        docs,
        apply_to_texts(
            docs.sparkSession, model.predict, sanitize_utf8(text_col), schema
        ),
    )


def _sample_examples(texts: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct texts, each with its ``hash``, minimum ``id`` and mean ``label``."""
    matched_labels = (
        labels.groupBy("id")
        .agg(avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
    )
    matched_labels = materialize(
        matched_labels.withColumns({"hash": xxhash64("id"), "everything": lit(0)}),
        "labels",
    )
    sampled_labels = matched_labels.join(
        broadcast(stratified_hash_sample(matched_labels, "everything", limit)),
        "hash",
        "semi",
    )
    labelled = texts.join(broadcast(sampled_labels.select("id", "label")), "id")
    deduplicated = labelled.groupBy("text").agg(
        F.min("id").alias("id"), avg("label").alias("label")
    )
    examples = materialize(
        deduplicated.withColumns({"hash": xxhash64("text"), "everything": lit(0)}),
        "examples",
    )
    if examples.count() <= limit:
        return examples
    # Duplicate ids with different texts pushed the count over the limit, so sample again.
    return examples.join(
        broadcast(stratified_hash_sample(examples, "everything", limit)), "hash", "semi"
    )


def _compute_term_weights(examples: DataFrame) -> tuple[pd.Index, np.ndarray]:
    """Return the examples' vocabulary and each word's boost factor, 1 + G.

    G is the log-likelihood ratio (Dunning, 1993) for the word appearing more often in toxic than non-toxic examples.
    It approaches 0 as the two rates converge, and is 0 for a word that is less frequent in toxic examples.
    """
    num_examples, num_toxic = examples.agg(
        F.count("*"), coalesce(F.sum("label"), lit(0.0))
    ).first()
    partial_stats = map_chunks(
        examples.select("text", "label"),
        _compute_word_stats,
        "word bigint, held bigint, toxic double",
    )
    word_stats = materialize(
        partial_stats.groupBy("word").agg(
            F.sum("held").alias("held"), F.sum("toxic").alias("toxic")
        )
    )

    def log_likelihood(successes: Column, trials: Column) -> Column:
        """Return the binomial log-likelihood at the observed success rate."""
        return sum(
            when(count > 0, count * log(count / trials)).otherwise(0)
            for count in (successes, trials - successes)
        )

    doc_freq = col("held")
    toxic_freq = col("toxic")
    g = 2 * (
        log_likelihood(toxic_freq, doc_freq)
        + log_likelihood(num_toxic - toxic_freq, num_examples - doc_freq)
        - log_likelihood(lit(num_toxic), lit(num_examples))
    )
    boost = 1 + when(toxic_freq * num_examples > doc_freq * num_toxic, g).otherwise(0.0)
    num_postings = word_stats.agg(F.sum("held")).first()[0] or 0
    if num_postings > MAX_POSTINGS:
        raise ValueError(
            f"the index would have {num_postings} postings, and may have {MAX_POSTINGS}: lower max_examples"
        )
    table = word_stats.select("word", boost.alias("emphasis")).toArrow().sort_by("word")
    return pd.Index(table["word"].to_numpy()), table["emphasis"].to_numpy()


def _build_indexed_model(
    examples: DataFrame, terms: pd.Index, weights: np.ndarray, neighbours: int
) -> tuple[ToxicityModel, np.ndarray]:
    """Return the uncalibrated model and the hash of each example in its index."""
    id_type = examples.schema["id"].dataType.simpleString()
    schema = f"hash bigint, id {id_type}, label double, columns array<int>, counts array<int>"
    table = (
        map_chunks(examples, lambda chunks: _vectorize_examples(chunks, terms), schema)
        .toArrow()
        .sort_by("hash")
    )
    lengths = pc.list_value_length(table["columns"]).to_numpy()
    counts = SparseRows(
        lengths,
        *(pc.list_flatten(table[name]).to_numpy() for name in ("columns", "counts")),
    )
    vectors = counts.tf_idf(weights)
    labels = table["label"].to_numpy()

    # Cluster examples by their highest-weighted term to tighten the block-max bounds.
    nonempty_rows = np.flatnonzero(lengths)
    top_term_indices = np.lexsort((-vectors.values, lengths_to_row_indices(lengths)))[
        lengths_to_offsets(lengths)[nonempty_rows]
    ]
    order = nonempty_rows[
        np.lexsort(
            (-vectors.values[top_term_indices], vectors.columns[top_term_indices])
        )
    ]
    vectors = vectors.take(order)
    index = BlockMaxIndex(vectors, len(terms))
    ids = table["id"].take(order).combine_chunks()
    model = ToxicityModel(
        terms, weights, index, ids, id_type, labels[order], neighbours
    )
    return model, table["hash"].to_numpy()[order]


def _calibrate_model(
    examples: DataFrame, model: ToxicityModel, hashes: np.ndarray
) -> ToxicityModel:
    """Calibrate scores by fitting a sigmoid to the examples' leave-one-out votes."""
    spark = examples.sparkSession
    get_model = broadcast_model(spark, (model, hashes))
    schema = "hash bigint, label double, vote double"
    repartitioned = examples.repartition(spark.sparkContext.defaultParallelism)
    votes = (
        map_chunks(
            repartitioned,
            lambda chunks: _leave_one_out_votes(chunks, *get_model()),
            schema,
        )
        .toArrow()
        .sort_by("hash")
    )
    slope, offset = fit_sigmoid(votes["vote"].to_numpy(), votes["label"].to_numpy())
    return replace(model, slope=slope, offset=offset)


def _leave_one_out_votes(
    chunks: Chunks, model: ToxicityModel, hashes: np.ndarray
) -> Iterator[dict]:
    for chunk in chunks:
        vectors = _count_terms(chunk["text"], model.terms).tf_idf(model.weights)
        nearest, cosines = model.index.search(vectors, model.neighbours + 1)
        is_not_self = np.append(hashes, 0)[nearest] != chunk["hash"].to_numpy()[:, None]
        votes = _compute_votes(
            nearest,
            cosines * (is_not_self & (is_not_self.cumsum(axis=1) <= model.neighbours)),
            model.labels,
        )
        yield {"hash": chunk["hash"], "label": chunk["label"], "vote": votes}


def _compute_votes(
    nearest: np.ndarray, cosines: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the distance-weighted fraction of toxic neighbours for each row."""
    weights = cosines / (1 - cosines + DISTANCE_SMOOTHING)
    return (weights * np.append(labels, 0)[nearest]).sum(axis=1) / (
        weights.sum(axis=1) + PRIOR_WEIGHT
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize the texts and return each word's hash and row index."""
    normalized = Texts.of(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
        )
    )
    is_word_byte = (
        ((normalized.data - ord("a")) < 26)
        | ((normalized.data - ord("0")) < 10)
        | (normalized.data > 0x7F)
    )
    hashes, lengths = normalized.hash_words(is_word_byte)
    return hashes.view(np.int64), lengths_to_row_indices(lengths)


def _count_terms(texts: pa.Array, terms: pd.Index) -> SparseRows:
    word_hashes, rows = _words(texts)
    columns = terms.get_indexer(word_hashes)
    packed_indices, counts = unique_counts((rows << 32 | columns)[columns >= 0])
    return SparseRows(
        np.bincount(packed_indices >> 32, minlength=len(texts)),
        packed_indices & 0xFFFFFFFF,
        counts,
    )


def _compute_word_stats(chunks: Chunks) -> Iterator[dict]:
    for chunk in chunks:
        word_hashes, rows = _words(chunk["text"])
        codes, unique_hashes = pd.factorize(word_hashes)
        packed_indices, _ = unique_counts(rows << 32 | codes)
        codes = packed_indices & 0xFFFFFFFF
        labels = chunk["label"].to_numpy()[packed_indices >> 32]
        yield {
            "word": unique_hashes,
            "held": np.bincount(codes),
            "toxic": np.bincount(codes, labels).astype(np.float64),
        }


def _vectorize_examples(chunks: Chunks, terms: pd.Index) -> Iterator[dict]:
    for chunk in chunks:
        counts = _count_terms(chunk["text"], terms)
        yield {
            **{name: chunk[name] for name in ("hash", "id", "label")},
            "columns": pa.ListArray.from_arrays(
                lengths_to_offsets(counts.lengths), counts.columns.astype(np.int32)
            ),
            "counts": pa.ListArray.from_arrays(
                lengths_to_offsets(counts.lengths), counts.values.astype(np.int32)
            ),
        }


def _document_frequencies(chunks: Chunks, terms: pd.Index) -> np.ndarray:
    """Return each term's document frequency, followed by the total document count."""
    doc_freqs = np.zeros(len(terms) + 1, np.int64)
    for chunk in chunks:
        np.add.at(doc_freqs, _count_terms(chunk["text"], terms).columns, 1)
        doc_freqs[-1] += len(chunk)
    return doc_freqs
