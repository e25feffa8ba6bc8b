"""Language identification by sparse logistic regression on TF-IDF character n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from crewmart.llm.documents import sanitize_utf8, with_struct_fields
from crewmart.llm.kernels.arrays import (
    SparseRows,
    inverse_document_frequency,
    unique_counts,
)
from crewmart.llm.kernels.classifiers import (
    Ftrl,
    fit_temperature,
    compute_logits,
    softmax,
)
from crewmart.llm.kernels.texts import Texts
from crewmart.llm.sampling import stratified_hash_sample
from crewmart.llm.tasks import Chunks, apply_to_texts, map_chunks, sum_over_partitions

UNDETERMINED = "und"

MAX_NGRAM_SIZE = 3
FEATURE_BITS = 18
NUM_FEATURES = 1 << FEATURE_BITS

# Multiplier for 32-bit Fibonacci hashing.
GRAM_MULTIPLIER = np.uint32(0x9E3779B1)

# Hold out every Nth example of each language for temperature calibration.
CALIBRATION_EVERY = 5


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier. ``weights`` has one row per language and one column per hashed n-gram."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> dict:
        probs = np.zeros((len(texts), len(self.languages) + 1))
        if self.languages:
            logits = compute_logits(
                _count_ngrams(texts).tf_idf(self.idf), self.weights
            ).astype(np.float64)
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
                zero_copy_only=False
            )
            probs[has_letter, 1:] = softmax(logits[has_letter] / self.temperature)
        labels = pa.array([UNDETERMINED, *self.languages])
        return {
            "lang_pred": labels.take(probs.argmax(axis=1)),
            "lang_score": probs.max(axis=1),
        }


def train_language_identifier(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    *,
    max_examples: int = 5000,
    ftrl: Ftrl = Ftrl()
) -> LanguageIdentifier:
    """Train a language identifier on rows that have a language label and contain at least one letter.

    Document frequencies are computed over all eligible rows. The weights and temperature are fitted in a
    single task on a stratified hash sample of at most ``max_examples`` distinct examples, with an equal quota
    per language. Duplicate rows count as one example. If no rows are eligible, the model has no languages.
    """
    labelled_df = docs.select(
        sanitize_utf8(text_col).alias("text"),
        col(lang_col).cast("string").alias("lang"),
    )
    labelled_df = labelled_df.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    hashed_df = labelled_df.withColumn("hash", xxhash64("text", "lang"))
    sample_keys = stratified_hash_sample(hashed_df, "lang", max_examples)
    languages = sorted(
        row.lang for row in sample_keys.select("lang").distinct().collect()
    )

    doc_freqs = sum_over_partitions(
        labelled_df.select("text"), _document_frequencies, NUM_FEATURES + 1
    )
    idf = inverse_document_frequency(doc_freqs[:-1], doc_freqs[-1]).astype(np.float32)
    if not languages:
        return LanguageIdentifier([], idf, np.zeros((0, NUM_FEATURES), np.float32), 1.0)

    examples = hashed_df.join(
        broadcast(sample_keys), ["lang", "hash"], "semi"
    ).dropDuplicates(["hash"])
    model_row = map_chunks(
        examples.repartition(1).sortWithinPartitions("hash"),
        lambda chunks: [_fit_classifier(chunks, languages, idf, ftrl)],
        "weights binary, temperature double",
    ).first()
    weights = np.frombuffer(model_row.weights, np.float32).reshape(
        len(languages), NUM_FEATURES
    )
    return LanguageIdentifier(languages, idf, weights, model_row.temperature)


def identify_languages(
    docs: DataFrame, model: LanguageIdentifier, text_col: str = "text"
) -> DataFrame:
    """Add the predicted language ``lang_pred`` of each full text and its calibrated probability ``lang_score``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the first language in lexicographic order. For a given model, the result depends only on the text.
    """
    schema = "lang_pred string, lang_score double"
    return with_struct_fields(
        docs,
        apply_to_texts(
            docs.sparkSession, model.predict, sanitize_utf8(text_col), schema
        ),
    )


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams in each lowercased text."""
    # Left-pad each text with spaces so that n-grams running past the end of a text do not depend on the next one.
    padding = " " * (MAX_NGRAM_SIZE - 1)
    padded = pc.binary_join_element_wise(
        padding, pc.utf8_lower(texts.cast(pa.string())), ""
    )
    joined = Texts.of(padded).data.tobytes().decode() + padding
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    row_keys = np.arange(len(texts) + 1, dtype=np.uint32) << FEATURE_BITS
    row_prefixes = np.repeat(row_keys[:-1], pc.utf8_length(padded).to_numpy())

    keys = np.empty((MAX_NGRAM_SIZE, len(row_prefixes)), np.uint32)
    hashes = np.ones(len(row_prefixes), np.uint32)
    for offset in range(MAX_NGRAM_SIZE):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[offset : offset + len(row_prefixes)]
        ) * GRAM_MULTIPLIER
        keys[offset] = row_prefixes | hashes >> 32 - FEATURE_BITS
    unique_keys, counts = unique_counts(keys.ravel())
    return SparseRows(
        np.diff(np.searchsorted(unique_keys, row_keys)),
        (unique_keys & NUM_FEATURES - 1).view(np.int32),
        counts,
    )


def _document_frequencies(chunks: Chunks) -> np.ndarray:
    """Return the document frequency of each feature, followed by the total document count."""
    doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
    for chunk in chunks:
        np.add.at(doc_freqs, _count_ngrams(chunk["text"]).columns, 1)
        doc_freqs[-1] += len(chunk)
    return doc_freqs


def _fit_classifier(
    chunks: Chunks, languages: list[str], idf: np.ndarray, ftrl: Ftrl
) -> dict:
    def encode(chunk: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        vectors = _count_ngrams(chunk["text"]).tf_idf(idf)
        label_ids = pc.index_in(chunk["lang"], pa.array(languages)).to_numpy()
        return label_ids, vectors.lengths, vectors.columns, vectors.values

    labels, *arrays = map(np.concatenate, zip(*map(encode, chunks)))
    features = SparseRows(*arrays)
    is_holdout = np.zeros(len(labels), bool)
    for label_id in range(len(languages)):
        is_holdout[
            np.flatnonzero(labels == label_id)[
                CALIBRATION_EVERY - 1 :: CALIBRATION_EVERY
            ]
        ] = True

    weights = ftrl.fit(
        features.take(np.flatnonzero(~is_holdout)),
        labels[~is_holdout],
        NUM_FEATURES,
        len(languages),
    )
    logits = compute_logits(features.take(np.flatnonzero(is_holdout)), weights)
    return {
        "weights": [weights.tobytes()],
        "temperature": [fit_temperature(logits, labels[is_holdout])],
    }
