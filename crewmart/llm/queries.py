"""Jobs that run the corpus operators with production settings on a folder of Parquet tables.

The folder contains ``documents`` and, as needed, ``benchmark``, ``labels``, ``pages`` and ``embeddings``. Jobs that
train a model reserve a deterministic subset of the documents for evaluation and flag it as ``held_out``.
"""

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    floor,
    forall,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
)

from crewmart.llm.decontamination import flag_contamination
from crewmart.llm.documents import sanitize_utf8
from crewmart.llm.language_id import identify_languages, train_language_identifier
from crewmart.llm.license_scan import scan_licenses
from crewmart.llm.license_templates import COMMON_NAMES, TEMPLATES
from crewmart.llm.lm_scoring import score_documents, train_language_model
from crewmart.llm.near_dedup import SimilarityConfig, group_near_duplicates
from crewmart.llm.sentence_pieces import encode_pieces, load_piece_model
from crewmart.llm.substring_dedup import remove_repeated_strings
from crewmart.llm.top_k import top_k_inner_products
from crewmart.llm.toxicity import score_toxicity, train_toxicity_model
from crewmart.llm.url_filters import ALLOW, BLOCK, filter_urls, create_url_rules

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(str(folder), f"{name}.parquet"))


def default_piece_model() -> str:
    """Return the tokenizer model path under the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the path of a model, or set TOKENIZER_DIR to the folder with {PIECE_MODEL_FILE}"
        )
    folder = os.environ["TOKENIZER_DIR"]
    return posixpath.join(
        folder if "://" in folder else f"file://{os.path.abspath(folder)}",
        PIECE_MODEL_FILE,
    )


def sentence_piece_ids(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and flag whether the encoding is lossless."""
    model = load_piece_model(spark, model_path or default_piece_model())
    encoded = encode_pieces(read_table(spark, folder, "documents"), model)
    return encoded.select("doc_id", "n_pieces", "lossless", "piece_ids")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a recurrent model trained on 6/7 of the corpus, alongside a word-count baseline."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", _is_held_out(7)
    )
    model = train_language_model(docs.filter("NOT held_out"))
    scored = score_documents(docs, model).withColumn(
        "train_tokens", lit(model.tokens).cast("bigint")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """List the benchmark items with at least 80% containment in each document."""
    flagged = flag_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return flagged.select("doc_id", "contaminated", "containment", "item_ids")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by applying the crawl policy to its own URL or an alias URL."""
    verdicts = filter_urls(
        read_table(spark, folder, "pages"), create_url_rules(spark, URL_RULES)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "alias_class", "alias_rule"
    )


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on 3/4 of the corpus."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _is_held_out(4)
    )
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", col("lang_score").alias("score")
    )


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List the licenses declared in each document. The ``base`` columns cover the three ``COMMON_NAMES`` templates.

    ``score`` is the highest span similarity, or 0 if no span matches.
    """
    scanned = scan_licenses(read_table(spark, folder, "documents"), TEMPLATES)
    common_template_ids = [TEMPLATES.index(template) for template in COMMON_NAMES]
    base_spans = F.filter(
        "license_spans", lambda span: span["template"].isin(common_template_ids)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_spans).cast("bigint").alias("n_base"),
        array_min(base_spans["start"]).cast("bigint").alias("first_word"),
        array_max(base_spans["start"]).cast("bigint").alias("last_word"),
        array_join(sort_array(array_distinct(base_spans["label"])), ",").alias(
            "base_labels"
        ),
        array_join("licenses", ",").alias("labels"),
        coalesce(array_max("license_spans.similarity"), lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicates at 80% four-word shingle similarity and flag the document to keep in each group."""
    grouped = group_near_duplicates(
        read_table(spark, folder, "documents"),
        SimilarityConfig(shingle_words=4, threshold=0.8),
    )
    return grouped.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = 0.3
) -> DataFrame:
    """Train on 3/4 of the labels and return each document's toxicity score and nearest examples."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~_is_held_out(4)))
    )
    predicted = (col("toxicity") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out(4), col("toxicity").alias("score"), predicted, "evidence"
    )


def repeated_string_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return each document's removal counts and retained-bytes digest."""
    deduplicated = remove_repeated_strings(
        read_table(spark, folder, "documents"), min_bytes=200
    )
    return deduplicated.select(
        "doc_id",
        octet_length(sanitize_utf8("text")).cast("bigint").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(
    spark: SparkSession, folder: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Quantize embeddings in steps of 1/256 and find the top ``k`` matches for ids divisible by ``query_every``."""
    quantized = transform(
        "embedding", lambda component: floor(256 * component.cast("double"))
    )
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    vectors = (
        read_table(spark, folder, "embeddings")
        .filter(is_finite)
        .select("vec_id", quantized.alias("embedding"))
    )
    matches = top_k_inner_products(
        vectors.filter(col("vec_id") % query_every == 0), vectors, k
    )
    return matches.selectExpr(
        "bigint(query_id) AS query_id", "rank", "bigint(match_id) AS vec_id", "score"
    )


def _is_held_out(num_folds: int) -> Column:
    """Flag rows in the holdout fold, one of ``num_folds`` assigned by id hash. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )
