"""Pipeline that cleans and tokenizes raw documents into a training corpus.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is the output of the previous stage and ``folder``
holds the auxiliary tables. All stages except the last preserve their input columns. Null ids and duplicate
rows are handled as documented by each operator, and empty input produces empty output.
"""

import argparse
import posixpath
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, struct, when, xxhash64

from crewmart.llm.decontamination import drop_contaminated
from crewmart.llm.language_id import identify_languages, train_language_identifier
from crewmart.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from crewmart.llm.queries import default_piece_model, read_table
from crewmart.llm.sentence_pieces import encode_pieces, load_piece_model
from crewmart.llm.substring_dedup import remove_repeated_strings
from crewmart.operators.joins import union_all
from crewmart.session import build_session
from crewmart.sources.scratch import materialize_result, release_shuffles, scratch_scope
from crewmart.sources.warehouse import Draft, Tables, Warehouse

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a top language score below ``MIN_LANGUAGE_SCORE``.

    The classifier is trained on the ``lang`` labels. Unlabeled rows are scored like any other, but if no row
    has a label, no language is recognized and the result is empty.
    """
    scored_df = identify_languages(
        _wrap_row_in_struct(docs), train_language_identifier(docs)
    )
    return scored_df.filter(col("lang_score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Deduplicate documents at 80% similarity of five-word shingles, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, update ``n_chars``, and drop documents this leaves blank."""
    deduped_df = remove_repeated_strings(_wrap_row_in_struct(docs), min_bytes=200)
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    is_unchanged = col("n_removed") == 0
    filtered_df = deduped_df.filter(is_unchanged | col("kept_text").rlike(r"\S"))
    return filtered_df.select(
        when(is_unchanged, col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that contain at least 80% of any item in the ``benchmark`` table."""
    return drop_contaminated(
        docs, read_table(spark, folder, "benchmark"), shingle_words=5, threshold=0.8
    )


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``lossless`` using the tokenizer in ``TOKENIZER_DIR``."""
    return encode_pieces(docs, load_piece_model(spark, default_piece_model()))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_strings),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the folder's ``documents``, materializing each result as Parquet for the next stage.

    Each result is deleted as soon as the next one is written, so the shared folder never holds more than two.
    """

    def run_stages(stages: Sequence[tuple]) -> DataFrame:
        if not stages:
            return read_table(spark, folder, "documents")
        *upstream_stages, (name, stage) = stages
        return materialize_result(
            spark, lambda: stage(spark, run_stages(upstream_stages), folder), name
        )

    return run_stages(STAGES)


def publish(spark: SparkSession, folder: str, warehouse: str) -> Tables:
    """Run the stages like ``run``, but publish each result as a warehouse table named after its stage.

    A rerun resumes after the last stage published from the same documents, benchmark and tokenizer.
    If the path, size or modification time of any of their files has changed, all stages run again.
    """
    target = Warehouse(spark, warehouse)
    fingerprint = _compute_input_fingerprint(spark, folder)

    def write_stage_output(name: str, output_df: DataFrame, draft: Draft) -> None:
        draft.replace(name, output_df)
        draft.state[f"basis_of_{name}"] = fingerprint

    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        if target.read().state.get(f"basis_of_{name}") != fingerprint:
            with scratch_scope(spark):
                target.update(
                    partial(write_stage_output, name, stage(spark, docs, folder))
                )
            release_shuffles(spark)
        docs = target.read()[name]
    return target.read()


def compute_stage_yields(docs: DataFrame, published: Tables) -> DataFrame:
    """Count ``documents`` and ``text_bytes`` in the input (step 0) and after each published stage."""
    steps = [("input", docs), *((name, published[name]) for name, _ in STAGES)]
    agg_exprs = (
        "count(*) AS documents",
        "coalesce(sum(octet_length(text)), 0) AS text_bytes",
    )
    count_dfs = (
        df.selectExpr(f"{i} AS step", f"'{name}' AS stage", *agg_exprs)
        for i, (name, df) in enumerate(steps)
    )
    return union_all(count_dfs).orderBy("step")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean and tokenize a corpus, and show what each stage has left."
    )
    parser.add_argument("folder", help="holds documents.parquet and benchmark.parquet")
    parser.add_argument(
        "warehouse", help="receives a table per stage; name it again to resume"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    published = publish(spark, args.folder, args.warehouse)
    compute_stage_yields(read_table(spark, args.folder, "documents"), published).show(
        truncate=False
    )


def _compute_input_fingerprint(spark: SparkSession, folder: str) -> int:
    """Return an order-independent hash of input file paths, sizes and modification times. Contents are not read."""
    paths = [
        *(
            posixpath.join(folder, f"{name}.parquet")
            for name in ("documents", "benchmark")
        ),
        default_piece_model(),
    ]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.select(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select the id, the text and a ``row`` struct of all columns, so operators cannot overwrite the originals."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


if __name__ == "__main__":
    main()
