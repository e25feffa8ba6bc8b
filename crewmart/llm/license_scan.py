"""License detection by diagonal voting, as in FASTA sequence alignment (Pearson and Lipman, 1988).

Each word n-gram of a document is hashed and joined to an inverted index of template n-grams. Each match votes
for its *diagonal*: its position in the document minus its position in the template. An exact copy of a template
puts all its votes on one diagonal, and each word insertion or deletion shifts later votes to an adjacent one.
Nearby diagonals are merged into a candidate span, which is verified by word-level edit distance.
Only DataFrame functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    levenshtein,
    lit,
    min_by,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from crewmart.llm.documents import (
    join_results,
    select_keyed_texts,
    row_key,
    sanitize_utf8,
    with_texts,
)
from crewmart.llm.license_templates import TEMPLATES, Template
from crewmart.llm.words import ngram_starts, ngram_words, lower_ascii
from crewmart.operators.joins import lookup
from crewmart.sources.frames import create_literal_df
from crewmart.sources.scratch import materialize, materialize_result

# Matches runs of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Each template word is encoded as one CJK ideograph so that Spark's levenshtein gives a word-level edit distance.
MAX_TEMPLATE_LENGTH = 20_000
FIRST_IDEOGRAPH = 0x4E00


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
    *,
    ngram_size: int = 3,
    max_edit_percent: int = 20,
    max_drift: int = 8,
) -> DataFrame:
    """Scan each full text and add ``n_words``, sorted distinct ``licenses`` and the matching ``license_spans``.

    Each span has a ``start`` (zero-based word offset), a length in ``words``, the index of its ``template`` in
    ``templates``, a ``label`` and a ``similarity``, defined as 1 - edit distance / template length.
    Up to ``max_edit_percent`` percent of a template's words may be edited, so by default templates under five
    words must match exactly. For those, every occurrence is a separate span. Diagonals up to ``max_drift``
    apart are merged, and vote ties go to the lowest diagonal.

    Matching ignores ASCII case and punctuation. Null or empty texts have no words and no spans, and
    templates without words never match. Rows with null or duplicate ids are each matched on their own text.
    """
    spark = docs.sparkSession
    texts = select_keyed_texts(docs, id_col, text_col)

    def find_spans() -> DataFrame:
        templates_df = _tokenize_templates(
            spark, templates, ngram_size, max_edit_percent
        )
        widths, max_length = templates_df.agg(
            collect_set("width"), coalesce(F.max("length"), lit(0))
        ).first()
        if max_length > MAX_TEMPLATE_LENGTH:
            raise ValueError(f"a template may have at most {MAX_TEMPLATE_LENGTH} words")
        spans = _merge_diagonals(
            _compute_diagonal_votes(texts, templates_df, sorted(widths) or [1]),
            templates_df,
            max_drift,
        )
        candidates = spans.groupBy("key").agg(
            collect_set(struct("template", "start", "stop")).alias("spans")
        )
        return _verify_candidates(
            with_texts(materialize(candidates, "spans"), texts),
            templates_df,
            max_length,
        )

    matches = materialize_result(spark, find_spans, "licenses")
    docs_with_counts = docs.withColumn(
        "n_words",
        regexp_count(sanitize_utf8(text_col), lit(WORD_PATTERN)).cast("bigint"),
    )
    spans = coalesce("license_spans", array())
    return join_results(
        docs_with_counts, row_key(id_col, text_col), matches
    ).withColumns(
        {"license_spans": spans, "licenses": sort_array(array_distinct(spans["label"]))}
    )


def _words() -> Column:
    return regexp_extract_all(lower_ascii(col("text")), lit(WORD_PATTERN), 0)


def _tokenize_templates(
    spark: SparkSession,
    templates: Sequence[Template],
    ngram_size: int,
    max_edit_percent: int,
) -> DataFrame:
    """Return each template's tokens (``wording``), n-gram size (``width``) and maximum edit distance (``slack``)."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    raw_df = create_literal_df(
        spark, rows, {"template": "int", "label": "string", "text": "string"}
    )
    tokenized_df = raw_df.select(
        "template", "label", _words().alias("wording")
    ).withColumn("length", size("wording"))
    templates_df = tokenized_df.filter("length > 0").selectExpr(
        "*",
        f"least(length, {ngram_size}) AS width",
        f"int(length * {max_edit_percent} DIV 100) AS slack",
    )
    return materialize(templates_df, "templates")


def _explode_ngrams(df: DataFrame, words_col: str, widths: Sequence[int]) -> DataFrame:
    """Return one row per n-gram, with its start position (``place``), size (``gram_width``) and ``hash``."""
    positions = df.withColumn("place", explode(ngram_starts(col(words_col), widths[0])))
    ngrams = positions.withColumn("gram_width", explode(lit(widths))).filter(
        f"place + gram_width <= size({words_col})"
    )
    hashes = (
        when(
            col("gram_width") == width,
            xxhash64(*ngram_words(col(words_col), col("place"), width)),
        )
        for width in widths
    )
    return ngrams.withColumn("hash", coalesce(*hashes, lit(0)))


def _compute_diagonal_votes(
    texts: DataFrame, templates_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Collect the template ``offsets`` of matching n-grams for each document, template and ``diagonal``."""
    template_ngrams = (
        _explode_ngrams(templates_df, "wording", widths)
        .filter("gram_width = width")
        .withColumnRenamed("place", "offset")
    )
    index = materialize(
        template_ngrams.groupBy("hash").agg(
            collect_list(struct("template", "offset")).alias("holders")
        )
    )
    doc_ngrams = _explode_ngrams(
        texts.select("key", _words().alias("words")), "words", widths
    ).select("key", "place", "hash")
    matches = lookup(doc_ngrams, index, ["hash"], "inner").select(
        "key", "place", inline("holders")
    )
    diagonal = (col("place") - col("offset")).alias("diagonal")
    return matches.groupBy("key", "template", diagonal).agg(
        collect_set("offset").alias("offsets")
    )


def _merge_diagonals(
    votes: DataFrame, templates_df: DataFrame, max_drift: int
) -> DataFrame:
    """Return a span for each diagonal with the most votes in its window, if the window has enough votes in total.

    One edit invalidates at most ``width`` n-grams. The span runs from the template start implied by the earliest
    matched n-gram to the end implied by the latest. Diagonals of exact-match templates are never merged.
    """
    diagonals = lookup(
        votes, templates_df.drop("wording", "label"), ["template"], "inner"
    )
    diagonal = col("diagonal")
    vote_count = size("offsets")
    exact_match_key = when(col("slack") == 0, diagonal)
    window = (
        Window.partitionBy("key", "template", exact_match_key)
        .orderBy("diagonal")
        .rangeBetween(-max_drift, max_drift)
    )
    merged_df = diagonals.withColumns(
        {
            "votes": F.sum(vote_count).over(window),
            "leader": min_by(diagonal, struct(-vote_count, diagonal)).over(window),
            "first": min_by(
                diagonal, struct(array_min("offsets"), -vote_count, diagonal)
            ).over(window),
            "last": min_by(
                diagonal, struct(-array_max("offsets"), -vote_count, diagonal)
            ).over(window),
        }
    )
    candidates = merged_df.filter(
        "diagonal = leader AND votes >= length - width + 1 - width * slack"
    )
    return candidates.selectExpr(
        "key",
        "template",
        "greatest(first, 0) AS start",
        "greatest(last + length, 0) AS stop",
    )


def _verify_candidates(
    candidates: DataFrame, templates_df: DataFrame, max_length: int
) -> DataFrame:
    """Return each document's candidate spans that are within their template's maximum edit distance."""

    def extract_passage(span: Column) -> Column:
        words = F.slice(
            "words", span["start"] + 1, greatest(span["stop"] - span["start"], lit(0))
        )
        return span.dropFields("stop").withField("passage", words)

    def encode_words(words_col: str) -> Column:
        alphabet = lit(
            "".join(
                chr(FIRST_IDEOGRAPH + position) for position in range(max_length + 1)
            )
        )
        positions = transform(
            words_col, lambda word: array_position("wording", word).cast("int")
        )
        return array_join(
            transform(
                positions, lambda position: alphabet.substr(position + 1, lit(1))
            ),
            "",
        )

    tokenized_df = candidates.select("key", "spans", _words().alias("words"))
    passages = lookup(
        tokenized_df.select("key", inline(transform("spans", extract_passage))),
        templates_df,
        ["template"],
        "inner",
    )
    matches = passages.withColumn(
        "edits", levenshtein(encode_words("passage"), encode_words("wording"))
    ).filter("edits <= slack")
    span = expr(
        "struct(start, size(passage) AS words, template, label, 1 - edits / length AS similarity)"
    )
    return matches.groupBy("key").agg(
        sort_array(collect_set(span)).alias("license_spans")
    )
