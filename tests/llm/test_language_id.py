import pytest

from crewmart.llm.language_id import identify_languages, train_language_identifier
from crewmart.llm.queries import language_predictions, read_table
from crewmart.llm.sampling import stratified_hash_sample
from tests.llm.corpora import (
    collect_and_verify,
    make_corpus_df,
    make_edge_case_rows,
    make_random_text,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"

# Synthetic languages distinguished by their alphabets.
ALPHABETS_BY_LANGUAGE = {"aa": "abcdefgh", "bb": "efghijkl", "rare": "жзийклмн"}


def test_classifies_held_out_texts_and_edge_cases(spark):
    training_rows = [
        (n, make_random_text(n, 30, ALPHABETS_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate(["aa"] * 300 + ["bb"] * 30 + ["rare"])
    ]
    training_rows += [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
        training_rows[0],
    ]
    model = train_language_identifier(
        make_corpus_df(spark, training_rows, LABELLED_SCHEMA), max_examples=90
    )
    assert (
        model.languages == list(ALPHABETS_BY_LANGUAGE)
        and (model.weights == 0).mean() > 0.99
    )

    expected_languages = {
        make_random_text(1000 + n, 20, ALPHABETS_BY_LANGUAGE[lang]).upper(): lang
        for n, lang in enumerate([*ALPHABETS_BY_LANGUAGE] * 10)
    }
    expected_languages[
        f"{make_random_text(1, 200, ALPHABETS_BY_LANGUAGE['aa'])} {make_random_text(2, 30_000, ALPHABETS_BY_LANGUAGE['bb'])}"
    ] = "bb"
    rows = [*enumerate(expected_languages), *make_edge_case_rows()]
    scores_by_text = {}
    for row in collect_and_verify(
        identify_languages(make_corpus_df(spark, rows), model), rows
    ):
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred
                == expected_languages.get(row.text, row.lang_pred)
                != "und"
                and 1 / 3 <= row.lang_score <= 1
            )
        else:
            assert (row.lang_pred, row.lang_score) == ("und", 0)
        assert scores_by_text.setdefault(row.text, row.lang_score) == row.lang_score


def test_empty_training_set_predicts_undetermined(spark):
    model = train_language_identifier(make_corpus_df(spark, [], LABELLED_SCHEMA))
    assert (
        identify_languages(make_corpus_df(spark, [(1, "some words")]), model)
        .first()
        .lang_pred
        == "und"
    )
    assert identify_languages(make_corpus_df(spark, []), model).collect() == []


def test_stratified_sample_selects_smallest_hashes_per_stratum(spark):
    df = spark.range(5000).selectExpr(
        "if(id < 3, 'few', 'many') AS kind", "xxhash64(id DIV 2) AS hash"
    )
    distinct_rows = sorted(set(df.collect()))
    assert (
        sorted(stratified_hash_sample(df, "kind", 40).collect()) == distinct_rows[:22]
    )
    with pytest.raises(ValueError, match="cannot cover"):
        stratified_hash_sample(df, "kind", 1)


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark, folders):
    docs_df = read_table(spark, folders["sf0.01"], "documents")
    rows = (
        language_predictions(spark, folders["sf0.01"])
        .join(docs_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    accuracy = sum(row.lang_pred == row.lang for row in rows) / len(rows)
    assert accuracy > 0.95 and sum(row.score for row in rows) / len(
        rows
    ) == pytest.approx(accuracy, abs=0.04)
