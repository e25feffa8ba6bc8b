import pytest
from pyspark.sql.functions import col

from crewmart.llm.documents import select_one_row_per_key, row_key, exclude_keys
from crewmart.operators.key_filter import FILTER_WORDS, FILTER_WORDS_SETTING
from tests.llm.corpora import collect_and_verify, make_corpus_df
from tests.support import settings


@pytest.mark.parametrize("filter_words", [1, FILTER_WORDS], ids=["overfull", "roomy"])
def test_row_selection_is_exact_despite_filter_false_positives(
    spark, either_size, filter_words
):
    matched_rows, unmatched_rows = (
        [(doc_id, "text") for doc_id in range(first_id, 200, 2)] for first_id in (0, 1)
    )
    unmatched_rows += [(None, None), (1, "text")]
    docs_df = make_corpus_df(spark, [*matched_rows, *unmatched_rows, *matched_rows[:5]])
    key = row_key("doc_id", "text")
    keys_df = docs_df.filter("doc_id % 2 = 0").select(key.alias("key"))
    with settings(spark, {FILTER_WORDS_SETTING: filter_words}):
        assert collect_and_verify(exclude_keys(docs_df, key, keys_df), unmatched_rows)
        assert collect_and_verify(
            select_one_row_per_key(docs_df, key, keys_df), matched_rows
        )


def test_exclude_keys_avoids_shuffle_for_small_key_sets(spark):
    docs_df = make_corpus_df(spark, [(1, "goes"), (2, "stays")])
    filtered_df = exclude_keys(docs_df, col("doc_id"), spark.range(2).toDF("key"))
    assert (
        "hashpartitioning"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_and_verify(filtered_df, [(2, "stays")])
