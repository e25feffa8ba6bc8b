import math
import random

import duckdb
import pytest

from crewmart.llm.queries import nearest_embeddings
from crewmart.llm.top_k import MAX_SCORE, top_k_inner_products
from crewmart.statements import build_statement
from tests.llm.corpora import Rows, make_corpus_df


def brute_force_top_k(queries: Rows, candidates: Rows, k: int) -> list[tuple]:
    def filter_valid_rows(rows: Rows) -> Rows:
        non_null_rows = (row for row in rows if None not in row and None not in row[1])
        return [
            (vec_id, vector)
            for vec_id, vector in non_null_rows
            if all(map(math.isfinite, vector))
        ]

    def compute_score(left: list, right: list) -> float:
        return max(-MAX_SCORE, min(MAX_SCORE, sum(x * y for x, y in zip(left, right))))

    results = []
    for query_id, query_vector in filter_valid_rows(queries):
        top_k = sorted(
            (-compute_score(query_vector, vector), vec_id)
            for vec_id, vector in filter_valid_rows(candidates)
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(results)


def run_top_k(
    spark,
    queries: Rows,
    candidates: Rows,
    k: int,
    element_type: str = "bigint",
    **options,
) -> list:
    input_dfs = (
        make_corpus_df(spark, rows, f"vec_id bigint, embedding array<{element_type}>")
        for rows in (queries, candidates)
    )
    return sorted(top_k_inner_products(*input_dfs, k, **options).collect())


@pytest.mark.parametrize("tile_rows", [8, 8192])
def test_ties_and_edge_cases_match_brute_force(spark, tile_rows):
    rng = random.Random(0)
    edge_cases = [
        (400, None),
        (401, [1, None, 1]),
        (None, [9, 9, 9]),
        (402, []),
        (403, [2]),
        (404, [1, 1, 1, 7]),
    ]
    edge_cases += [(405, [2, 2, 2]), (405, [2, 2, 2]), (405, [-2, 0, 0])]
    rows = [*((n, rng.choices(range(-2, 3), k=3)) for n in range(300)), *edge_cases]
    queries = [*rows[:20], *edge_cases, (999, [1, 0, 0, 5])]
    assert run_top_k(spark, queries, rows, 5, tile_rows=tile_rows) == brute_force_top_k(
        queries, rows, 5
    )


def test_preserves_large_integer_precision(spark):
    rows = [
        (1, [2**30, 1]),
        (2, [2**30, 2]),
        (3, [2**30, 3]),
        (4, [2**62, 0]),
        (5, [-(2**63), 0]),
    ]
    assert run_top_k(spark, rows, rows, 9) == brute_force_top_k(rows, rows, 9)


def test_fractional_and_non_finite_components(spark):
    rows = [
        (1, [0.5, 0.25]),
        (2, [-1.5, 2.0]),
        (3, [math.nan, 1.0]),
        (4, [1.0, -math.inf]),
        (5, [0.0, 0.0]),
    ]
    assert run_top_k(spark, rows, rows, 5, "double") == brute_force_top_k(rows, rows, 5)


@pytest.mark.parametrize(
    ("queries", "candidates"),
    [([], [(1, [1])]), ([(1, [1])], []), ([(1, [1])], [(1, [1])])],
)
def test_returns_no_rows_for_empty_input_or_self_match(spark, queries, candidates):
    assert run_top_k(spark, queries, candidates, 5) == []


def test_job_matches_reference_sql(spark, folders):
    connection = duckdb.connect()
    connection.read_parquet(f"{folders['sf0.1']}/embeddings.parquet").create_view(
        "embeddings"
    )
    expected = connection.sql(build_statement(nearest_embeddings)).fetchall()
    assert (
        sorted(nearest_embeddings(spark, folders["sf0.1"]).collect())
        == sorted(expected)
        != []
    )
