"""Tests for jobs with no reference SQL, checked against brute-force results or error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from crewmart.audits.dimensions import dim_spelling_suggestions
from crewmart.audits.extract import stratified_audit_sample
from crewmart.history.links import career_path_distances
from crewmart.history.sketches import (
    QUANTILES,
    SKETCH_TABLE,
    approx_distinct_employees,
    approx_frequent_values,
    approx_salary_quantiles,
)
from crewmart.statements import with_ctes
from tests import brute_force
from tests.support import rows, run_sql


def run_query(folder, query):
    return rows(run_sql(folder, with_ctes(query)))


def test_spelling_suggestions_are_nearest_members_by_edit_distance(spark, folder):
    members = run_query(
        folder,
        "SELECT dimension, member, member_id, member_desc FROM members WHERE member IS NOT NULL",
    )
    unmatched_values = run_query(
        folder,
        """SELECT dimension, member, count(*) FROM staged_mentions ANTI JOIN members USING (dimension, member)
           WHERE member IS NOT NULL GROUP BY ALL""",
    )
    expected = []
    for dimension, text, count in unmatched_values:
        candidates = [member[1:] for member in members if member[0] == dimension]
        scored_candidates = [
            (brute_force.edit_distance(text, member), *rest)
            for member, *rest in candidates
        ]
        distance, member_id, suggestion = min(
            (candidate for candidate in scored_candidates if candidate[0] <= 2),
            default=(None, None, None),
        )
        expected.append((dimension, text, count, member_id, suggestion, distance))
    assert rows(dim_spelling_suggestions(spark, folder)) == expected


def test_career_paths_match_breadth_first_search(spark, folder):
    transitions = run_query(
        folder,
        """WITH jobs AS (FROM effective JOIN lookup_ids ON dimension = 'position' AND member = f_position)
           SELECT a.lookup_id AS origin, b.lookup_id AS destination, count(DISTINCT v_emp_id)
           FROM jobs a JOIN jobs b USING (v_emp_id)
           WHERE b.snapshot_no = a.snapshot_no + 1 AND origin <> destination GROUP BY ALL""",
    )
    counts_by_edge = {
        (origin, destination): count for origin, destination, count in transitions
    }
    expected = sorted(
        (*pair, hops, counts_by_edge.get(pair, 0))
        for pair, hops in brute_force.shortest_path_lengths(counts_by_edge).items()
    )
    assert expected and rows(career_path_distances(spark, folder)) == expected


@pytest.mark.parametrize("tables", ["sf0.1", "hostile"])
def test_distinct_employee_estimates_are_within_five_percent(
    spark, folders, warehouse, tables
):
    exact = run_query(
        folders[tables],
        """SELECT f_department, snapshot_date, count(*), count(DISTINCT v_emp_id),
                  sum(count(DISTINCT v_emp_id) FILTER (is_first))
                      OVER (PARTITION BY f_department ORDER BY snapshot_date)
           FROM (SELECT *, snapshot_date = min(snapshot_date) OVER (PARTITION BY f_department, v_emp_id) AS is_first
                 FROM delivered WHERE v_emp_id > 0)
           GROUP BY f_department, snapshot_date""",
    )
    actual = rows(
        approx_distinct_employees(spark, folders[tables], warehouse.folder.uri)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in exact]
    assert [row[3:] for row in actual] == [
        pytest.approx((row[3], int(row[4])), rel=0.05, abs=2) for row in exact
    ]
    assert warehouse.read()[SKETCH_TABLE].count() == len(exact)


@pytest.mark.parametrize("tables", ["sf0.1", "hostile"])
def test_salary_quantile_rank_error_is_within_one_percent(spark, folders, tables):
    groups = run_query(
        folders[tables],
        "SELECT snapshot_date, f_position, list(v_salary) FROM effective WHERE employed AND v_salary > 0 GROUP BY ALL",
    )
    actual = rows(approx_salary_quantiles(spark, folders[tables]))
    assert [row[:3] for row in actual] == [
        (snapshot_date, position, len(salaries))
        for snapshot_date, position, salaries in groups
    ]
    for (*_, salaries), (_, _, count, *estimates) in zip(groups, actual):
        assert estimates == sorted(estimates) and set(estimates) <= set(salaries)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            assert (
                sum(salary < estimate for salary in salaries)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(salary <= estimate for salary in salaries)
                >= (quantile - 0.01) * count - 1
            )


def test_frequent_values_are_complete_with_exact_counts(spark, folder):
    expected = run_query(
        folder,
        """SELECT field_name, lower(rtrim(text, ' ')), count(*) AS n, (SELECT count(*) FROM hr_snapshots) AS total
           FROM hr_snapshots UNPIVOT (text FOR field_name IN (COLUMNS('^(emp_id|.*_name|.*_reason|.*_desc)$')))
           GROUP BY 1, 2 HAVING n * 500 >= total""",
    )
    assert rows(approx_frequent_values(spark, folder)) == expected


def test_audit_sample_is_stratified_by_department(spark, folder):
    staged_rows = run_query(folder, "SELECT row_id, emp_id, f_department FROM staged")
    stratum_sizes = Counter(department for *_, department in staged_rows)
    weights = defaultdict(list)
    sample = rows(stratified_audit_sample(spark, folder))
    assert len({row[:3] for row in sample} & set(staged_rows)) == len(sample)
    for _, _, department, size, weight in sample:
        assert size == stratum_sizes[department]
        weights[department].append(weight)
    for department, size in stratum_sizes.items():
        assert len(weights[department]) == math.ceil(size / 50)
        assert sum(weights[department]) == pytest.approx(size)
