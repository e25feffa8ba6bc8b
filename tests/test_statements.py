"""Tests that each job with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pyarrow
import pytest

from crewmart.catalog import JOBS
from crewmart.statements import build_statement
from tests.support import LARGE_DATA_SETTINGS, assert_results_equal, run_sql

JOBS_WITH_SQL = [
    name
    for name, job in JOBS.items()
    if (
        resources.files(job.__module__.rpartition(".")[0]) / "sql" / f"{name}.sql"
    ).is_file()
]

# Jobs whose query plans change the most when the input tables are large.
SIZE_DEPENDENT_JOBS = [
    "star_load_initial",
    "fact_employee_merge",
    "star_load_quarantine",
    "dim_position_merge",
    "dim_situation_merge",
    "surrogate_key_assignment",
    "staging_repeated_employees",
    "rehire_history",
    "salary_outliers",
    "salary_growth_by_department",
    "person_identity_clusters",
]

# These jobs only repeat a load that other jobs already cover, so one dataset is enough.
RECOVERY_JOBS = ["star_load_rerun", "star_load_restart"]

CASES = [
    *((name, "hostile", "small") for name in JOBS_WITH_SQL),
    *(
        (name, dataset, "small")
        for dataset in ("sf0.01", "empty")
        for name in JOBS_WITH_SQL
        if name not in RECOVERY_JOBS
    ),
    *((name, "hostile", "large") for name in SIZE_DEPENDENT_JOBS),
]


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Yield futures for the selected cases, run concurrently because a single small job leaves cores idle."""
    sessions = {"small": spark, "large": spark.newSession()}
    for key, value in LARGE_DATA_SETTINGS.items():
        sessions["large"].conf.set(key, value)

    def run_job(name, dataset, size):
        return JOBS[name](sessions[size], folders[dataset]).toArrow()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.function is test_job_matches_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql(results, folders, case):
    name, dataset, _ = case
    result = results[case].result()
    assert dataset == "empty" or result.num_rows > 0
    assert_results_equal(result, run_sql(folders[dataset], build_statement(JOBS[name])))


@pytest.mark.parametrize(
    "other",
    [
        {"a": [1.0, 2.001]},
        {"a": [1.0, None]},
        {"a": [1.0]},
        {"a": [1, 2]},
        {"b": [1.0, 2.0]},
    ],
)
def test_assert_results_equal_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_results_equal(pyarrow.table({"a": [1.0, 2.0]}), pyarrow.table(other))
