"""Tests for reports, history jobs and their options on small synthetic datasets with hand-calculated results."""

from datetime import date, datetime

import pytest

from crewmart.audits.dimensions import dim_key_headroom
from crewmart.history.as_of import state_before_termination, workforce_as_of
from crewmart.history.changes import (
    HISTORY_TABLE,
    employee_version_history,
    headcount_restatement,
)
from crewmart.history.links import person_identity_clusters
from crewmart.models.projection import headcount_projection
from crewmart.plans.dimensions import dim_attribute_merge, surrogate_key_assignment
from crewmart.reports.pay import salary_outliers
from crewmart.reports.retention import (
    hire_cohort_retention,
    monthly_turnover,
    tenure_survival_curve,
)
from crewmart.reports.views import register_views
from crewmart.reports.workforce import shift_cover_by_hour
from tests.support import (
    make_delivery,
    make_fact_row,
    make_df,
    make_record,
    rows,
    settings,
    make_staging_rows,
    write_tables,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2020, month, 1) for month in (1, 2, 3, 4))


@pytest.fixture
def three_hires(tmp_path):
    """Write three employees hired on 1 January 2020: one terminated on 1 March, one in 2021 and one still active."""
    termination_overrides = [
        {"termination_date": MARCH},
        {"termination_date": date(2021, 1, 1)},
        {},
    ]
    hires = [
        make_fact_row(emp_id, hire_date=JANUARY, **overrides)
        for emp_id, overrides in enumerate(termination_overrides, 1)
    ]
    return write_tables(tmp_path, fact_employee=hires)


def test_turnover_fills_month_gaps_and_ignores_future_terminations(spark, three_hires):
    assert rows(monthly_turnover(spark, three_hires, as_of=APRIL)) == [
        (1, JANUARY, 0, 3, 0, 3, 0.0),
        (1, FEBRUARY, 3, 0, 0, 3, 0.0),
        (1, MARCH, 3, 0, 1, 2, 0.4),
        (1, APRIL, 2, 0, 0, 2, 0.0),
    ]


def test_cohort_retention_counts_only_elapsed_horizons(spark, three_hires):
    result_df = hire_cohort_retention(
        spark, three_hires, as_of=APRIL, horizons=[60, 61, 92]
    )
    assert rows(result_df, "horizon_days", "eligible", "stayed") == [
        (60, 3, 3),
        (61, 3, 2),
        (92, 0, 0),
    ]


def test_survival_curve_censors_active_employees(spark, three_hires):
    assert rows(tenure_survival_curve(spark, three_hires, as_of=APRIL)) == [
        (1, 60, 3, 1, pytest.approx(2 / 3))
    ]


def test_outlier_threshold_and_group_size_are_configurable(spark, tmp_path):
    salaries = [90.0, 100.0, 110.0, 135.0, 10_000.0]
    folder = write_tables(
        tmp_path, fact_employee=[make_fact_row(1, salary=salary) for salary in salaries]
    )
    assert rows(salary_outliers(spark, folder)) == []
    outliers_df = salary_outliers(spark, folder, deviations=1, min_headcount=5)
    assert rows(outliers_df, "salary", "median_salary", "median_deviation") == [
        (135, 110, 20),
        (10_000, 110, 20),
    ]


def test_night_shift_coverage_spans_midnight(spark, tmp_path):
    fact_rows = [make_fact_row(1), make_fact_row(2, shift_id=9)]
    folder = write_tables(
        tmp_path,
        fact_employee=fact_rows,
        dim_shift=[(1, "Night", "22:30:00", "02:00:00")],
    )
    covered_hours_df = shift_cover_by_hour(spark, folder).filter("on_shift > 0")
    assert rows(covered_hours_df, "hour_of_day", "unscheduled") == [
        (0, 1),
        (1, 1),
        (23, 1),
    ]


def test_views_expose_shift_times_as_time_type_when_enabled(spark, tmp_path):
    folder = write_tables(tmp_path, dim_shift=[(1, "Night", "22:30:00", "25:00:00")])
    with settings(spark, {"spark.sql.timeType.enabled": "true"}):
        register_views(spark, folder)
        shifts_df = spark.table("dim_shift")
        times_df = shifts_df.selectExpr(
            "typeof(shift_start_time)",
            "minute(shift_start_time)",
            "hour(shift_end_time)",
        )
        assert rows(times_df) == [("time(6)", 30, None)]


def test_headroom_counts_the_keys_of_deleted_members(spark, tmp_path, warehouse):
    folder = write_tables(
        tmp_path,
        hr_staging=make_staging_rows(make_record()),
        dim_race=[(1, "Group A"), (7, "Gone")],
    )
    dim_attribute_merge(spark, folder, warehouse.folder.uri)
    warehouse.replace(
        "hr_staging",
        make_df(spark, "hr_staging", make_staging_rows(make_record(race_desc="New"))),
    )
    headroom_df = dim_key_headroom(spark, warehouse.folder.uri, key_limit=10)
    assert rows(headroom_df.filter("dimension = 'race'")) == [
        ("race", 1, 7, 1, 8, 2, False, 2)
    ]


def test_version_is_closed_by_absence_but_not_by_formatting_changes(
    spark, tmp_path, warehouse
):
    deliveries = [
        make_delivery(1, JANUARY, 7, salary="3 100"),
        make_delivery(2, FEBRUARY, "007", salary="3100,00", position_desc="CLERK "),
        make_delivery(3, MARCH, 8),
        make_delivery(4, APRIL, 7, salary="3100"),
    ]
    employee_version_history(
        spark, write_tables(tmp_path, hr_snapshots=deliveries), warehouse.folder.uri
    )
    history_df = warehouse.read()[HISTORY_TABLE].filter("emp_id = 7")
    expected = [(1, JANUARY, MARCH, "absence"), (2, APRIL, None, None)]
    assert (
        rows(history_df, "version_no", "valid_from", "valid_to", "ended_by") == expected
    )


def test_late_termination_restates_earlier_snapshots(spark, tmp_path):
    deliveries = [
        make_delivery(1, JANUARY, 7),
        make_delivery(2, FEBRUARY, 7),
        make_delivery(3, MARCH, 7, termination_date="1/2/2020"),
    ]
    result_df = headcount_restatement(
        spark, write_tables(tmp_path, hr_snapshots=deliveries)
    )
    assert rows(result_df) == [
        (JANUARY, 1, 1, 0, 0),
        (FEBRUARY, 1, 0, 0, 1),
        (MARCH, 0, 0, 0, 0),
    ]


def test_as_of_timestamp_is_inclusive_and_termination_date_is_exclusive(
    spark, tmp_path
):
    as_of = datetime(2020, 2, 2, 12)
    deliveries = [
        make_delivery(1, JANUARY, 7),
        make_delivery(2, FEBRUARY, 7, as_of),
        make_delivery(3, FEBRUARY, 7, datetime.max),
    ]
    folder = write_tables(
        tmp_path,
        hr_snapshots=deliveries,
        fact_employee=[make_fact_row(7, termination_date=FEBRUARY)],
    )
    assert rows(
        workforce_as_of(spark, folder, as_of), "record_id", "replaced_later"
    ) == [(2, True)]
    assert rows(
        state_before_termination(spark, folder), "snapshot_date", "days_before"
    ) == [(JANUARY, 31)]


def test_identity_clusters_link_records_across_name_and_birth_date_changes(
    spark, tmp_path
):
    deliveries = [
        make_delivery(1, JANUARY, 30),
        make_delivery(2, FEBRUARY, 20),
        make_delivery(
            3, MARCH, 20, employee_name="Ann Newname", birth_date="16/03/1980"
        ),
        make_delivery(
            4, APRIL, 10, employee_name="ANN NEWNAME ", birth_date="16/3/1980"
        ),
        make_delivery(5, APRIL, 40, birth_date=" "),
        make_delivery(6, APRIL, 50, birth_date=" "),
    ]
    result_df = person_identity_clusters(
        spark, write_tables(tmp_path, hr_snapshots=deliveries)
    )
    assert rows(result_df) == [
        (10, 10, 3),
        (20, 10, 3),
        (30, 10, 3),
        (40, 40, 1),
        (50, 50, 1),
    ]


def test_surrogate_keys_are_stable_across_snapshots(spark, tmp_path):
    names = [
        (JANUARY, "Zoe"),
        (FEBRUARY, "ZOE "),
        (FEBRUARY, "Émile"),
        (FEBRUARY, "Abe"),
        (FEBRUARY, " "),
    ]
    deliveries = [
        make_delivery(record_id, snapshot_date, 7, employee_name=name)
        for record_id, (snapshot_date, name) in enumerate(names)
    ]
    result_df = surrogate_key_assignment(
        spark, write_tables(tmp_path, hr_snapshots=deliveries)
    )
    assert rows(result_df, "member_id", "member") == [
        (1, "zoe"),
        (2, "abe"),
        (3, "émile"),
    ]


def test_projection_applies_observed_transition_rates(spark, tmp_path):
    assignments = [(JANUARY, emp_id, "A") for emp_id in (1, 2, 3, 4)]
    assignments += [(FEBRUARY, 1, "A"), (FEBRUARY, 2, "A"), (FEBRUARY, 3, "B")]
    deliveries = [
        make_delivery(record_id, snapshot_date, emp_id, department_desc=department)
        for record_id, (snapshot_date, emp_id, department) in enumerate(assignments)
    ]
    folder = write_tables(
        tmp_path, hr_snapshots=deliveries, dim_department=[(1, "A"), (2, "B")]
    )
    expected = [
        (0, 1, 2.0),
        (0, 2, 1.0),
        (1, 1, 1.0),
        (1, 2, 1.5),
        (2, 1, 0.5),
        (2, 2, 1.75),
    ]
    assert rows(headcount_projection(spark, folder, steps=2)) == expected
