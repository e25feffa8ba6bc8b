"""Tests for pay, retention and change reports on small synthetic datasets with hand-calculated expected results."""

from datetime import date, timedelta

import pytest

from crewmart.catalog import JOBS
from tests.support import (
    DEFAULT_MEMBERS,
    make_delivery,
    make_fact_row,
    rows,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (date(2020, month, 1) for month in (1, 2, 3))


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: rows(
        JOBS[job](spark, write_tables(tmp_path, **DEFAULT_MEMBERS | tables))
    )


def make_leaver_row(
    emp_id: int, retention_days: int, hire_date: date = JANUARY, **overrides
) -> dict:
    return make_fact_row(
        emp_id,
        hire_date=hire_date,
        termination_date=hire_date + timedelta(retention_days),
        retention_days=retention_days,
        **overrides
    )


def test_rehires_are_ordered_by_hire_date_then_employee_id(run):
    same_person_rows = [
        make_leaver_row(9, 10, situation_id=4),
        make_leaver_row(2, 60, FEBRUARY, situation_id=4),
        make_fact_row(4, hire_date=MARCH),
    ]
    same_person_rows += [
        make_fact_row(5, hire_date=MARCH, employee_name="ANN EXAMPLE ")
    ]
    other_rows = [
        make_fact_row(0),
        make_fact_row(6),
        make_fact_row(6),
        make_fact_row(7, employee_name=" "),
        make_fact_row(8, employee_name=""),
    ]
    assert run("rehire_history", fact_employee=same_person_rows + other_rows) == [
        (2, 2, 9, FEBRUARY, 21, True),
        (4, 3, 2, MARCH, -31, False),
        (5, 4, 4, MARCH, None, False),
    ]


def test_retention_band_boundaries_are_inclusive(run):
    fact_rows = [make_leaver_row(1, days) for days in (-5, 59, 60, 365, 366)] + 2 * [
        make_fact_row(2)
    ]
    fact_rows += [
        make_fact_row(3, termination_date=None, retention_days=None),
        make_fact_row(4, department_id=9),
    ]
    assert run("retention_bands_by_department", fact_employee=fact_rows) == [
        (1, None, "Admin Offices", 1, 0.125, None),
        (1, "Between 60 and 365 days", "Admin Offices", 2, 0.25, 212.5),
        (1, "Greater than 365 days", "Admin Offices", 1, 0.125, 366.0),
        (1, "Less than 60 days", "Admin Offices", 2, 0.25, 27.0),
        (1, "Still Employeed", "Admin Offices", 2, 0.25, None),
        (9, "Still Employeed", None, 1, 1.0, None),
    ]


def test_tied_bad_hiring_rates_have_equal_rank(run):
    fact_rows = [
        *(make_leaver_row(1, days, situation_id=4) for days in (-1, 0, 60)),
        make_fact_row(2, situation_id=4),
    ]
    fact_rows += [
        make_leaver_row(3, 59, position_id=2, situation_id=code)
        for code in (4, 1, 1, 1)
    ]
    fact_rows += [make_fact_row(4, position_id=3, situation_id=4, retention_days=None)]
    expected = [
        (1, "Clerk", 4, 3, 1, 0.25, 1),
        (2, None, 4, 1, 1, 0.25, 1),
        (3, None, 1, 0, 0, 0.0, 3),
    ]
    assert run("bad_hiring_by_position", fact_employee=fact_rows) == expected


def test_salary_quartiles_interpolate_and_include_duplicate_values(run):
    fact_rows = [
        make_fact_row(1, salary=salary)
        for salary in (10.0, 10.0, 20.0, 60.0, 0.0, None, float("inf"), float("nan"))
    ]
    fact_rows += [make_leaver_row(2, 9), make_fact_row(3, position_id=2, salary=7.0)]
    assert run("salary_bands_by_position", fact_employee=fact_rows) == [
        (1, "Clerk", 4, 10.0, 10.0, 15.0, 30.0, 60.0, 25.0),
        (2, None, 1, *6 * [7.0]),
    ]


def test_adjusted_pay_gap_weights_comparable_positions_by_row_count(run):
    employees = [
        (1, "F", 10.0),
        (1, "f ", 30.0),
        (1, "M", 40.0),
        (2, "F", 20.0),
        (2, "m", 10.0),
        (3, "M", 70.0),
    ]
    employees += [(1, "X", 9.0), (1, None, 9.0)]
    fact_rows = [
        make_fact_row(1, position_id=position_id, sex=sex, salary=salary)
        for position_id, sex, salary in employees
    ]
    assert run(
        "pay_gap_by_department",
        fact_employee=[*fact_rows, make_fact_row(2, department_id=2, salary=5.0)],
    ) == [
        (1, 3, 3, 20.0, 40.0, 0.5, 5, pytest.approx((3 * 0.5 + 2 * 2.0) / 5)),
        (2, 1, 0, 5.0, None, None, 0, None),
    ]


def test_payroll_is_charged_to_the_department_of_the_position(run):
    fact_rows = [
        make_fact_row(1, salary=10.0),
        make_fact_row(1, salary=20.0, department_id=2),
        make_fact_row(2, salary=-1.0),
        make_leaver_row(3, 9),
    ]
    fact_rows += [
        make_fact_row(4, salary=10.0, position_id=7),
        make_fact_row(5, salary=40.0, position_id=7, department_id=2),
    ]
    assert run("payroll_rollup", fact_employee=fact_rows) == [
        ("department", 1, None, 3, 40.0, 1, 0.5),
        ("department", 2, None, 1, 40.0, 0, 0.5),
        ("position", 1, 1, 2, 30.0, 1, 0.75),
        ("position", 1, 7, 1, 10.0, 0, 0.25),
        ("position", 2, 7, 1, 40.0, 0, 1.0),
        ("total", None, None, 4, 80.0, 1, 1.0),
    ]


def test_cube_distinguishes_null_sex_from_subtotal(run):
    fact_rows = [
        make_fact_row(1),
        make_fact_row(1),
        make_fact_row(2, sex="f "),
        make_fact_row(3, sex=None),
        make_leaver_row(4, 9),
    ]
    cube = run("workforce_diversity_cube", fact_employee=fact_rows)
    assert len(cube) == 8 * 2 + 8
    assert [cell for cell in cube if cell[0] in (0, 4, 11, 15)] == [
        (0, 1, None, 1, 1, 1, 0.25),
        (0, 1, "F", 1, 1, 3, 0.75),
        (4, 1, None, 1, 1, 4, 1.0),
        (11, None, None, None, None, 1, 0.25),
        (11, None, "F", None, None, 3, 0.75),
        (15, None, None, None, None, 4, 1.0),
    ]


def test_top_reasons_strip_notes_and_break_ties_alphabetically(run):
    reasons = ["THEFT", "theft", "e", "d", "c", "b", "a", "; only a note", " ", None]
    fact_rows = [make_leaver_row(1, 9, termination_reason=text) for text in reasons] + [
        make_fact_row(2, termination_reason="e")
    ]
    fact_rows += [
        make_leaver_row(3, 9, termination_reason="Theft ;x;y", situation_id=4)
    ]
    assert run("top_termination_reasons", fact_employee=fact_rows) == [
        (1, 1, "theft", 3, 0.375, 1),
        *((1, rank, reason, 1, 0.125, 0) for rank, reason in enumerate("abcd", 2)),
    ]


def test_change_counts_ignore_formatting_and_detect_reappearing_employees(run):
    deliveries = [make_delivery(emp_id, JANUARY, emp_id) for emp_id in (1, 1, 2, 3, 0)]
    deliveries += [
        make_delivery(4, FEBRUARY, 1, salary="9"),
        make_delivery(5, FEBRUARY, "01", salary="1234.56", position_desc="CLERK"),
    ]
    deliveries += [
        make_delivery(6, FEBRUARY, 2, salary=None),
        make_delivery(7, MARCH, 2, salary="x"),
    ]
    assert run(
        "snapshot_change_counts",
        hr_snapshots=[
            *deliveries,
            make_delivery(8, MARCH, 3),
            make_delivery(9, MARCH, 4),
        ],
    ) == [
        (JANUARY, None, 3, 0, 0, 0, 0),
        (FEBRUARY, JANUARY, 0, 0, 1, 1, 1),
        (MARCH, FEBRUARY, 2, 1, 1, 0, 1),
    ]


def test_transfers_require_consecutive_snapshots_and_active_employment(run):
    february_overrides = {
        1: {},
        2: {"position_desc": None},
        3: {},
        4: {"department_desc": "C"},
        5: {"department_desc": "a "},
    }
    february_overrides |= {
        6: {"department_desc": None},
        7: {"termination_date": "1/1/2020"},
    }
    deliveries = [
        make_delivery(emp_id, JANUARY, emp_id, department_desc="A")
        for emp_id in range(1, 9)
    ]
    deliveries += [
        make_delivery(
            10 + emp_id,
            FEBRUARY,
            emp_id,
            **{"department_desc": "B"} | february_overrides[emp_id]
        )
        for emp_id in february_overrides
    ]
    transfers = run(
        "department_transfers",
        hr_snapshots=[*deliveries, make_delivery(30, MARCH, 8, department_desc="B")],
    )
    assert transfers == [
        (FEBRUARY, "a", "b", 3, 2, 0.75),
        (FEBRUARY, "a", "c", 1, 1, 0.25),
    ]


def test_salary_growth_reports_median_raise(run):
    deliveries = [
        make_delivery(emp_id, JANUARY, emp_id, salary="1 000") for emp_id in range(1, 7)
    ]
    february_salaries = enumerate(["1500", "2000", "500", "1000,00", "0"], 1)
    deliveries += [
        make_delivery(10 + emp_id, FEBRUARY, emp_id, salary=salary)
        for emp_id, salary in february_salaries
    ]
    deliveries += [make_delivery(20, FEBRUARY, 6, salary="250", department_desc=None)]
    assert run("salary_growth_by_department", hr_snapshots=deliveries) == [
        (FEBRUARY, None, 1, 0, 1, 0.25, None),
        (FEBRUARY, "admin offices", 4, 2, 1, 1.25, 1.75),
    ]
