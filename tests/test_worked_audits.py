"""Tests for audits and merges on small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from crewmart.catalog import JOBS
from crewmart.model import PLACEHOLDER_DATE
from tests.support import (
    DEFAULT_MEMBERS,
    make_fact_row,
    to_tsv_line,
    make_record,
    rows,
    make_staging_rows,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: JOBS[job](
        spark, write_tables(tmp_path, **DEFAULT_MEMBERS | tables)
    )


def test_shift_merge_updates_times_only_on_non_null_difference(run):
    early_hours = ("07:00:00", "15:00:00")
    night_hours = ("23:00:00", "07:00:00")
    office_hours = ("09:00:00", "17:00:00")
    existing_shifts = [
        (1, "First Shift", *early_hours),
        (2, "FIRST SHIFT ", "06:00:00", None),
        (3, "Second Shift", None, None),
    ]
    existing_shifts += [
        (4, "Flex", *office_hours),
        (5, "Old", *office_hours),
        (7, None, None, None),
    ]
    shift_names = [
        "first shift",
        "Second Shift",
        "flex",
        "Third Shift",
        "third shift ",
        None,
        "x" * 16,
    ]
    records = make_staging_rows(*(make_record(shift_desc=text) for text in shift_names))
    assert rows(
        run("dim_shift_merge", dim_shift=existing_shifts, hr_staging=records)
    ) == [
        (None, 7, "DELETE", None, None, 7),
        ("first shift", 1, "KEEP", *early_hours, 1),
        ("first shift", 2, "UPDATE", *early_hours, 2),
        ("flex", 4, "KEEP", *office_hours, 4),
        ("old", 5, "DELETE", *office_hours, 5),
        ("second shift", 3, "KEEP", None, None, 3),
        ("third shift", None, "INSERT", *night_hours, 8),
    ]


def test_each_malformed_line_is_logged_separately(run):
    valid_line, overlong_line = (
        to_tsv_line(make_record(termination_reason="é" * size)) for size in (1000, 1001)
    )
    lines = [
        "any header",
        valid_line + "\r",
        "",
        "\r",
        '"a\tb"',
        valid_line + "\t",
        overlong_line,
    ]
    assert rows(
        run(
            "stage_bad_lines",
            hr_file_lines=[(10 + n, "a", n, text) for n, text in enumerate(lines, 1)],
        )
    ) == [
        (13, "a", 3, 1, "too_few_fields", "", False),
        (14, "a", 4, 1, "too_few_fields", "", False),
        (15, "a", 5, 2, "too_few_fields", '"a\tb"', False),
        (16, "a", 6, 19, "too_many_fields", valid_line + "\t", False),
        (17, "a", 7, 18, "field_too_long", overlong_line, False),
    ]


def test_conform_keeps_all_rows_and_uses_lowest_matching_key(run):
    record_with_blanks = make_record(
        "007",
        race_desc="GROUP A ",
        salary=" ",
        hire_date="",
        termination_date="2/1/1900",
        situation_id="9",
    )
    invalid_record = make_record(
        7, sex="FM", birth_date="31/02/2019", salary="1.234,56", termination_date=None
    )
    records = make_staging_rows(
        record_with_blanks, invalid_record, make_record(8, race_desc="Unheard of")
    )
    result_df = run(
        "fact_employee_conform",
        hr_staging=records,
        dim_race=[(5, "Group A"), (3, "group a")],
    )
    assert rows(
        result_df,
        "emp_id",
        "sex",
        "birth_date",
        "race_id",
        "salary",
        "situation_id",
        "retention_days",
    ) == [
        (7, None, None, 3, None, 1, None),
        (7, "F", date(1980, 3, 15), 3, 0.0, 9, 1),
        (8, "F", date(1980, 3, 15), None, 1234.56, 1, -42007),
    ]
    assert rows(result_df, "row_id", "position_id", "loadable") == [
        (1, 1, True),
        (2, 1, False),
        (3, 1, False),
    ]


def test_change_feed_compares_parsed_values_and_skips_duplicate_ids(run):
    fact_rows = [
        make_fact_row(1),
        make_fact_row(2),
        make_fact_row(3, race_id=9),
        make_fact_row(4),
        make_fact_row(4),
        make_fact_row(5),
    ]
    unchanged = make_record("01", salary="1234.560", position_desc="CLERK ")
    changed = [
        make_record(2, salary=None, employee_name="ann example"),
        make_record(2, salary="x"),
        make_record(3),
    ]
    duplicates = [make_record(emp_id, salary="1") for emp_id in (4, 5, 5)]
    result_df = run(
        "fact_change_feed",
        fact_employee=fact_rows,
        hr_staging=make_staging_rows(unchanged, *changed, *duplicates),
    )
    assert rows(result_df) == [
        (2, "employee_name,salary", 2, 1234.56, None),
        (3, "race_desc", 1, 1234.56, 1234.56),
    ]


def test_plausibility_audit_counts_violations_and_ignores_nulls(run):
    fact_rows = [
        *2 * [make_fact_row(1, salary=0.0, situation_id=4)],
        make_fact_row(2, termination_date=date(2015, 1, 4)),
    ]
    fact_rows += [
        make_fact_row(3, birth_date=date(2000, 1, 6)),
        make_fact_row(4, birth_date=date(2000, 1, 5)),
    ]
    fact_rows += [
        make_fact_row(5, hire_date=PLACEHOLDER_DATE, department_id=2),
        make_fact_row(6, position_id=9, department_id=2),
    ]
    fact_rows += [
        make_fact_row(
            7, salary=None, birth_date=None, termination_date=None, situation_id=4
        )
    ]
    assert rows(run("fact_plausibility_audit", fact_employee=fact_rows)) == [
        (1, "fired_but_employed", 2),
        (1, "salary_not_positive", 2),
        (2, "left_before_hire", 1),
        (3, "hired_under_15", 1),
        (5, "department_differs", 1),
        (5, "placeholder_date", 1),
    ]


def test_orphan_keys_are_reported_per_employee(run):
    fact_rows = [
        make_fact_row(1),
        make_fact_row(2, race_id=9),
        make_fact_row(2, race_id=9, shift_id=8),
    ]
    assert rows(run("fact_orphan_keys", fact_employee=fact_rows)) == [
        (2, "race", 9, 2),
        (2, "shift", 8, 1),
    ]


def test_delete_preview_matches_on_parsed_employee_id(run):
    fact_rows = [
        make_fact_row(7),
        make_fact_row(8),
        make_fact_row(8),
        make_fact_row(9, termination_date=None),
        make_fact_row(0, department_id=5),
    ]
    records = make_staging_rows(
        make_record("007", salary="x"),
        make_record(7),
        make_record(" "),
        make_record("8x"),
        make_record(None),
    )
    result_df = run("fact_delete_preview", fact_employee=fact_rows, hr_staging=records)
    assert rows(result_df) == [
        (1, "Admin Offices", 4, 3, 2, 0.75),
        (5, None, 1, 0, 0, 0.0),
    ]


def test_control_totals_match_null_group_keys(run):
    fact_rows = [
        make_fact_row(1, salary=10.0),
        make_fact_row(1, salary=float("inf")),
        make_fact_row(2, salary=5.0, department_id=9),
    ]
    admin_records = [
        make_record(salary="7", department_desc="ADMIN OFFICES "),
        make_record(salary="-3"),
        make_record(termination_date="x"),
    ]
    records = make_staging_rows(
        *admin_records,
        make_record(salary="2", department_desc=None),
        make_record(salary=None, department_desc="New")
    )
    assert rows(
        run("load_control_totals", fact_employee=fact_rows, hr_staging=records)
    ) == [
        (None, 1, 1, 1, 1, 2.0, 5.0, 1),
        ("admin offices", 3, 2, 2, 2, 7.0, 10.0, 1),
        ("new", 1, 0, 1, 0, 0.0, 0.0, 0),
    ]


def test_field_violations_ignore_blanks_and_trailing_spaces(run):
    valid_record = make_record(
        " ",
        sex="F  ",
        salary="",
        race_desc="",
        situation_desc=None,
        situation_id="32767",
    )
    invalid_record = make_record(
        2**31, sex="FM", race_desc=None, hire_date="29/02/2019", situation_id="32768"
    )
    violations = [
        ("emp_id", "unreadable", "2147483648"),
        ("hire_date", "unreadable", "29/02/2019"),
    ]
    violations += [
        ("race_desc", "missing", None),
        ("sex", "too_wide", "FM"),
        ("situation_id", "unreadable", "32768"),
    ]
    result_df = run(
        "staging_field_violations",
        hr_staging=make_staging_rows(valid_record, invalid_record, invalid_record),
    )
    assert rows(result_df) == [
        (row_id, *violation) for row_id in (2, 3) for violation in violations
    ]


def test_column_profile_breaks_ties_by_code_point(run):
    names = ["éa", "éa", "Éa   ", "Éa   ", "", " ", None]
    profile = rows(
        run(
            "staging_column_profile",
            hr_staging=make_staging_rows(
                *(make_record(employee_name=n) for n in names)
            ),
        )
    )
    assert len(profile) == 18
    assert ("employee_name", 7, 1, 2, 4, 2, 2, "Éa   ", 2) in profile
    assert ("termination_reason", 7, 7, 0, 0, 0, None, None, 0) in profile


def test_conflicting_positions_have_one_main_department(run):
    pairs = [
        ("Clerk", "B"),
        ("CLERK", "b "),
        ("Clerk", "A"),
        ("Clerk", "A"),
        ("Clerk", "C"),
        ("Clerk", None),
    ]
    pairs += [
        ("Accountant I", "A"),
        ("Accountant I", "B"),
        ("Porter", "A"),
        ("Porter", None),
        (None, "A"),
        (None, "B"),
    ]
    records = make_staging_rows(
        *(
            make_record(position_desc=position, department_desc=department)
            for position, department in pairs
        )
    )
    expected = [
        ("clerk", "a", 2, 0.4, 3, True),
        ("clerk", "b", 2, 0.4, 3, False),
        ("clerk", "c", 1, 0.2, 3, False),
    ]
    assert rows(run("position_department_conflicts", hr_staging=records)) == expected


def test_status_codes_are_classified_by_first_matching_rule(run):
    pairs = [
        ("x", "Fired"),
        (None, "fired"),
        (" ", "Active"),
        ("2", "Active"),
        ("1", "Fired"),
        ("1", None),
    ]
    records = make_staging_rows(
        *(
            make_record(situation_id=code, situation_desc=description)
            for code, description in pairs
        )
    )
    existing_situations = [(1, "Active"), (2, "ACTIVE "), (4, "Fired")]
    assert rows(
        run(
            "situation_code_audit",
            hr_staging=records,
            dim_situation=existing_situations,
        )
    ) == [
        (None, "fired", 2, None, 4, "no_code"),
        (0, "active", 1, None, 1, "unknown_code"),
        (1, None, 1, "Active", None, "unknown_description"),
        (1, "fired", 1, "Active", 4, "other_member"),
        (2, "active", 1, "ACTIVE ", 1, "agrees"),
    ]


def test_constraint_audit_counts_each_violating_row(run):
    races = [(1, "Group A"), (2, "GROUP A "), (2, None), (None, None), (3, "x" * 51)]
    fact_rows = [
        make_fact_row(1, sex="FM"),
        make_fact_row(1, sex="F ", shift_id=None),
        make_fact_row(2, shift_id=9),
    ]
    audit = rows(
        run(
            "star_constraint_audit",
            fact_employee=fact_rows,
            dim_race=races,
            dim_position=[(1, "Clerk", 9)],
        )
    )
    assert len(audit) == 37
    assert [finding for finding in audit if finding[3]] == [
        ("dim_position", "department_id", "foreign_key", 1, 1),
        ("dim_race", "race_desc", "unique", 2, 5),
        ("dim_race", "race_desc", "width", 1, 5),
        ("dim_race", "race_id", "primary_key", 3, 5),
        ("fact_employee", "emp_id", "unique", 2, 3),
        ("fact_employee", "sex", "width", 1, 3),
        ("fact_employee", "shift_id", "foreign_key", 2, 3),
    ]


def test_member_discovery_lists_null_blank_and_overlong_text(run):
    records = make_staging_rows(
        *(
            make_record(shift_desc=text)
            for text in ["flex", "Flex ", None, " ", "x" * 16]
        )
    )
    result_df = run(
        "dim_member_discovery",
        hr_staging=records,
        dim_shift=[(4, "FLEX"), (2, "flex "), (1, None)],
    )
    assert rows(result_df.filter("dimension = 'shift'").drop("dimension")) == [
        (None, 1, 0, None, False, None),
        ("", 1, 1, " ", True, None),
        ("flex", 2, 2, "Flex ", True, 2),
        ("x" * 16, 1, 1, "x" * 16, False, None),
    ]


def test_deletes_are_blocked_by_fact_and_position_references(run):
    result_df = run(
        "dim_blocked_deletes",
        hr_staging=make_staging_rows(
            make_record(department_desc="ADMIN OFFICES"),
            make_record(department_desc=None),
        ),
        fact_employee=2 * [make_fact_row(1, department_id=2)],
        dim_department=[(1, "Admin Offices"), (2, "Closed"), (3, None)],
        dim_position=[(1, "Clerk", 1), (2, "Gone", 3)],
    )
    assert rows(result_df) == [
        ("department", 2, "Closed", 2, 0, True),
        ("department", 3, None, 0, 1, True),
        ("position", 2, "Gone", 0, 0, False),
    ]


def test_case_audit_classifies_effects_of_case_sensitive_lookup(run):
    records = make_staging_rows(
        *(
            make_record(shift_desc=text)
            for text in ["Flex", "Flex ", "FLEX", "flex", " ", None, "x" * 16]
        )
    )
    result_df = run(
        "lookup_case_audit",
        hr_staging=records,
        dim_shift=[(2, "Flex  "), (4, "FLEX"), (5, "FLEX"), (1, None)],
    )
    assert rows(result_df.filter("dimension = 'shift'").drop("dimension")) == [
        ("", 1, None, None, "new_either_way"),
        ("FLEX", 1, 2, 4, "other_member"),
        ("Flex", 2, 2, 2, "same"),
        ("flex", 1, 2, None, "match_lost"),
    ]
