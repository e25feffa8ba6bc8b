"""Tests for line splitting and record validation. The malformed lines are synthetic."""

from crewmart.functions.records import (
    validate_records,
    is_valid_record,
    concat_fields,
    split_lines,
    values,
    with_parsed_values,
)
from crewmart.model import FIELDS
from tests.support import make_df, to_tsv_line, make_record, rows, make_staging_rows


def split(spark, *lines):
    return split_lines(make_df(spark, "place int, line string", enumerate(lines)))


def test_record_requires_eighteen_fields_within_length_limit(spark):
    valid_line = to_tsv_line(make_record())
    truncated_line = valid_line.rpartition("\t")[0]
    parsed_df = split(
        spark,
        valid_line,
        "",
        truncated_line,
        f"{valid_line}\t",
        valid_line + "é" * 1000,
        valid_line + " " * 1001,
        "\t" * 17,
    )
    assert rows(parsed_df, "place", "field_count", "defect", "emp_id") == [
        (0, 18, None, "1001"),
        (1, 1, "too_few_fields", None),
        (2, 17, "too_few_fields", None),
        (3, 19, "too_many_fields", None),
        (4, 18, None, "1001"),
        (5, 18, "field_too_long", None),
        (6, 18, None, None),
    ]


def test_fields_are_split_verbatim_and_round_trip(spark):
    record = make_record(
        employee_name='"Ann \\ ',
        sex=" ",
        position_id=None,
        termination_reason='said "bye"\r',
    )
    parsed_df = split(spark, to_tsv_line(record) + "\r")
    assert rows(parsed_df, *FIELDS) == [tuple(record.values())]
    assert rows(parsed_df.select(concat_fields())) == [(to_tsv_line(record),)]


def test_validation_errors_are_prioritized_by_type_then_field_order(spark):
    records = make_staging_rows(
        make_record(
            situation_desc=None, salary=None, birth_date=" ", department_desc=" "
        ),
        make_record("x", sex="FF", race_desc=None, situation_id=None),
        make_record("x", shift_desc="s" * 16, employee_name="n" * 51),
        make_record(birth_date="31/02/1980", situation_id="40000"),
    )
    validated_df = validate_records(make_df(spark, "hr_staging", records))
    assert rows(
        validated_df.select("row_id", "reason", "field_name", is_valid_record())
    ) == [
        (1, None, None, True),
        (2, "missing", "race_desc", False),
        (3, "too_wide", "employee_name", False),
        (4, "unreadable", "birth_date", False),
    ]


def test_width_counts_code_points_and_ignores_trailing_spaces(spark):
    staging_df = make_df(
        spark,
        "hr_staging",
        make_staging_rows(
            make_record(sex="F   "),
            make_record(sex="\U0001f642"),
            make_record(sex=" F"),
        ),
    )
    assert rows(
        with_parsed_values(staging_df).select(
            "row_id", *values("sex"), is_valid_record()
        )
    ) == [
        (1, "F", True),
        (2, "\U0001f642", True),
        (3, None, False),
    ]
