"""Tests for loading by description, rollback and leaver data erasure, using synthetic employees."""

from datetime import date

from crewmart.model import FACT, FILE_LINES, QUARANTINE, SCHEMAS, STAR_TABLES
from crewmart.plans.drills import star_load_rollback
from crewmart.plans.erasure import PERSONAL_TABLES, leaver_data_erasure
from crewmart.plans.star_load import star_load_by_description
from tests.support import (
    DEFAULT_MEMBERS,
    make_archived_lines,
    make_delivery,
    make_fact_row,
    to_tsv_line,
    make_record,
    rows,
    make_staging_rows,
    write_tables,
)


def test_load_by_description_ignores_situation_code_in_lookup_and_validation(
    spark, tmp_path, warehouse
):
    lines = make_archived_lines(
        make_record(1, situation_id=None),
        make_record(2, situation_id="x", situation_desc="Fired"),
        make_record(2, situation_desc=None),
        make_record(3, situation_id="x"),
        make_record(3),
        "cut",
    )
    folder = write_tables(
        tmp_path,
        **DEFAULT_MEMBERS,
        fact_employee=[make_fact_row(1)],
        hr_file_lines=lines,
    )
    result_df = star_load_by_description(spark, folder, warehouse.folder.uri)
    situation_columns = ["situation_id", "stored_situation_id", "situation_desc"]
    assert result_df.columns[-5:] == [
        *situation_columns,
        "termination_reason",
        "retention_days",
    ]
    expected = [(1, "UPDATE", 1, 1, "active"), (2, "INSERT", 2, None, "fired")]
    assert rows(result_df, "emp_id", "action", *situation_columns) == expected
    assert rows(warehouse.read()[QUARANTINE], "line_no", "reason", "field_name") == [
        (4, "missing", "situation_desc"),
        (5, "repeated_emp_id", "emp_id"),
        (6, "repeated_emp_id", "emp_id"),
        (7, "malformed", None),
    ]


def test_rollback_restores_star_tables_but_not_key_sequences(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        **DEFAULT_MEMBERS,
        fact_employee=2 * [make_fact_row(1)],
        hr_staging=make_staging_rows(
            make_record(8, race_desc="Bad"), make_record(9, race_desc="Worse")
        ),
        hr_file_lines=make_archived_lines(
            make_record(1), make_record(2, race_desc="Good")
        ),
    )
    report = rows(star_load_rollback(spark, folder))
    assert len(report) == 3 * len(STAR_TABLES)
    assert [row for row in report if row[2:] != (1, 0, None, None)] == [
        ("bad", "dim_race", 2, 2, 2, 3),
        ("bad", FACT, 2, 2, 8, 9),
        ("reloaded", "dim_race", 2, 1, 4, 4),
        ("reloaded", FACT, 2, 1, 2, 2),
        ("restored", FACT, 2, 0, None, None),
    ]


def test_erasure_covers_all_traceable_rows_and_is_idempotent(
    spark, tmp_path, warehouse
):
    terminated = {"termination_date": date(2018, 6, 29), "termination_reason": "moved"}
    retained_rows = [
        make_fact_row(0, **terminated),
        make_fact_row(8, **terminated),
        make_fact_row(8),
        make_fact_row(9, termination_date=date(2018, 6, 30)),
    ]
    lines = [
        to_tsv_line(make_record("007", termination_reason="moved")) + "\r",
        to_tsv_line(make_record(7)) + "\t",
        to_tsv_line(make_record(8)) + "\r",
    ]
    folder = write_tables(
        tmp_path,
        fact_employee=[*2 * [make_fact_row(7, **terminated)], *retained_rows],
        hr_staging=make_staging_rows(
            make_record("007", birth_date="x", employee_name=" "), make_record(None)
        ),
        hr_snapshots=[make_delivery(1, date(2024, 1, 1), 7, employee_name=None)],
        hr_file_lines=[
            *make_archived_lines(*lines),
            (9, "b.txt", 1, to_tsv_line(make_record(7))),
        ],
    )
    report = rows(leaver_data_erasure(spark, folder, warehouse.folder.uri))
    assert [row[2:] for row in report] == [
        *[(6, 2, 2, 4, 1), (6, 2, 2, 4, 1), (6, 2, 2, 2, 1)],
        *[(2, 1, 1, 1, 1), (2, 1, 1, 1, 1), (2, 1, 1, 0, 1)],
        *[(1, 1, 1, 0, 0), (1, 1, 0, 0, 0), (1, 1, 0, 0, 0)],
        *[(2, 1, 1, 1, 1), (2, 1, 1, 1, 1), (2, 1, 0, 0, 1)],
    ]
    erased_tables = warehouse.read()
    assert erased_tables.release == 1 and all(
        dict(erased_tables[name].dtypes) == SCHEMAS[name] for name in PERSONAL_TABLES
    )
    redacted_line = (
        to_tsv_line(make_record("007", employee_name=None, birth_date=None)) + "\r"
    )
    assert [line for *_, line in rows(erased_tables[FILE_LINES])][1:] == [
        redacted_line,
        *lines[1:],
        to_tsv_line(make_record(7)),
    ]
    assert set(rows(leaver_data_erasure(spark, warehouse.folder.uri), "erased")) == {
        (0,)
    }
