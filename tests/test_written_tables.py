"""Tests for the tables written by merges, backfills, repairs and reports."""

from collections import Counter, defaultdict
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from crewmart.model import (
    FACT,
    FACT_COLUMNS,
    LOAD_REPORT,
    MERGE_LOG,
    QUARANTINE,
    SNAPSHOTS,
    STAGING,
)
from crewmart.plans import backfill
from crewmart.plans.backfill import star_load_backfill
from crewmart.plans.dimensions import (
    dim_department_merge,
    dim_position_merge,
    dim_situation_merge,
)
from crewmart.plans.drills import star_load_overlapping_runs, star_load_rerun
from crewmart.plans.fact import fact_employee_merge
from crewmart.plans.repair import dim_duplicate_repair
from crewmart.plans.star_load import LoadRules, denormalize_fact, write_star
from crewmart.plans.verify import ConstraintError
from crewmart.reports.views import REPORTING_TABLE, star_reporting_table
from crewmart.sources.warehouse import open_tables
from crewmart.statements import build_statement, with_ctes
from tests.support import (
    assert_results_equal,
    make_delivery,
    make_fact_row,
    make_record,
    rows,
    run_sql,
    make_staging_rows,
    write_rows,
    write_tables,
)


def test_department_merge_writes_reported_changes(spark, folder, warehouse):
    changes = dim_department_merge(spark, folder, warehouse.folder.uri)
    assert_results_equal(
        changes.drop("department_desc"),
        run_sql(folder, build_statement(dim_department_merge, "department_changes")),
    )
    merged_members = rows(
        changes.filter("action <> 'DELETE'"), "department_id", "department_desc"
    )
    assert rows(warehouse.read()["dim_department"]) == merged_members
    staged_descriptions = set(
        rows(run_sql(folder, "SELECT department_desc[:50] FROM hr_staging"))
    )
    existing_members = set(rows(run_sql(folder, "FROM dim_department")))
    assert all(
        member in existing_members or member[1:] in staged_descriptions
        for member in merged_members
    )


def test_position_merge_creates_both_tables_if_absent(spark, tmp_path, warehouse):
    records = make_staging_rows(
        make_record(),
        make_record(department_desc="Sales"),
        make_record(department_desc="Sales"),
    )
    write_rows(tmp_path / "hr_staging.parquet", STAGING, records)
    dim_position_merge(spark, str(tmp_path), warehouse.folder.uri)
    assert rows(warehouse.read()["dim_department"]) == [
        (1, "Admin Offices"),
        (2, "Sales"),
    ]
    assert rows(warehouse.read()["dim_position"]) == [(1, "Clerk", 2)]


def test_position_merge_reports_update_when_new_department_reuses_orphaned_key(
    spark, tmp_path
):
    folder = write_tables(
        tmp_path,
        hr_staging=make_staging_rows(make_record()),
        dim_position=[(1, "Clerk", 1)],
    )
    assert rows(dim_position_merge(spark, folder), "action", "department") == [
        ("UPDATE", "admin offices")
    ]


def test_null_situation_gets_a_new_key_in_every_merge(spark, tmp_path, warehouse):
    folder = write_tables(
        tmp_path,
        hr_staging=make_staging_rows(make_record(situation_desc=None)),
        dim_situation=[(3, None)],
    )
    for expected_key in (4, 5):
        dim_situation_merge(spark, folder, warehouse.folder.uri)
        assert rows(warehouse.read()["dim_situation"]) == [(expected_key, None)]


def test_fact_merge_applies_update_hold_and_delete_to_all_duplicate_rows(
    spark, tmp_path, warehouse
):
    existing_facts = [
        make_fact_row(emp_id, salary=salary)
        for emp_id in (1, 2, 3)
        for salary in (10.0, 20.0)
    ] + [make_fact_row(4)]
    records = [
        make_record("01", salary=None),
        make_record(2, race_desc="Unheard of"),
        make_record(4, salary="7"),
        make_record(5),
    ]
    folder = write_tables(
        tmp_path,
        fact_employee=existing_facts,
        hr_staging=make_staging_rows(*records, make_record("x")),
        **{
            f"dim_{column[:-5]}": [(1, value)]
            for column, value in make_record().items()
            if column.endswith("_desc")
        },
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    changes = fact_employee_merge(spark, folder, warehouse.folder.uri)
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before
    assert warehouse.read()[MERGE_LOG].columns == ["emp_id", "action", "stored_rows"]
    expected_changes = [
        (1, "UPDATE", 2),
        (2, "HOLD", 2),
        (3, "DELETE", 0),
        (4, "UPDATE", 1),
        (5, "INSERT", 1),
    ]
    assert rows(changes, "emp_id", "action", "rows_after") == expected_changes
    merged_tables = warehouse.read()
    assert merged_tables[FACT].dtypes == list(FACT_COLUMNS.items())
    assert rows(merged_tables[FACT], "emp_id", "salary") == [
        (1, None),
        (1, None),
        (2, 10),
        (2, 20),
        (4, 7),
        (5, 1234.56),
    ]
    expected_quarantine = [
        (2, "unknown_member", "race_desc"),
        (5, "unreadable", "emp_id"),
    ]
    assert (
        rows(merged_tables[QUARANTINE], "row_id", "reason", "field_name")
        == expected_quarantine
    )


def test_backfill_assigns_surrogate_keys_in_load_order(spark, folders):
    folder = folders["hostile"]
    member_runs = star_load_backfill(spark, folder).toArrow()
    assert_results_equal(
        member_runs.drop(["member_id"]),
        run_sql(folder, build_statement(star_load_backfill, "member_runs")),
    )
    start_dates = defaultdict(list)
    for dimension, member_id, first_snapshot in rows(
        member_runs, "dimension", "member_id", "first_snapshot"
    ):
        start_dates[dimension].append(first_snapshot)
        assert member_id == len(start_dates[dimension]) and first_snapshot == max(
            start_dates[dimension]
        )
    assert max(Counter(rows(member_runs, "dimension", "member")).values()) > 1


def test_interrupted_backfill_resumes_after_last_completed_snapshot(
    spark, tmp_path, warehouse
):
    snapshot_dates = [date(2024, month, 1) for month in (1, 2, 3)]
    deliveries = [
        make_delivery(row_id, day, 1, department_desc=department)
        for row_id, (day, department) in enumerate(zip(snapshot_dates, "ABA"))
    ]
    malformed_delivery = make_delivery(
        9, snapshot_dates[0], 2, department_desc="A", salary="x"
    )
    folder = write_tables(tmp_path, hr_snapshots=[*deliveries, malformed_delivery])
    attempted_extracts = []

    def fail_once_in_february(draft, extract, rules):
        attempted_extracts.append(extract.name)
        if len(attempted_extracts) == 2:
            raise OSError
        write_star(draft, extract, rules)

    with mock.patch.object(backfill, "write_star", fail_once_in_february):
        with pytest.raises(OSError):
            star_load_backfill(spark, folder, warehouse.folder.uri)
        member_runs = star_load_backfill(spark, folder, warehouse.folder.uri)
    assert attempted_extracts == [
        "2024-01-01",
        "2024-02-01",
        "2024-02-01",
        "2024-03-01",
    ]
    departments = rows(
        member_runs.filter("dimension = 'department'"),
        "member_id",
        "member",
        "is_current",
    )
    assert departments == [(1, "a", False), (2, "b", False), (3, "a", True)]
    assert rows(warehouse.read()[FACT], "emp_id", "department_id") == [(1, 3)]
    assert rows(warehouse.read()[QUARANTINE], "extract", "row_id", "reason") == [
        ("2024-01-01", 9, "unreadable")
    ]
    assert rows(star_load_backfill(spark, folder, warehouse.folder.uri)) == rows(
        member_runs
    )


def test_backfill_compares_each_snapshot_with_previous_snapshot(
    spark, tmp_path, warehouse
):
    emp_ids_by_date = {
        date(2024, 1, 1): (1, 2, 3),
        date(2024, 2, 1): (1,),
        date(2024, 3, 1): (1, 2, 3),
    }
    deliveries = [
        make_delivery(10 * day.month + emp_id, day, emp_id)
        for day in emp_ids_by_date
        for emp_id in emp_ids_by_date[day]
    ]
    snapshots = open_tables(spark, write_tables(tmp_path, hr_snapshots=deliveries))[
        SNAPSHOTS
    ]
    with pytest.raises(ConstraintError, match="2 of 3 stored employees"):
        backfill.backfill(warehouse, snapshots, LoadRules(max_deleted_share=0.5))
    assert warehouse.read()[FACT].count() == 3
    reports = backfill.backfill(warehouse, snapshots)[LOAD_REPORT].filter(
        f"table_name = '{FACT}'"
    )
    expected = [
        ("2024-01-01", 3, 0, 0),
        ("2024-02-01", 0, 1, 2),
        ("2024-03-01", 2, 1, 0),
    ]
    assert rows(reports, "extract", "inserted", "matched", "deleted") == expected


def test_overlapping_runs_publish_one_extract_each(spark, folders, warehouse):
    folder = folders["hostile"]
    report = star_load_overlapping_runs(spark, folder, warehouse.folder.uri)
    assert set(rows(report, "release", "extract", "merged_again")) == {
        (2, STAGING, False),
        (3, "hr_file_lines", True),
    }
    single_run_report = run_sql(
        folder,
        f"SELECT * EXCLUDE (run) FROM ({build_statement(star_load_rerun)}) WHERE run = 1",
    )
    assert_results_equal(
        report.filter("release = 2").select(*single_run_report.column_names),
        single_run_report,
    )
    final_tables = warehouse.read()
    situation_ids = [
        situation_id
        for (situation_id,) in rows(final_tables["dim_situation"], "situation_id")
    ]
    assert_results_equal(
        denormalize_fact(final_tables),
        run_sql(
            folder, with_ctes(f"FROM file_facts WHERE situation_id IN {situation_ids}")
        ),
    )


def test_repair_changes_only_keys_and_is_idempotent(spark, folders, warehouse):
    assert rows(dim_duplicate_repair(spark, folders["hostile"], warehouse.folder.uri))
    original_tables = open_tables(spark, folders["hostile"])
    repaired_tables = warehouse.read()
    assert_results_equal(
        denormalize_fact(repaired_tables).drop("situation_id"),
        denormalize_fact(original_tables).drop("situation_id").toArrow(),
    )
    assert (
        rows(
            repaired_tables[FACT].filter(
                "department_id = 5 OR position_id = 3 OR shift_id = 4"
            )
        )
        == []
    )
    assert rows(dim_duplicate_repair(spark, warehouse.folder.uri)) == []


def test_repair_remaps_position_foreign_keys_and_keeps_deleted_key_reserved(
    spark, tmp_path, warehouse
):
    folder = write_tables(
        tmp_path,
        dim_department=[(1, "Sales"), (2, "SALES ")],
        dim_position=[(1, "Clerk", 2)],
    )
    dim_duplicate_repair(spark, folder, warehouse.folder.uri)
    repaired_tables = warehouse.read()
    assert (
        rows(repaired_tables["dim_department"]),
        rows(repaired_tables["dim_position"]),
    ) == ([(1, "Sales")], [(1, "Clerk", 1)])
    assert repaired_tables.state["last_keys"]["department"] == 2


def test_reporting_table_drops_stale_year_partitions(spark, tmp_path, warehouse):
    for year in (2015, 2020):
        folder = write_tables(
            tmp_path / str(year),
            fact_employee=[make_fact_row(1, hire_date=date(year, 1, 1))],
        )
        assert rows(
            star_reporting_table(spark, folder, warehouse.folder.uri), "hire_year"
        ) == [(year,)]
    assert [
        path.split("/")[-2] for path in warehouse.read()[REPORTING_TABLE].inputFiles()
    ] == ["hire_year=2020"]
