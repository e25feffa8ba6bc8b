"""Tests for the CLI, using synthetic input files."""

import pyarrow.parquet
import pytest

from crewmart.catalog import JOBS
from crewmart.cli import main
from tests.support import (
    make_fact_row,
    to_tsv_line,
    make_record,
    rows,
    write_extract,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_load_then_query_and_report(tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    output_dir = tmp_path / "report"
    assert (
        main(
            [
                "load",
                write_extract(
                    tmp_path / "in" / "a.txt", [make_record(1), make_record(2), "cut"]
                ),
                warehouse_dir,
            ]
        )
        == 0
    )
    assert "lines in quarantine: 1" in capsys.readouterr().out
    main(
        [
            "sql",
            warehouse_dir,
            "SELECT retention_days_group FROM fact_employee JOIN dim_shift USING (shift_id)",
        ]
    )
    assert capsys.readouterr().out.count("Still Employeed") == 2
    main(
        [
            "run",
            "headcount_by_age_group",
            warehouse_dir,
            "--as-of",
            "2001-01-01",
            "--output",
            str(output_dir),
        ]
    )
    assert rows(pyarrow.parquet.read_table(output_dir)) == [
        (1, "20-29", "Admin Offices", 2, 1.0)
    ]


def test_rejects_and_logs_file_with_wrong_delimiter(tmp_path, warehouse, capsys):
    main(
        [
            "adopt",
            write_tables(tmp_path / "stored", fact_employee=[make_fact_row(1)]),
            warehouse.folder.uri,
        ]
    )
    entries_before = warehouse.read().entries
    input_dir = write_extract(
        tmp_path / "in" / "a.txt",
        [to_tsv_line(make_record(emp_id)).replace("\t", ",") for emp_id in range(3)],
    )
    assert main(["load", input_dir, warehouse.folder.uri, "--max-malformed", "10"]) == 1
    assert "0 records and 3 malformed lines" in capsys.readouterr().err
    snapshot_after = warehouse.read()
    assert (
        snapshot_after["error_log"].count() == 3
        and {name: snapshot_after.entries[name] for name in entries_before}
        == entries_before
    )


def test_duplicate_employees_are_reported_and_fail_strict_load(tmp_path, capsys):
    warehouse_dir = str(tmp_path / "warehouse")
    input_dir = write_extract(
        tmp_path / "in" / "a.txt", [make_record(1), make_record("01")]
    )
    main(
        [
            "adopt",
            write_tables(tmp_path / "stored", fact_employee=[make_fact_row(1)]),
            warehouse_dir,
        ]
    )
    main(["stage", input_dir, warehouse_dir])
    main(["run", "staging_repeated_employees", warehouse_dir])
    assert "aborts_merge" in capsys.readouterr().out
    assert main(["strict-load", input_dir, warehouse_dir]) == 1
    assert "FAILED  repeated_emp_id: 2" in capsys.readouterr().out


def test_load_and_run_fail_on_empty_directory(tmp_path, capsys):
    assert main(["load", str(tmp_path), str(tmp_path / "warehouse")]) == 1
    assert main(["run", "payroll_rollup", str(tmp_path)]) == 1
    stderr = capsys.readouterr().err
    assert "is empty" in stderr and "no table" in stderr


def test_watch_processes_available_files_and_exits(tmp_path, warehouse):
    assert (
        main(
            [
                "watch",
                "files",
                write_extract(tmp_path / "in" / "a.txt", [make_record(1)]),
                warehouse.folder.uri,
            ]
        )
        == 0
    )
    assert rows(warehouse.read()["hr_staging"], "emp_id") == [("1",)]


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
