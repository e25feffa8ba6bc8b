"""End-to-end tests that load a small synthetic company and check the resulting tables."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from unittest import mock

import pytest

from crewmart.model import (
    ERROR_LOG,
    FACT,
    LOAD_REPORT,
    PLACEHOLDER_DATE,
    QUARANTINE,
    SCHEMAS,
    STAR_TABLES,
)
from crewmart.plans import star_load
from crewmart.plans.fact import fact_rows
from crewmart.plans.star_load import LoadRules, denormalize_fact, load_files
from crewmart.plans.strict_load import load_files_strictly
from crewmart.plans.verify import ConstraintError
from crewmart.sources.warehouse import Warehouse
from tests.support import to_tsv_line, make_record, rows, write_extract

COMPANY_RECORDS = [
    make_record(1, position_desc="Accountant I", department_desc="Ledgers"),
    make_record(
        2,
        position_desc="Accountant I",
        department_desc="Ledgers",
        situation_id="2",
        situation_desc="Resigned",
    ),
    make_record(
        3,
        position_desc="Accountant I",
        department_desc="Assembly",
        situation_id="3",
        situation_desc="Retired",
    ),
    make_record(
        4,
        position_desc="Fitter",
        department_desc="Assembly",
        situation_id="4",
        situation_desc="Fired",
    ),
    make_record(
        5, position_desc="Porter", department_desc="ASSEMBLY ", shift_desc="Third Shift"
    ),
    make_record(
        6,
        position_desc="Seller",
        department_desc="Sales",
        shift_desc="Fourth Shift",
        situation_desc="Acive",
    ),
]


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("first")
    load_files(
        spark,
        write_extract(folder / "in" / "a.txt", COMPANY_RECORDS),
        str(folder / "warehouse"),
        name="first",
    )
    return folder / "warehouse"


@pytest.fixture
def loaded(spark, first_load, tmp_path) -> Warehouse:
    """Return a per-test copy of the warehouse preloaded with COMPANY_RECORDS."""
    return Warehouse(spark, str(shutil.copytree(first_load, tmp_path / "warehouse")))


@pytest.fixture
def load(spark, loaded, tmp_path_factory):
    def run_load(records, loader=load_files, **options):
        input_dir = write_extract(tmp_path_factory.mktemp("in") / "a.txt", records)
        return loader(spark, input_dir, loaded.folder.uri, **options)

    return run_load


def content(tables):
    return {name: rows(tables[name]) for name in STAR_TABLES}


def counts(tables, table_name):
    report_df = tables[LOAD_REPORT].filter(
        f"release = {tables.release} AND table_name = '{table_name}'"
    )
    return rows(report_df, "inserted", "matched", "deleted")[0]


def test_initial_load_creates_tables_with_declared_schemas(spark, loaded):
    tables = loaded.read()
    for name in STAR_TABLES:
        assert spark.read.parquet(*tables[name].inputFiles()).dtypes == list(
            SCHEMAS[name].items()
        )
    assert rows(tables["dim_shift"]) == [
        (1, "First Shift", "07:00:00", "15:00:00"),
        (2, "Fourth Shift", None, None),
        (3, "Third Shift", "23:00:00", "07:00:00"),
    ]
    assert rows(tables[FACT])[0] == (
        *(1, "Ann Example", "F", date(1980, 3, 15)),
        *(1, 1, 1, 1, 1, 1, 1),
        *(1234.56, date(2015, 1, 5), PLACEHOLDER_DATE, 1, None, -42007),
    )


def test_initial_load_assigns_keys_required_by_situation_codes_and_pinned_positions(
    loaded,
):
    tables = loaded.read()
    assert rows(tables["dim_situation"]) == [
        (1, "Active"),
        (2, "Resigned"),
        (3, "Retired"),
        (4, "Fired"),
        (5, "Acive"),
    ]
    assert rows(tables["dim_department"]) == [
        (1, "Ledgers"),
        (2, "Assembly"),
        (3, "Sales"),
    ]
    expected_positions = [
        (1, "Accountant I", 1),
        (2, "Fitter", 2),
        (3, "Porter", 2),
        (4, "Seller", 3),
    ]
    assert rows(tables["dim_position"]) == expected_positions
    assert rows(tables[FACT].filter("emp_id = 3"), "position_id", "department_id") == [
        (1, 2)
    ]


def test_reload_is_idempotent_regardless_of_record_order(loaded, load):
    before = loaded.read()
    after = load(COMPANY_RECORDS[::-1])
    assert content(after) == content(before)
    assert counts(after, FACT) == (0, 6, 0)


def test_subsequent_loads_update_and_delete_without_reusing_keys(load):
    transferred_record = {
        **COMPANY_RECORDS[4],
        "department_desc": "Ledgers",
        "salary": None,
    }
    second = load(
        [
            *COMPANY_RECORDS[:4],
            transferred_record,
            {**COMPANY_RECORDS[3], "emp_id": "007"},
        ]
    )
    assert rows(second["dim_department"]) == [(1, "Ledgers"), (2, "Assembly")]
    assert rows(second["dim_position"]) == [
        (1, "Accountant I", 1),
        (2, "Fitter", 2),
        (3, "Porter", 1),
    ]
    assert rows(second[FACT].filter("emp_id > 4"), "emp_id", "salary") == [
        (5, None),
        (7, 1234.56),
    ]
    assert (counts(second, "dim_department"), counts(second, FACT)) == (
        (0, 2, 1),
        (1, 5, 1),
    )

    # Once its pinned department is deleted, a position derives its department from its records as usual.
    third = load(COMPANY_RECORDS[2:])
    assert rows(third["dim_department"]) == [(2, "Assembly"), (4, "Sales")]
    assert rows(third["dim_position"]) == [
        (1, "Accountant I", 2),
        (2, "Fitter", 2),
        (3, "Porter", 2),
        (5, "Seller", 4),
    ]


def test_rejected_lines_stay_quarantined_until_extract_is_reloaded(load):
    rejected_lines = [
        to_tsv_line(make_record(7)),
        to_tsv_line(make_record("07")),
        to_tsv_line(make_record(8, situation_id="9")),
        to_tsv_line(make_record("x")),
        "cut\toff",
    ]
    tables = load([*COMPANY_RECORDS, *rejected_lines], name="second")
    assert rows(
        tables[QUARANTINE], "extract", "line_no", "reason", "field_name", "line"
    ) == [
        ("second", 8, "repeated_emp_id", "emp_id", rejected_lines[0]),
        ("second", 9, "repeated_emp_id", "emp_id", rejected_lines[1]),
        ("second", 10, "unknown_situation", "situation_id", rejected_lines[2]),
        ("second", 11, "unreadable", "emp_id", rejected_lines[3]),
        ("second", 12, "malformed", None, rejected_lines[4]),
    ]
    assert rows(
        load([*COMPANY_RECORDS, ""], name="second")[QUARANTINE], "line_no", "reason"
    ) == [(8, "malformed")]


def test_crashed_load_is_not_published_and_restart_skips_dimensions(loaded, load):
    before = content(loaded.read())
    records = [*COMPANY_RECORDS, make_record(7, department_desc="Stores")]
    with mock.patch.object(star_load, "fact_rows", side_effect=OSError), pytest.raises(
        OSError
    ):
        load(records, name="second", run_id="night")
    assert content(loaded.read()) == before

    with mock.patch.object(star_load, "plan_dimensions", side_effect=AssertionError):
        tables = load(records, name="second", run_id="night")
        assert load(records, name="second", run_id="night").release == tables.release
    assert rows(tables["dim_department"])[3:] == [(4, "Stores")]
    assert (counts(tables, "dim_department"), counts(tables, FACT)) == (
        (1, 3, 0),
        (1, 6, 0),
    )


def test_load_with_foreign_key_violation_is_not_published(loaded, load):
    def fact_rows_with_invalid_keys(keyed_df):
        return fact_rows(keyed_df.withColumn("race_key", keyed_df.race_key + 50))

    with mock.patch.object(
        star_load, "fact_rows", fact_rows_with_invalid_keys
    ), pytest.raises(ConstraintError, match="race_id"):
        load(COMPANY_RECORDS)
    assert loaded.read().release == 1


def test_exceeding_key_limit_aborts_load(loaded, load):
    with pytest.raises(ConstraintError, match="above 5 are needed for: situation"):
        load(
            [*COMPANY_RECORDS, make_record(7, situation_desc="Seconded")],
            rules=LoadRules(key_limit=5),
        )
    assert loaded.read().release == 1


def test_truncated_extract_is_rejected_and_can_be_retried_with_same_run_id(
    spark, loaded, tmp_path
):
    def load_input_dir():
        rules = LoadRules(max_deleted_share=0.5)
        return load_files(
            spark, str(tmp_path / "in"), loaded.folder.uri, run_id="night", rules=rules
        )

    write_extract(tmp_path / "in" / "a.txt", COMPANY_RECORDS[:2])
    with pytest.raises(ConstraintError, match="4 of 6 stored employees"):
        load_input_dir()
    assert loaded.read().release == 1
    write_extract(tmp_path / "in" / "b.txt", COMPANY_RECORDS[2:])
    tables = load_input_dir()
    assert content(tables) == content(loaded.read(1)) and rows(tables[QUARANTINE]) == []


def test_position_without_valid_department_is_kept_while_stored_department_exists(load):
    null_department_records = [
        {**row, "department_desc": None}
        for row in (*COMPANY_RECORDS[4:], make_record(7, position_desc="Newcomer"))
    ]
    positions_df = load([*COMPANY_RECORDS[:4], *null_department_records])[
        "dim_position"
    ]
    assert rows(positions_df) == [
        (1, "Accountant I", 1),
        (2, "Fitter", 2),
        (3, "Porter", 2),
    ]


def test_initial_load_aligns_keys_with_situation_codes_and_logs_mismatches(
    spark, tmp_path, caplog
):
    situations = {1: "Active", 3: "Resigned", 4: "Fired", 5: "On leave"}
    records = [
        make_record(code, situation_id=str(code), situation_desc=description)
        for code, description in situations.items()
    ]
    tables = load_files(spark, write_extract(tmp_path / "in" / "a.txt", records), None)
    assert rows(tables["dim_situation"]) == [
        (1, "Active"),
        (2, "On leave"),
        (3, "Resigned"),
        (4, "Fired"),
    ]
    assert rows(tables[QUARANTINE], "line_no", "reason") == [(5, "unknown_situation")]
    assert "situation 5 (on leave)" in caplog.text


def test_optional_rules(load):
    records = [
        make_record(1, situation_id="99", situation_desc="fired"),
        make_record(2, race_desc=None),
    ]
    tables = load(
        records, rules=LoadRules(keep_null_members=True, situation_by_description=True)
    )
    assert rows(tables[FACT], "emp_id", "situation_id") == [(1, 4)]
    assert rows(tables["dim_race"]) == [(1, "Group A"), (2, None)]


def test_concurrent_loads_each_publish_a_consistent_release(loaded, load):
    extracts = [
        [make_record(10, department_desc="North")],
        [make_record(20, department_desc="South")],
    ]
    with ThreadPoolExecutor(2) as pool:
        north, south = pool.map(load, extracts)
    assert {north.release, south.release} == {2, 3}
    assert rows(denormalize_fact(north), "emp_id", "department_desc") == [(10, "north")]
    assert rows(denormalize_fact(south), "emp_id", "department_desc") == [(20, "south")]
    assert [
        rows(loaded.read(release)["dim_department"], "department_id")
        for release in (2, 3)
    ] == [[(4,)], [(5,)]]


def test_strict_load_tolerates_ten_malformed_lines(loaded, load):
    checks = load(
        [*COMPANY_RECORDS, make_record(7), *["cut"] * 10], load_files_strictly
    )
    assert all(check.passed for check in checks)
    assert (loaded.read()[FACT].count(), loaded.read()[ERROR_LOG].count()) == (7, 10)


def test_failed_strict_load_reports_failed_checks_and_updates_only_error_log(
    loaded, load
):
    before = loaded.read().entries
    checks = load(
        [*COMPANY_RECORDS, make_record(7, position_desc="Fitter"), *["cut"] * 11],
        load_files_strictly,
    )
    assert [check[:2] for check in checks if not check.passed] == [
        ("malformed", 11),
        ("position_conflict", 2),
    ]
    after = loaded.read()
    assert after[ERROR_LOG].count() == 11
    assert {
        name: entry for name, entry in after.entries.items() if name != ERROR_LOG
    } == before
