"""Tests for the physical plan properties that matter at scale: scans, shuffles and joins."""

import re
from datetime import date
from unittest import mock

import pytest

from crewmart.catalog import JOBS
from crewmart.history import snapshots
from crewmart.model import FACT, SNAPSHOTS
from crewmart.operators import joins
from crewmart.plans.backfill import backfill
from crewmart.plans.fact import reject_duplicates
from crewmart.plans.staging import Extract
from crewmart.plans.star_load import load_star
from crewmart.sources.warehouse import Draft
from tests.support import (
    LARGE_DATA_SETTINGS,
    make_delivery,
    make_df,
    get_physical_plan,
    make_record,
    rows,
    settings,
    count_shuffled_rows,
    write_extract,
    written_frames,
)

# The JVM does not JIT-compile methods above this size, and interpreting them is several times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def plan(spark, folders):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_physical_plan(JOBS[name](spark, folders["sf0.001"]))


def test_conform_uses_one_scan_and_seven_broadcast_joins(plan):
    plan_text = plan("fact_employee_conform")
    assert (
        plan_text.count("hr_staging.parquet"),
        plan_text.count("BroadcastHashJoin"),
    ) == (1, 7)
    assert "Exchange hashpartitioning" not in plan_text


@pytest.mark.parametrize(
    "name",
    [
        "dim_member_discovery",
        "dim_blocked_deletes",
        "dim_key_headroom",
        "staging_column_profile",
    ],
)
def test_all_dimensions_and_fields_share_one_scan(plan, name):
    assert plan(name).count("hr_staging.parquet") == 1


def test_load_does_not_shuffle_fact_rows(spark, tmp_path, warehouse):
    with mock.patch.object(
        Draft, "replace", autospec=True, side_effect=Draft.replace
    ) as replace_spy:
        load_star(
            warehouse,
            Extract.from_files(
                spark, write_extract(tmp_path / "in" / "a.txt", [make_record()])
            ),
        )
    plan_text = get_physical_plan(
        next(
            call.args[2] for call in replace_spy.call_args_list if call.args[1] == FACT
        )
    )
    assert "SortMergeJoin" not in plan_text and "FileScan text" not in plan_text
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan_text) == [
        "emp_id_value"
    ]


def test_shuffles_only_candidate_rows_when_duplicates_exceed_broadcast_limit(spark):
    validated_df = spark.range(20_000).selectExpr(
        "if(id < 200, id DIV 2, nullif(id, 999)) AS emp_id_value",
        "string(NULL) AS reason",
        "reason AS field_name",
    )
    with settings(spark, LARGE_DATA_SETTINGS), mock.patch.object(
        joins, "_salted_join", wraps=joins._salted_join
    ) as salted_join_spy:
        flagged_df = reject_duplicates(validated_df)
        assert "Exchange hashpartitioning" not in get_physical_plan(flagged_df)
    assert (
        salted_join_spy.call_count == 1
        and 200 <= salted_join_spy.call_args.args[0].count() < 210
    )
    assert dict(flagged_df.groupBy("reason").count().collect()) == {
        None: 19_800,
        "repeated_emp_id": 200,
    }


def test_backfill_sorts_and_shuffles_only_corrected_and_duplicate_records(
    spark, warehouse
):
    snapshot_date = date(2024, 3, 31)
    deliveries = [
        make_delivery(emp_id, snapshot_date, emp_id) for emp_id in range(1, 1001)
    ]
    corrections = [
        make_delivery(2000 + emp_id, snapshot_date, f"0{emp_id}", salary="5")
        for emp_id in range(1, 11)
    ]
    with written_frames() as written_dfs, mock.patch(
        "crewmart.plans.backfill.write_star"
    ) as write_star_mock:
        backfill(
            warehouse,
            make_df(spark, SNAPSHOTS, deliveries + corrections + deliveries[-5:]),
        )
    assert rows(write_star_mock.call_args.args[1].rows, "row_id") == [
        (row["record_id"],) for row in deliveries[10:] + corrections
    ]
    assert 15 <= count_shuffled_rows(written_dfs, "employee_name") < 40
    assert "Sort" not in get_physical_plan(written_dfs[-1])


def test_timeline_scans_deliveries_once(plan):
    with mock.patch.object(
        snapshots, "materialize", wraps=snapshots.materialize
    ) as materialize_spy:
        plan_text = plan("snapshot_change_counts")
    assert [
        get_physical_plan(call.args[0]).count("hr_snapshots.parquet")
        for call in materialize_spy.call_args_list
    ] == [1]
    assert (
        "hr_snapshots.parquet" not in plan_text
        and "ReadSchema: struct<snapshot_date:date>" in plan_text
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan("headcount_by_age_group")
    assert "EqualTo(termination_date,1900-01-01)" in plan_text
    assert (
        "ReadSchema: struct<birth_date:date,department_id:bigint,termination_date:date>"
        in plan_text
    )


def test_computed_columns_need_no_shuffle(plan):
    assert "Exchange" not in plan("fact_employee_view")


def test_top_reasons_apply_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("top_termination_reasons"))


def test_uses_salted_sort_merge_join_above_broadcast_limit(spark, plan):
    with settings(spark, LARGE_DATA_SETTINGS):
        plan_text = plan("fact_plausibility_audit")
    assert re.search(r"SortMergeJoin \[position_id#\w+, _salt", plan_text)


@pytest.mark.parametrize(
    "name",
    [
        "fact_employee_conform",
        "staging_field_violations",
        "fact_change_feed",
        "load_control_totals",
    ],
)
def test_full_record_codegen_stays_below_jit_limit(spark, folders, capsys, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        JOBS[name](spark, folders["sf0.001"]).explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    ]
    assert max(method_sizes) < JIT_METHOD_SIZE_LIMIT
