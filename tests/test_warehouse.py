"""Tests for atomic multi-table publishing and the shared scratch folder."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col

from crewmart.model import FACT
from crewmart.session import run_concurrently
from crewmart.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)
from crewmart.sources.warehouse import (
    MissingTableError,
    StaleDraftError,
    Warehouse,
    open_tables,
)
from tests.support import make_fact_row, rows, write_tables


def test_draft_is_not_visible_until_published(spark, warehouse):
    warehouse.update(lambda draft: draft.replace("a", spark.range(1)))
    draft = warehouse.draft()
    draft.replace("a", spark.range(2))
    draft.replace("b", spark.range(3))
    assert "b" not in warehouse.read() and warehouse.read()["a"].count() == 1
    draft.publish()
    assert [warehouse.read()[name].count() for name in "ab"] == [2, 3]
    assert warehouse.read(1)["a"].count() == 1


def test_partitions_are_added_and_replaced_by_name(spark, warehouse):
    draft = warehouse.draft()
    draft.put_by("numbers", col("id") % 3, spark.range(6))
    draft.put("numbers", "1", spark.range(10, 11))
    draft.put("numbers", "more", spark.range(20, 21))
    assert rows(draft["numbers"]) == [(0,), (2,), (3,), (5,), (10,), (20,)]
    assert rows(draft.read_parts("numbers", ["2", "absent"])) == [(2,), (5,)]


def test_exactly_one_concurrent_writer_succeeds(warehouse):
    def try_publish(draft):
        draft.state["winner"] = draft.run_id
        try:
            return draft.publish().state["winner"]
        except StaleDraftError:
            return None

    for release in range(1, 6):
        with ThreadPoolExecutor(8) as pool:
            published_run_ids = list(
                filter(
                    None, pool.map(try_publish, [warehouse.draft() for _ in range(8)])
                )
            )
        assert (warehouse.read().release, [warehouse.read().state["winner"]]) == (
            release,
            published_run_ids,
        )


def test_update_retries_after_write_conflict(warehouse):
    def increment_counter(draft):
        if draft.release == 0:
            warehouse.update(
                lambda concurrent_draft: concurrent_draft.state.update(counter=10)
            )
        draft.state["counter"] = draft.state.get("counter", 0) + 1

    tables, _ = warehouse.update(increment_counter)
    assert (tables.release, tables.state) == (2, {"counter": 11})


def test_writes_to_different_tables_conflict_only_within_star_schema(spark, warehouse):
    drafts = {name: warehouse.draft() for name in ("error_log", FACT, "dim_race")}
    for name, draft in drafts.items():
        draft.replace(name, spark.range(1))
    drafts["error_log"].publish()
    drafts[FACT].publish()
    with pytest.raises(StaleDraftError):
        drafts["dim_race"].publish()
    assert set(warehouse.read().entries) == {"error_log", FACT}


def test_saved_draft_is_resumed_unless_stale(warehouse):
    draft = warehouse.draft("nightly/2025-01-01T02:00")
    draft.state["own"] = draft.progress["step"] = 1
    draft.save()
    warehouse.update(lambda concurrent_draft: concurrent_draft.state.update(other=2))
    assert warehouse.draft(draft.run_id).progress == {"step": 1}
    warehouse.update(lambda concurrent_draft: concurrent_draft.state.update(own=2))
    assert warehouse.draft(draft.run_id).progress == {}


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    warehouse.update(lambda draft: draft.replace("a", spark.range(1)))
    copy_path = shutil.copytree(tmp_path / "warehouse", tmp_path / "the copy")
    df = open_tables(spark, str(copy_path))["a"]
    assert rows(df) == [(0,)] and all("copy/tables" in path for path in df.inputFiles())


def test_rollback_restores_star_schema_but_not_key_counters(spark, warehouse, tmp_path):
    warehouse.start_from(
        open_tables(
            spark, write_tables(tmp_path / "stored", fact_employee=[make_fact_row(1)])
        )
    )

    def truncate_fact_and_advance_key(draft):
        draft.replace(FACT, draft[FACT].limit(0))
        draft.state["last_keys"]["race"] = 9

    truncated, _ = warehouse.update(truncate_fact_and_advance_key)
    assert warehouse.superseded_folders(keep=1) == []
    restored = warehouse.roll_back(1)
    assert (rows(restored[FACT], "emp_id"), restored.state["last_keys"]) == (
        [(1,)],
        {"race": 9},
    )
    assert warehouse.superseded_folders(keep=2) == []
    assert warehouse.superseded_folders(keep=1) == list(
        map(warehouse.folder.resolve, truncated.parts(FACT).values())
    )


def test_missing_table_raises_unless_read_with_or_empty(spark, tmp_path):
    tables = open_tables(spark, str(tmp_path))
    assert rows(tables.or_empty(FACT)) == []
    with pytest.raises(MissingTableError, match=FACT):
        tables[FACT]


def test_intermediate_results_and_dry_runs_use_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )
    assert shared_folder in Warehouse(spark).folder.uri


def test_scratch_scope_removes_only_its_own_files(spark):
    def write_scratch_file():
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    outer_path = write_scratch_file()
    with scratch_scope(spark):
        inner_paths = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(path.exists() for path in inner_paths)
    assert outer_path.exists() and not any(path.exists() for path in inner_paths)


def test_scratch_path_requires_shared_folder_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        scratch_path(session, "step")
