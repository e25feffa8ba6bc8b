"""Streaming tests on synthetic data: restarts, crash recovery, and late, corrected and duplicate records."""

from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from crewmart.model import ERROR_LOG, FACT, NEW_MEMBERS, QUARANTINE, SNAPSHOTS, STAGING
from crewmart.plans.dimensions import dim_attribute_merge, plan_dimensions
from crewmart.sources.warehouse import Draft, open_tables
from crewmart.statements import build_statement, with_ctes
from crewmart.streaming.feeds import replay_deliveries, watch_deliveries
from crewmart.streaming.ingest import start_delivery_dedup, start_file_ingest
from crewmart.streaming.monitors import (
    ALERTS_TABLE,
    HEADCOUNT_TABLE,
    QUALITY_TABLE,
    QUALITY_STATE_PARTITIONS,
    start_bad_hire_alerts,
    start_live_headcount,
    start_quality_monitor,
)
from crewmart.streaming.sinks import (
    SHUFFLE_PARTITIONS_SETTING,
    await_stream,
    start_stream,
)
from crewmart.streaming.star import (
    NEW_MEMBER_RECORDS_TABLE,
    start_member_watch,
    start_star_upsert,
    stream_new_members,
)
from tests.support import (
    assert_results_equal,
    make_delivery,
    to_tsv_line,
    make_record,
    rows,
    run_sql,
    settings,
    make_staging_rows,
    write_extract,
    write_rows,
    write_tables,
)

MARCH, JUNE = date(2024, 3, 31), date(2024, 6, 30)


def run_crashing_stream(start_query, *, after_publishing: bool) -> None:
    """Run a stream whose next micro-batch fails just before or just after its tables are published."""
    original_publish = Draft.publish

    def failing_publish(draft):
        if after_publishing:
            original_publish(draft)
        raise OSError("planned crash")

    with mock.patch.object(Draft, "publish", failing_publish), pytest.raises(
        StreamingQueryException, match="planned crash"
    ):
        start_query().awaitTermination()


@pytest.fixture
def feed(spark, tmp_path, warehouse):
    """Return a helper that streams two batches. The first is published and then replayed after a crash."""

    def run_batches(query_factory, first_batch, second_batch):
        def start_query():
            return query_factory(watch_deliveries(spark, tmp_path / "inbox"), warehouse)

        write_rows(tmp_path / "inbox" / "1.parquet", SNAPSHOTS, first_batch)
        run_crashing_stream(start_query, after_publishing=True)
        write_rows(tmp_path / "inbox" / "2.parquet", SNAPSHOTS, second_batch)
        return await_stream(start_query(), warehouse)

    return run_batches


@pytest.mark.parametrize("after_publishing", [False, True])
def test_each_file_is_staged_exactly_once_after_crash(
    tmp_path, warehouse, after_publishing
):
    inbox = write_extract(
        tmp_path / "inbox" / "a.txt", [make_record(1), "", make_record(1)]
    )
    run_crashing_stream(
        lambda: start_file_ingest(inbox, warehouse), after_publishing=after_publishing
    )
    write_extract(tmp_path / "inbox" / "b.txt", [make_record(2)], line_end="\r\n")
    tables = await_stream(start_file_ingest(inbox, warehouse), warehouse)
    staged = rows(tables[STAGING], "file_name", "line_no", "emp_id")
    assert staged == [("a.txt", 2, "1"), ("a.txt", 4, "1"), ("b.txt", 2, "2")]
    assert len(set(rows(tables[STAGING], "row_id"))) == 3
    assert rows(tables[ERROR_LOG], "file_name", "line_no") == [("a.txt", 3)]


def test_dedup_drops_duplicates_and_keeps_corrections(feed):
    record_1, record_2, record_3 = (
        make_delivery(record_id, MARCH, 7) for record_id in (1, 2, 3)
    )
    tables = feed(
        start_delivery_dedup,
        [record_1, record_1, record_3],
        [record_2, record_3, record_1],
    )
    assert rows(tables[SNAPSHOTS]) == [
        tuple(row.values()) for row in (record_1, record_2, record_3)
    ]


def test_late_record_does_not_overwrite_newer_record(feed, warehouse):
    large_emp_id = 5_000_000
    initial_records = [
        make_delivery(1, JUNE, 7, department_desc="Sales"),
        make_delivery(2, MARCH, 8),
        make_delivery(3, JUNE, large_emp_id),
    ]
    late_record = make_delivery(
        5, MARCH, 7, datetime(2024, 12, 1), department_desc="Archive"
    )
    tables = feed(
        start_star_upsert,
        [*initial_records, make_delivery(4, JUNE, 0)],
        [late_record, make_delivery(6, JUNE, 8, salary=None)],
    )
    assert rows(tables["dim_department"]) == [
        (1, "Admin Offices"),
        (2, "Sales"),
        (3, "Archive"),
    ]
    expected = [(7, 1, 2, 1234.56), (8, 6, 1, None), (large_emp_id, 3, 1, 1234.56)]
    assert (
        rows(tables[FACT], "emp_id", "record_id", "department_id", "salary") == expected
    )
    assert rows(tables[QUARANTINE], "row_id", "reason") == [(4, "unnumbered")]
    assert warehouse.read(1).parts(FACT).items() < tables.parts(FACT).items()
    assert rows(tables.read_parts(FACT, ["star-1"]), "emp_id") == [(8,)]


def test_member_discovery_scans_only_records_with_unknown_descriptions(feed):
    matched_records = [
        make_delivery(2, JUNE, 7, race_desc="GROUP A ", salary="5"),
        make_delivery(3, JUNE, 8, situation_desc=None),
    ]
    unmatched_records = [
        make_delivery(4, JUNE, 9, position_desc="Cook"),
        make_delivery(5, JUNE, 10, situation_desc="Away"),
    ]
    invalid_records = [
        make_delivery(6, JUNE, 11, salary="x"),
        make_delivery(7, JUNE, 0, position_desc="Pilot"),
    ]
    scanned_ids = []

    def plan_dimensions_spy(draft, records_df, **options):
        scanned_ids.append(rows(records_df, "record_id"))
        return plan_dimensions(draft, records_df, **options)

    with mock.patch("crewmart.streaming.star.plan_dimensions", plan_dimensions_spy):
        tables = feed(
            start_star_upsert,
            [make_delivery(1, MARCH, 7)],
            matched_records + unmatched_records + invalid_records,
        )
    assert scanned_ids == [[(1,)], [(4,), (5,)]]
    assert rows(tables["dim_position"]) == [(1, "Clerk", 1), (2, "Cook", 1)]
    assert rows(tables["dim_situation"]) == [(1, "Active"), (2, "Away")]
    expected = [
        (7, 1, 1, 5.0),
        (8, 1, 1, 1234.56),
        (9, 2, 1, 1234.56),
        (10, 1, 1, 1234.56),
    ]
    assert rows(tables[FACT], "emp_id", "position_id", "race_id", "salary") == expected
    assert rows(tables[QUARANTINE], "row_id", "line") == [
        (row["record_id"], to_tsv_line(row)) for row in invalid_records
    ]


def test_new_member_key_is_stable_across_batches(spark, tmp_path, warehouse, feed):
    warehouse.start_from(
        open_tables(spark, write_tables(tmp_path / "stored", dim_race=[(5, "Group A")]))
    )
    first_batch = [
        make_delivery(1, MARCH, 7),
        make_delivery(2, MARCH, None, race_desc="Zeta"),
    ]
    second_batch = [
        first_batch[1],
        make_delivery(3, JUNE, 7, race_desc="ZETA "),
        make_delivery(4, JUNE, 8, race_desc="Beta"),
    ]
    tables = feed(start_member_watch, first_batch, second_batch)
    assert rows(
        tables[NEW_MEMBERS].filter("dimension = 'race'"), "member_id", "member"
    ) == [(6, "zeta"), (7, "beta")]
    assert rows(
        tables[NEW_MEMBER_RECORDS_TABLE].filter("member = 'zeta'"), "record_id"
    ) == [(2,), (3,)]


def test_batch_load_and_member_stream_assign_consistent_keys(
    spark, tmp_path, warehouse
):
    def load_races(*races):
        folder = write_tables(
            tmp_path / races[0],
            hr_staging=make_staging_rows(
                *(make_record(race_desc=race) for race in races)
            ),
        )
        dim_attribute_merge(spark, folder, warehouse.folder.uri)

    inbox = tmp_path / "inbox"
    write_rows(
        inbox / "1.parquet", SNAPSHOTS, [make_delivery(1, MARCH, 7, race_desc="Zeta")]
    )
    query = start_member_watch(
        watch_deliveries(spark, inbox), warehouse, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        load_races("Alpha", "ZETA")
        write_rows(
            inbox / "_2.parquet",
            SNAPSHOTS,
            [make_delivery(2, JUNE, 7, race_desc="alpha"), make_delivery(3, JUNE, 8)],
        )
        (inbox / "_2.parquet").rename(inbox / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    tables = warehouse.read()
    assert rows(tables["dim_race"]) == [(1, "ZETA"), (2, "Alpha")]
    reserved_keys = rows(
        tables[NEW_MEMBERS].filter("dimension = 'race'"), "member_id", "member"
    )
    assert reserved_keys == [(1, "zeta"), (2, "alpha"), (3, "group a")]


def test_replay_assigns_sequential_keys_to_new_members(spark, folder):
    new_members = stream_new_members(spark, folder).toArrow()
    assert_results_equal(
        new_members.drop(["member_id"]),
        run_sql(folder, build_statement(stream_new_members, "unknown_descriptions")),
    )
    last_keys = dict(
        rows(
            run_sql(
                folder,
                with_ctes("SELECT dimension, max(member_id) FROM members GROUP BY ALL"),
            )
        )
    )
    for dimension, key in rows(new_members, "dimension", "member_id"):
        assert key == last_keys.get(dimension, 0) + 1
        last_keys[dimension] = key


def test_correction_retracts_superseded_record_from_headcount(
    spark, tmp_path, warehouse, feed
):
    warehouse.start_from(
        open_tables(
            spark, write_tables(tmp_path / "stored", dim_department=[(3, "Sales")])
        )
    )
    first_batch = [
        make_delivery(2, MARCH, 7, department_desc="sales"),
        make_delivery(3, JUNE, 7, department_desc="Sales", salary="9"),
    ]
    correction = make_delivery(4, MARCH, "07", salary="5")
    stale_record = make_delivery(1, MARCH, 7, salary="1")
    tables = feed(start_live_headcount, first_batch, [correction, stale_record])
    assert rows(tables[HEADCOUNT_TABLE]) == [
        (MARCH, None, 1, 1, 5.0),
        (JUNE, 3, 1, 1, 9.0),
    ]


def test_correcting_extreme_salary_preserves_total_precision(feed):
    first_batch = [
        make_delivery(1, MARCH, 7, salary="0,01"),
        make_delivery(2, MARCH, 8, salary="1e300"),
    ]
    tables = feed(
        start_live_headcount,
        first_batch,
        [first_batch[0], make_delivery(3, MARCH, 8, termination_date="1/1/2024")],
    )
    assert rows(tables[HEADCOUNT_TABLE]) == [(MARCH, None, 2, 1, 0.01)]


def test_quality_windows_include_late_records(feed):
    first_batch = [
        make_delivery(1, MARCH, 7, datetime(2024, 4, 1, 6)),
        make_delivery(2, MARCH, " ", datetime(2024, 4, 8, 5, 59)),
    ]
    tables = feed(
        start_quality_monitor,
        first_batch,
        [make_delivery(3, MARCH, "x", datetime(2024, 4, 1, 11, 59))],
    )
    assert rows(tables[QUALITY_TABLE]) == [
        (date(2024, 4, 1), 6, 2, 1, 0, 0, 1),
        (date(2024, 4, 8), 0, 1, 0, 1, 1, 8),
    ]


def test_quality_monitor_limits_state_partitions_without_changing_session_config(
    spark, tmp_path, warehouse
):
    write_rows(
        tmp_path / "inbox" / "1.parquet", SNAPSHOTS, [make_delivery(1, MARCH, 7)]
    )
    with settings(spark, {SHUFFLE_PARTITIONS_SETTING: "5000"}):
        with mock.patch.object(spark.conf, "set", side_effect=AssertionError):
            query = start_quality_monitor(
                watch_deliveries(spark, tmp_path / "inbox"), warehouse
            )
        assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == "5000"
        query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].numShufflePartitions
        == QUALITY_STATE_PARTITIONS
    )


def test_one_alert_per_employee_from_the_earliest_record(feed):
    dismissal_fields = {"termination_date": "10/01/2015", "situation_id": "4"}
    first_batch = [
        make_delivery(2, JUNE, 7, **dismissal_fields),
        make_delivery(3, MARCH, 8, **dismissal_fields),
    ]
    tables = feed(
        start_bad_hire_alerts,
        first_batch,
        [make_delivery(1, MARCH, 7, **dismissal_fields), make_delivery(4, MARCH, 8)],
    )
    assert rows(tables[ALERTS_TABLE], "emp_id", "record_id") == [(7, 1), (8, 3)]


@pytest.mark.parametrize("files", [1, 3])
def test_replay_splits_all_rows_across_micro_batches(spark, tmp_path, warehouse, files):
    for file_index in range(files):
        deliveries = [
            make_delivery(record_id, MARCH, 7)
            for record_id in range(file_index, 24, files)
        ]
        write_rows(
            tmp_path / "hr_snapshots.parquet" / f"{file_index}.parquet",
            SNAPSHOTS,
            deliveries,
        )
    batch_sizes = []
    replay = replay_deliveries(spark, str(tmp_path))
    await_stream(
        start_stream(
            replay,
            warehouse,
            "sizes",
            lambda _, batch_df, __: batch_sizes.append(batch_df.count()),
        ),
        warehouse,
    )
    assert batch_sizes == [8, 8, 8]
