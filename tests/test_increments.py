"""Tests for micro-batch reads, writes and part compaction."""

from datetime import datetime

import pyarrow.dataset
import pytest

from crewmart.operators.key_filter import FILTER_WORDS_SETTING, KeyBloomFilter
from crewmart.streaming.increments import (
    COMPACTION_SIZE_RATIO,
    append,
    append_deduplicated,
    upsert,
)
from tests.support import (
    LARGE_DATA_SETTINGS,
    make_df,
    get_physical_plan,
    rows,
    settings,
    count_shuffled_rows,
    written_frames,
)

RECORDS_SCHEMA = "record_id bigint, received_at timestamp_ntz"


@pytest.mark.parametrize(("words", "most"), [(1 << 16, 1010), (4, 50_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, words, most):
    with settings(spark, {FILTER_WORDS_SETTING: str(words)}):
        bloom_filter = KeyBloomFilter(spark.range(0, 50_000, 50), "id")
    matches = rows(
        bloom_filter.keep(spark.range(50_000).selectExpr("int(nullif(id, 1)) AS id"))
    )
    assert (
        {(key,) for key in range(0, 50_000, 50)} <= set(matches)
        and len(matches) <= most
        and (None,) not in matches
    )


def test_sparse_upserts_do_not_rewrite_large_table(spark, tmp_path, warehouse):
    def upsert_batch(batch_id, employees_df, version):
        batch_df = employees_df.selectExpr(
            "id * 9973 AS emp_id", f"{version} AS version", "sha1(string(id)) AS name"
        )
        return warehouse.update(
            lambda draft: upsert(
                draft, "t", f"s-{batch_id}", batch_df, ["emp_id"], ["version"]
            )
        )[0]

    upsert_batch(0, spark.range(100_000), 1)
    upsert_batch(1, spark.range(0, 100_000, 10_000), 3)
    tables = upsert_batch(2, spark.range(0, 100_000, 5_000), 2)
    assert (
        pyarrow.dataset.dataset(tmp_path / "warehouse" / "tables" / "t").count_rows()
        == 100_000 + 10 + 10
    )
    assert rows(tables["t"].groupBy("version").count()) == [
        (1, 99_980),
        (2, 10),
        (3, 10),
    ]


def test_compaction_limits_part_count_and_keeps_only_current_rows(spark, warehouse):
    draft = warehouse.draft()
    for batch_id in range(7):
        batch_df = make_df(
            spark,
            "emp_id bigint, version int",
            [(batch_id % 3, batch_id), (None, batch_id)],
        ).coalesce(1)
        upsert(draft, "current", f"s-{batch_id}", batch_df, ["emp_id"], ["version"])
        append(draft, "log", f"s-{batch_id}", batch_df)
        assert (
            max(len(draft.parts(table)) for table in ("current", "log"))
            <= COMPACTION_SIZE_RATIO + 2
        )
    assert rows(draft["current"]) == [(None, 6), (0, 6), (1, 4), (2, 5)]
    assert rows(draft["log"], "version") == [
        (batch_id,) for batch_id in range(7) for _ in range(2)
    ]


def test_late_duplicate_reads_only_its_date_partition(spark, warehouse):
    records = [(month, datetime(2024, month, 1)) for month in range(1, 13)] + [
        (13, None)
    ]
    draft = warehouse.draft()
    append_deduplicated(
        draft, "t", "s-0", make_df(spark, RECORDS_SCHEMA, records), ["record_id"]
    )
    other_parts = {
        part: path
        for part, path in draft.parts("t").items()
        if not part.startswith(("20240101", "undated"))
    }
    draft.parts("t").update(dict.fromkeys(other_parts, "reading/this/would/fail"))

    new_records = [
        (0, datetime(2020, 1, 1)),
        (14, datetime(2024, 1, 1, 23)),
        (15, datetime(2025, 1, 1)),
    ]
    append_deduplicated(
        draft,
        "t",
        "s-1",
        make_df(
            spark, RECORDS_SCHEMA, [records[0], records[-1], *new_records, *new_records]
        ),
        ["record_id"],
    )
    draft.parts("t").update(other_parts)
    assert len(other_parts) == 11 and rows(draft["t"]) == sorted(records + new_records)


def test_shuffles_full_rows_only_for_duplicates_and_outlier_dates(spark, warehouse):
    def make_batch(start, end, step=1):
        received_at_expr = "make_timestamp_ntz(2024, 1, if(id % 100 = 7, 20, 1 + id % 3), 0, 0, 0) AS received_at"
        return spark.range(start, end, step).selectExpr(
            "id AS record_id", received_at_expr, "sha1(string(id)) AS payload"
        )

    draft = warehouse.draft()
    with written_frames() as written_dfs:
        append_deduplicated(
            draft,
            "t",
            "s-0",
            make_batch(0, 5_000).union(make_batch(0, 5_000, 100)),
            ["record_id"],
        )
        append_deduplicated(draft, "t", "s-1", make_batch(4_900, 10_000), ["record_id"])
    assert rows(draft["t"]) == rows(make_batch(0, 10_000))
    assert 100 <= count_shuffled_rows(written_dfs, "payload") < 250


@pytest.mark.usefixtures("either_size")
def test_batch_replay_is_idempotent_across_many_date_partitions(spark, warehouse):
    records = [
        (record_id, datetime(1950 + record_id % 40, 1, 1)) for record_id in range(80)
    ]
    draft = warehouse.draft()
    for batch_id, batch in enumerate([records[:60] * 2, [], records, records]):
        append_deduplicated(
            draft,
            "t",
            f"s-{batch_id}",
            make_df(spark, RECORDS_SCHEMA, batch),
            ["record_id"],
        )
    assert rows(draft["t"]) == records and len(draft.parts("t")) == 40 + 20


def test_upsert_shuffles_each_incoming_row_once(spark, warehouse):
    def make_batch(start, end, version_expr):
        return spark.range(start, end).selectExpr(
            "id", f"{version_expr} AS version", f"'from {start}' AS payload"
        )

    draft = warehouse.draft()
    upsert(draft, "t", "s-0", make_batch(0, 600, "1L"), ["id"], ["version"])
    with written_frames() as written_dfs, settings(spark, LARGE_DATA_SETTINGS):
        upserted_df, _ = upsert(
            draft, "t", "s-1", make_batch(300, 900, "id % 3"), ["id"], ["version"]
        )
        assert [
            get_physical_plan(df).count("Exchange hashpartitioning")
            for df in written_dfs
        ] == [1]
    assert rows(upserted_df, "id") == [
        (key,) for key in range(300, 900) if key >= 600 or key % 3 == 2
    ]
    assert rows(draft["t"].groupBy("payload").count()) == [
        ("from 0", 500),
        ("from 300", 400),
    ]
