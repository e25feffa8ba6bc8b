"""Tests for reading and restoring extract files, using synthetic lines."""

import gzip
import random

import pytest

from crewmart.model import ERROR_LOG, FIELDS, STAGING
from crewmart.plans.staging import stage_files
from crewmart.plans.star_load import load_files
from crewmart.plans.strict_load import load_files_strictly
from crewmart.sources.encodings import REPLACEMENT_CHAR, get_code_page
from crewmart.sources.extract_files import (
    IncompleteExtractError,
    MaterializedLines,
    add_line_numbers,
    restore_files,
    scan_extract,
    scan_lines,
)
from tests.support import make_df, make_record, rows, settings, write_extract

LINES_SCHEMA = "file_name string, line_no bigint, line string"


def read(spark, folder, encoding="utf-8"):
    return rows(
        add_line_numbers(scan_lines(spark.read, folder, encoding)),
        "file_name",
        "line_no",
        "line",
    )


@pytest.mark.usefixtures("either_size")
def test_split_files_drop_only_header_and_preserve_line_numbers(spark, tmp_path):
    rng = random.Random(1)
    files = {
        name: ["é" * rng.choice([0, 0, 5, 80, 900]) for _ in range(150)]
        for name in ("a.txt", "b +%20.txt")
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert (
            scan_lines(spark.read, tmp_path).select("split_start").distinct().count()
            > 10
        )
        materialized = MaterializedLines(scan_lines(spark.read, tmp_path))
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines[1:], 2)
    ]
    assert (
        rows(materialized.locate(materialized.body()), "file_name", "line_no", "line")
        == expected
    )


def test_reads_compressed_file_without_trailing_newline(spark, tmp_path):
    (tmp_path / "a.txt.gz").write_bytes(gzip.compress(b"first\n\nbad \xff byte"))
    assert [line for *_, line in read(spark, tmp_path)] == [
        "first",
        "",
        f"bad {REPLACEMENT_CHAR} byte",
    ]


@pytest.mark.parametrize(("volume_lines", "files"), [(1000, 2), (40, 4)])
def test_restored_files_round_trip(spark, tmp_path, volume_lines, files):
    lines = [
        ("a=b: é%.txt", line_no, f'"{line_no}"\t\\ \r' * (line_no % 3))
        for line_no in range(1, 101)
    ] + [("b", 1, "")]
    shuffled_df = make_df(
        spark, LINES_SCHEMA, random.Random(2).sample(lines, len(lines))
    )
    folder = restore_files(
        shuffled_df, tmp_path / "restored", volume_lines=volume_lines
    )
    assert len(list(tmp_path.rglob("part-*.txt"))) == files
    assert read(spark, folder) == lines


@pytest.mark.parametrize("volume_lines", [1, 2, 3, 1000])
def test_restore_preserves_leading_bom_in_every_volume(spark, volume_lines):
    lines = [
        ("a", 1, "head"),
        ("a", 2, "\ufeff7"),
        ("a", 3, "\ufeff8"),
        ("a", 4, ""),
        ("a", 5, "\ufeff"),
    ]
    materialized = MaterializedLines(
        scan_lines(
            spark.read,
            restore_files(
                make_df(spark, LINES_SCHEMA, lines), volume_lines=volume_lines
            ),
        )
    )
    assert (
        rows(
            materialized.locate(materialized.with_headers()),
            "file_name",
            "line_no",
            "line",
        )
        == lines
    )
    assert (
        rows(materialized.locate(materialized.body()), "file_name", "line_no", "line")
        == lines[1:]
    )


@pytest.mark.parametrize("loader", [load_files, load_files_strictly, stage_files])
@pytest.mark.parametrize(
    "hidden", ["_b.txt", ".b.txt", "deep/_late/b.txt", "b.txt._COPYING_"]
)
def test_rejects_hidden_data_files(spark, tmp_path, warehouse, loader, hidden):
    write_extract(tmp_path / "in" / hidden, [make_record(2)])
    with pytest.raises(IncompleteExtractError, match="hidden name"):
        loader(
            spark,
            write_extract(tmp_path / "in" / "a.txt", [make_record(1)]),
            warehouse.folder.uri,
        )
    assert warehouse.read().release == 0


@pytest.mark.parametrize("loader", [load_files, load_files_strictly, stage_files])
def test_ignores_marker_files_and_requires_a_data_file(
    spark, tmp_path, warehouse, loader
):
    input_dir = write_extract(tmp_path / "in" / "_SUCCESS", [])
    (tmp_path / "in" / ".keep").touch()
    with pytest.raises(IncompleteExtractError, match="no data file"):
        loader(spark, input_dir, warehouse.folder.uri)
    assert warehouse.read().release == 0
    assert (
        scan_extract(
            spark, write_extract(tmp_path / "in" / "a.txt", [make_record(1)])
        ).count()
        == 2
    )


def test_restore_handles_duplicate_and_missing_headers(spark):
    archived_df = make_df(
        spark,
        LINES_SCHEMA,
        [("a", 1, "head"), ("a", 1, "head"), ("a", 2, "x"), ("b", 2, "y")],
    )
    assert read(spark, restore_files(archived_df)) == [
        ("a", 1, "head"),
        ("a", 2, "x"),
        ("b", 2, "y"),
    ]


@pytest.mark.parametrize("encoding", ["windows-1252", "cp850", "latin-1"])
def test_code_pages_match_python_codecs(spark, tmp_path, encoding):
    text = (
        get_code_page(encoding)[32:].replace(REPLACEMENT_CHAR, "") + "Ж\U0001f642\x81€"
    )
    folder = restore_files(
        make_df(spark, LINES_SCHEMA, [("a", 1, text), ("a", 2, "plain")]),
        tmp_path / "out",
        encoding,
    )
    expected = text.encode(encoding, "replace")
    assert [path.read_bytes() for path in tmp_path.rglob("part-*.txt")] == [
        expected + b"\nplain\n"
    ]
    assert read(spark, folder, encoding) == [
        ("a", 1, expected.decode(encoding)),
        ("a", 2, "plain"),
    ]


@pytest.mark.parametrize("encoding", ["utf-16", "shift_jis", "cp037"])
def test_rejects_unsupported_encodings(encoding):
    with pytest.raises(ValueError, match="single-byte"):
        get_code_page(encoding)


def test_staging_overwrites_previous_table_and_error_log(spark, tmp_path):
    warehouse_path = str(tmp_path / "warehouse")
    first = stage_files(
        spark,
        write_extract(tmp_path / "old" / "a.txt", [make_record(1), "", "cut\toff"]),
        warehouse_path,
    )
    assert rows(first[ERROR_LOG], "file_name", "line_no", "line") == [
        ("a.txt", 3, ""),
        ("a.txt", 4, "cut\toff"),
    ]

    accented_record = make_record(
        2, employee_name="Søren Émile\xa0€", termination_reason="café"
    )
    input_dir = write_extract(
        tmp_path / "new" / "b.txt", [accented_record], "windows-1252", "\r\n"
    )
    second = stage_files(spark, input_dir, warehouse_path, "windows-1252")
    assert rows(second[STAGING], *FIELDS) == [tuple(accented_record.values())]
    assert rows(second[ERROR_LOG]) == []
