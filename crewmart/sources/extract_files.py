"""Read extract files as numbered lines and restore files from those lines.

Spark's CSV source drops empty lines and does not expose line numbers, but the error log needs
both. File splits are therefore read in parallel as plain text and numbered without a shuffle.
"""

import re

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    row_number,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from crewmart.operators.joins import lookup
from crewmart.sources.encodings import decode_line, encode_line
from crewmart.sources.filesystem import Folder
from crewmart.sources.scratch import materialize, scratch_path

# Restored files longer than this are split into chunks, each written by its own task.
LINES_PER_CHUNK = 500_000
CHUNK_PATH_PATTERN = r"/file_name=([^/]+)/first_line=([0-9]+)/[^/]+\z"

SPLIT_KEY = ["file_path", "split_start"]

# Spark skips files and folders with these names, unless they look like partition directories.
HIDDEN_FILES_GLOB = "{[_.]*,*._COPYING_}"
IGNORABLE_PATH_PATTERN = r"/(_SUCCESS|_spark_metadata|\.[^/]*\.crc|_[^/]*=[^/]*)\Z"


class IncompleteExtractError(FileNotFoundError):
    """Raised when an extract cannot be read in full. Loading it would delete the missing employees."""


def scan_extract(
    spark: SparkSession, folder: str, encoding: str = "utf-8", allow_empty: bool = False
) -> DataFrame:
    """Read an extract folder with ``scan_lines``, validating that it can be read in full.

    Raises ``IncompleteExtractError`` if Spark would skip hidden data other than checksums and commit
    markers, or if the extract has no lines and ``allow_empty`` is not set.
    """
    extract_folder = Folder(spark, folder)
    glob_prefix = ""
    while any(extract_folder.matches(f"{glob_prefix}*")):
        for path in extract_folder.matches(glob_prefix + HIDDEN_FILES_GLOB):
            if not re.search(IGNORABLE_PATH_PATTERN, path) and extract_folder.size(
                path
            ):
                raise IncompleteExtractError(
                    f"{path} has a hidden name and would be skipped: rename or remove it"
                )
        glob_prefix += "*/"
    lines = scan_lines(spark.read, folder, encoding)
    if not allow_empty and lines.isEmpty():
        raise IncompleteExtractError(
            f"{extract_folder.uri} is empty: it has no data file"
        )
    return lines


def scan_lines(
    reader: DataFrameReader | DataStreamReader, folder: str, encoding: str = "utf-8"
) -> DataFrame:
    """Recursively read all lines under a folder, including empty ones, with their file path and split offset."""
    return reader.text(str(folder), lineSep="\n", recursiveFileLookup=True).select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split_start"),
        decode_line(col("value"), encoding).alias("line"),
    )


class MaterializedLines:
    """Scanned lines, materialized so that the text is read and parsed only once.

    Each line in ``rows`` has a ``row_id``. IDs are consecutive within a split, so one offset per split
    converts them to line numbers.
    """

    def __init__(self, scanned_lines: DataFrame):
        """Materialize the output of ``scan_lines``. It may have extra columns, but no moved or dropped rows."""
        self.rows = materialize(
            scanned_lines.withColumn("row_id", monotonically_increasing_id()), "lines"
        )
        splits = self.rows.groupBy(*SPLIT_KEY).agg(
            F.min("row_id").alias("first_id"), count("*").alias("lines")
        )
        line_offset = F.sum("lines").over(
            Window.partitionBy("file_path").orderBy("split_start")
        ) - col("lines")
        file_name, first_line = _parse_file_path(col("file_path"))
        split_metadata = splits.withColumns(
            {
                "file_name": file_name,
                "first_line": first_line + line_offset - (first_line != 1).cast("int"),
                "opens_with": when(
                    line_offset == 0,
                    when(first_line == 1, "header").otherwise("filler"),
                ),
            }
        )
        self._splits = materialize(split_metadata.drop("lines"), "splits")

    def body(self) -> DataFrame:
        """Return all rows except the first line of each file."""
        return self._without_first_rows("opens_with IS NOT NULL")

    def with_headers(self) -> DataFrame:
        """Return all rows, including headers, except the filler line that starts each continuation chunk."""
        return self._without_first_rows("opens_with = 'filler'")

    def locate(self, df: DataFrame) -> DataFrame:
        """Add ``file_name`` and ``line_no`` to any subset of ``self.rows``."""
        numbered = lookup(df, self._splits, SPLIT_KEY).selectExpr(
            "*", "first_line + row_id - first_id AS line_no"
        )
        return numbered.drop("first_line", "first_id", "opens_with", *SPLIT_KEY)

    def _without_first_rows(self, split_filter: str) -> DataFrame:
        """Drop the first row of each matching split. The anti join uses only one ID per file."""
        return lookup(
            self.rows,
            self._splits.filter(split_filter).selectExpr("first_id AS row_id"),
            ["row_id"],
            "anti",
        )


def add_line_numbers(scanned_lines: DataFrame) -> DataFrame:
    """Add ``row_id``, ``file_name`` and ``line_no`` to the scanned lines, including headers."""
    materialized = MaterializedLines(scanned_lines)
    return materialized.locate(materialized.with_headers())


def restore_files(
    lines: DataFrame,
    folder: str | None = None,
    encoding: str = "utf-8",
    volume_lines: int = LINES_PER_CHUNK,
) -> str:
    """Write archived lines (``file_name``, ``line_no``, ``line``) as text files into a new folder.

    Files are written under ``file_name=<name>/first_line=<n>/``, from which ``add_line_numbers`` recovers
    the original name and line numbers. Returns the output folder, which defaults to a scratch path.
    """
    folder = str(folder or scratch_path(lines.sparkSession, "extract"))
    chunk_window = Window.partitionBy(
        "file_name", floor((col("line_no") - 1) / volume_lines)
    ).orderBy("line_no")
    chunked = lines.withColumns(
        {
            "first_line": first("line_no").over(chunk_window),
            "place": row_number().over(chunk_window),
        }
    )
    # Deduplicate headers that were archived more than once: an extra copy would be read as a record.
    deduplicated = chunked.filter("line_no <> 1 OR place = 1").sortWithinPartitions(
        "file_name", "first_line", "place"
    )
    # Readers strip a leading U+FEFF (BOM) from a file, so start continuation chunks with an empty filler line.
    padded = deduplicated.withColumn(
        "line",
        expr(r"if(place = 1 AND first_line <> 1, concat_ws('', '\n', line), line)"),
    )
    encoded = padded.select(
        "file_name", "first_line", encode_line(col("line"), encoding)
    )
    encoded.write.option("maxRecordsPerFile", 0).partitionBy(
        "file_name", "first_line"
    ).text(folder, lineSep="\n")
    return folder


def _parse_file_path(path: Column) -> tuple[Column, Column]:
    """Parse the extract file name and starting line number from a path."""
    is_restored = path.rlike(CHUNK_PATH_PATTERN)
    name = when(is_restored, _unescape(regexp_extract(path, CHUNK_PATH_PATTERN, 1)))
    first_line = when(
        is_restored, regexp_extract(path, CHUNK_PATH_PATTERN, 2).cast("bigint")
    )
    return _unescape(
        name.otherwise(substring_index(path, "/", -1))
    ), first_line.otherwise(1)


def _unescape(segment: Column) -> Column:
    """Percent-decode a path segment. Unlike in form encoding, a plus sign is not a space."""
    return url_decode(replace(segment, lit("+"), lit("%2B")))
