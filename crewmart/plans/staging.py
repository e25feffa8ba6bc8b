"""Staging: parse tab-separated files into string-typed records and route malformed lines to the error log."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, struct, to_json, xxhash64

from crewmart.functions.records import (
    VALIDATION_RULES,
    validate_records,
    split_lines,
    with_first_error,
)
from crewmart.model import (
    DIMENSIONS,
    ERROR_LOG,
    FIELDS,
    FILE_LINES,
    MAX_MALFORMED_LINES,
    SITUATION,
    STAGING,
)
from crewmart.session import run_concurrently
from crewmart.sources.extract_files import (
    MaterializedLines,
    add_line_numbers,
    restore_files,
    scan_extract,
)
from crewmart.sources.scratch import materialize, scratch_scope
from crewmart.sources.warehouse import Tables, Warehouse, open_tables

MALFORMED = "malformed"


def _with_null_file_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "string(NULL) AS file_name", "bigint(NULL) AS line_no")


@dataclass(frozen=True)
class Extract:
    """A batch of records, validated and materialized in storage private to the current run.

    ``rows`` has a ``row_id``, the 18 fields and the columns added by ``validate_records``. Malformed lines
    keep their raw text in ``line``. ``locate`` adds ``file_name`` and ``line_no`` to rows on demand.
    Reloading an extract under the same ``name`` overwrites its quarantine rows.
    """

    name: str
    rows: DataFrame
    locate: Callable[[DataFrame], DataFrame] = _with_null_file_columns

    @property
    def records(self) -> DataFrame:
        return self.rows.filter(f"reason IS DISTINCT FROM '{MALFORMED}'")

    @property
    def error_log(self) -> DataFrame:
        return get_malformed_lines(
            self.locate(self.rows.filter(f"reason = '{MALFORMED}'"))
        )

    @property
    def without_status_codes(self) -> DataFrame:
        """The rows, revalidated to require the status description instead of the status code."""
        rules = {
            error_type: dict(conditions)
            for error_type, conditions in VALIDATION_RULES.items()
        }
        del rules["missing"][SITUATION.key], rules["unreadable"][SITUATION.key]
        rules["missing"][SITUATION.description] = f"{SITUATION.description} IS NULL"
        records = with_first_error(self.records.drop("reason", "field_name"), rules)
        return records.unionByName(self.rows.filter(f"reason = '{MALFORMED}'"))

    def member_fingerprint(self) -> str:
        """Return the record count and an order-independent hash of the records' dimension fields."""
        row_hash = xxhash64(
            to_json(struct(*(dim.description for dim in DIMENSIONS), SITUATION.key))
        )
        count, hash_sum = self.records.agg(
            F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
        ).first()
        return f"{count}:{hash_sum}"

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        folder: str,
        name: str | None = None,
        encoding: str = "utf-8",
        allow_empty: bool = False,
    ) -> "Extract":
        """Stage all files under a folder, reading, splitting and converting them in a single pass."""
        lines = MaterializedLines(
            _check_lines(scan_extract(spark, folder, encoding, allow_empty))
        )
        return cls(name or str(folder), lines.body(), lines.locate)

    @classmethod
    def from_lines(cls, lines: DataFrame, name: str) -> "Extract":
        """Stage archived lines that already have ``line_id``, ``file_name`` and ``line_no`` columns."""
        validated = _check_lines(
            drop_headers(lines).withColumnRenamed("line_id", "row_id")
        )
        return cls(name, materialize(validated, "extract"), locate=lambda rows: rows)

    @classmethod
    def from_records(cls, records: DataFrame, name: str) -> "Extract":
        """Stage rows that are already split into the 18 string fields and have a ``row_id``."""
        return cls(name, materialize(validate_records(records), "extract"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Split lines into fields, keeping the raw text only for malformed lines."""
    return split_lines(lines).withColumn("line", expr("if(defect IS NULL, NULL, line)"))


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of each file, regardless of its content."""
    return lines.filter("line_no <> 1")


def get_staged_records(parsed: DataFrame) -> DataFrame:
    """Return the staging rows: well-formed lines as 18 string fields, with their source location."""
    return parsed.filter("defect IS NULL").select(
        "row_id", "file_name", "line_no", *FIELDS
    )


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the error log rows: malformed lines with their source location and error reason."""
    # Malformed lines are usually rare, so rebalance to avoid writing one small file per input split.
    malformed = parsed.filter("defect IS NOT NULL").hint("rebalance", "row_id")
    return malformed.selectExpr(
        "row_id AS line_id",
        "file_name",
        "line_no",
        "field_count",
        "defect AS reason",
        "line",
    )


@contextmanager
def archived_files(tables: Tables) -> Iterator[str]:
    """Yield a temporary folder containing the archived extract as text files.

    An empty archive produces no files, so callers must allow an empty folder.
    """
    with scratch_scope(tables.spark):
        yield restore_files(tables[FILE_LINES])


def stage_files(
    spark: SparkSession,
    files: str,
    warehouse: str | None = None,
    encoding: str = "utf-8",
    allow_empty: bool = False,
) -> Tables:
    """Overwrite a warehouse's staging table and error log with the contents of a folder of files."""
    with scratch_scope(spark):
        parsed = drop_headers(
            add_line_numbers(
                parse_lines(scan_extract(spark, files, encoding, allow_empty))
            )
        )
        tables, _ = Warehouse(spark, warehouse).update(
            lambda draft: run_concurrently(
                spark,
                lambda: draft.replace(STAGING, get_staged_records(parsed)),
                lambda: draft.replace(ERROR_LOG, get_malformed_lines(parsed)),
            )
        )
    return tables


def stage_employee_files(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Restore the archived extract as files, stage them and return each record with its file name.

    Records are not cast, trimmed or deduplicated. The error log is overwritten with the malformed
    lines, excluding headers.
    """
    with archived_files(open_tables(spark, folder)) as files:
        return stage_files(spark, files, warehouse, allow_empty=True)[STAGING].select(
            "file_name", *FIELDS
        )


def stage_bad_lines(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    max_malformed: int = MAX_MALFORMED_LINES,
) -> DataFrame:
    """Write and return the archived extract's error log: lines that do not parse as 18-field records.

    ``over_limit`` indicates whether their count exceeds ``max_malformed``, the strict load threshold.
    """
    lines = drop_headers(open_tables(spark, folder)[FILE_LINES]).withColumnRenamed(
        "line_id", "row_id"
    )
    error_log = Warehouse(spark, warehouse).replace(
        ERROR_LOG, get_malformed_lines(split_lines(lines))
    )
    return error_log.withColumn("over_limit", lit(error_log.count() > max_malformed))


def _check_lines(lines: DataFrame) -> DataFrame:
    return validate_records(parse_lines(lines)).withColumns(
        {
            "reason": expr(f"if(defect IS NULL, reason, '{MALFORMED}')"),
            "field_name": expr("if(defect IS NULL, field_name, NULL)"),
        }
    )
