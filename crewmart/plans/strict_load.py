"""All-or-nothing load: update the star schema only if the extract passes every data quality check."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr

from crewmart.functions.records import (
    VALIDATION_RULES,
    normalize_columns,
    has_validation_error,
)
from crewmart.model import ERROR_LOG, FILE_LINES, MAX_MALFORMED_LINES, PINNED_POSITIONS
from crewmart.operators.duplicates import find_duplicate_keys
from crewmart.plans.staging import MALFORMED, Extract, archived_files
from crewmart.plans.star_load import LoadRules, plan_situation_dimension, write_star
from crewmart.session import run_concurrently
from crewmart.sources.frames import create_literal_df
from crewmart.sources.scratch import scratch_scope
from crewmart.sources.warehouse import Draft, Tables, Warehouse, open_tables

CHECK_COLUMNS = {
    "check_name": "string",
    "violations": "bigint",
    "passed": "boolean",
    "published": "boolean",
}


class CheckResult(NamedTuple):
    """The result of one data quality check on an extract."""

    name: str
    violations: int
    passed: bool


def check_extract(
    tables: Tables, extract: Extract, max_malformed: int = MAX_MALFORMED_LINES
) -> list[CheckResult]:
    """Count the violations of each rule. Checks are independent, so a record can fail more than one."""
    records = extract.records
    is_malformed = col("reason").eqNullSafe(MALFORMED)
    error_counts_df = extract.rows.select(
        count_if(is_malformed).alias(MALFORMED),
        *(
            count_if(~is_malformed & has_validation_error(error_type)).alias(error_type)
            for error_type in VALIDATION_RULES
        ),
    )
    error_counts, duplicate_count, conflict_count, unknown_count = run_concurrently(
        tables.spark,
        error_counts_df.first,
        lambda: _sum_column(find_duplicate_keys(records, ["emp_id_value"]), "copies"),
        lambda: _sum_column(_find_conflicting_positions(records), "count"),
        lambda: _sum_column(
            _find_unknown_status_codes(
                records, plan_situation_dimension(tables, extract)
            ),
            "count",
        ),
    )
    counts = error_counts.asDict() | {
        "repeated_emp_id": duplicate_count,
        "position_conflict": conflict_count,
        "unknown_situation": unknown_count,
    }
    return [
        CheckResult(name, count, count <= (max_malformed if name == MALFORMED else 0))
        for name, count in counts.items()
    ]


def load_files_strictly(
    spark: SparkSession,
    files: str,
    warehouse: str | None,
    *,
    name: str | None = None,
    encoding: str = "utf-8",
    max_malformed: int = MAX_MALFORMED_LINES,
    key_limit: int | None = None,
    allow_empty: bool = False,
) -> list[CheckResult]:
    """Load a folder of employee files only if every check passes, and return the check results.

    The error log is overwritten either way. If a check fails, all other tables are left unchanged.
    """

    def validate_and_load(draft: Draft, extract: Extract) -> list[CheckResult]:
        results, _ = run_concurrently(
            spark,
            lambda: check_extract(draft, extract, max_malformed),
            lambda: draft.replace(ERROR_LOG, extract.error_log),
        )
        if all(check.passed for check in results):
            write_star(draft, extract, LoadRules(key_limit=key_limit))
        return results

    with scratch_scope(spark):
        staged = Extract.from_files(spark, files, name, encoding, allow_empty)
        _, checks = Warehouse(spark, warehouse).update(
            lambda draft: validate_and_load(draft, staged)
        )
    return checks


def star_load_strict(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Attempt a strict load of the archived extract's files into the existing star schema and report each check.

    ``published`` is the same in all seven rows and indicates whether the star schema was updated.
    """
    source = open_tables(spark, folder)
    target = Warehouse(spark, warehouse).start_from(source)
    with archived_files(source) as files:
        checks = load_files_strictly(
            spark, files, target.folder.uri, name=FILE_LINES, allow_empty=True
        )
    published = all(check.passed for check in checks)
    return create_literal_df(
        spark, [(*check, published) for check in checks], CHECK_COLUMNS
    )


def _find_conflicting_positions(records: DataFrame) -> DataFrame:
    """Return row counts for unpinned positions listed under multiple departments, detected by min < max."""
    pair_counts = records.groupBy(
        *normalize_columns("position_desc", "department_desc")
    ).count()
    by_position = pair_counts.filter(
        ~col("position_desc").isin(*PINNED_POSITIONS)
    ).groupBy("position_desc")
    position_stats = by_position.agg(
        expr("sum(count) AS count"),
        expr("min(department_desc) < max(department_desc) AS several"),
    )
    return position_stats.filter("several")


def _find_unknown_status_codes(records: DataFrame, situations: DataFrame) -> DataFrame:
    code_counts = records.groupBy(
        col("situation_id_value").alias("situation_id")
    ).count()
    return code_counts.filter("situation_id IS NOT NULL").join(
        situations, "situation_id", "anti"
    )


def _sum_column(df: DataFrame, name: str) -> int:
    return df.agg(F.sum(name)).first()[0] or 0
