"""Failure and recovery drills that run real extracts against a copy of the stored star schema."""

import uuid
from collections.abc import Callable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from crewmart.model import (
    FACT,
    FILE_LINES,
    LOAD_REPORT,
    LOOKUP_DIMENSIONS,
    STAGING,
    STAR_TABLES,
)
from crewmart.operators.joins import join_on, union_all
from crewmart.plans.members import (
    MEMBER_SURROGATE_KEY,
    read_stored_members,
    count_member_references,
)
from crewmart.plans.staging import Extract, archived_files
from crewmart.plans.star_load import (
    REQUIRE_DEPARTMENT_RULES,
    load_dimensions,
    load_star,
    write_star,
)
from crewmart.session import run_concurrently
from crewmart.sources.frames import create_literal_df
from crewmart.sources.scratch import scratch_scope
from crewmart.sources.warehouse import (
    Draft,
    StaleDraftError,
    Tables,
    Warehouse,
    open_tables,
)

COUNT_COLUMNS = ("table_name", "inserted", "matched", "deleted", "rows_after")


def star_load_rerun(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Load the staged extract twice and return both run reports to show that the load is idempotent.

    Returns one row per run and table. Counts are rows for dimensions and employee IDs for the fact table.
    """
    source = open_tables(spark, folder)
    target = Warehouse(spark, warehouse).start_from(source)

    def run_load(run_number: int, extract: Extract) -> DataFrame:
        run_id = uuid.uuid4().hex
        report_df = load_star(
            target, extract, run_id, REQUIRE_DEPARTMENT_RULES
        ).read_parts(LOAD_REPORT, [run_id])
        return report_df.select(lit(run_number).alias("run"), *COUNT_COLUMNS)

    with scratch_scope(spark):
        staged_extract = Extract.from_records(source[STAGING], STAGING)
        return union_all([run_load(1, staged_extract), run_load(2, staged_extract)])


def star_load_restart(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Interrupt a load between the dimension and fact steps, restart it and return the final members.

    Each member includes its previous key, its current key and the number of fact rows referencing it.
    """
    source = open_tables(spark, folder)
    target = Warehouse(spark, warehouse).start_from(source)
    run_id = uuid.uuid4().hex

    with scratch_scope(spark):
        interrupted_draft = target.draft(run_id)
        load_dimensions(
            interrupted_draft,
            Extract.from_records(source[STAGING], STAGING),
            REQUIRE_DEPARTMENT_RULES,
        )
        interrupted_draft.save()

    # The restart shares only the warehouse folder and run ID with the first attempt.
    with scratch_scope(spark):
        reopened_warehouse = Warehouse(spark, target.folder.uri)
        loaded_tables = load_star(
            reopened_warehouse,
            Extract.from_records(source[STAGING], STAGING),
            run_id,
            REQUIRE_DEPARTMENT_RULES,
        )

    previous_members_df = read_stored_members(
        target.read(interrupted_draft.release), LOOKUP_DIMENSIONS
    )
    return (
        read_stored_members(loaded_tables, LOOKUP_DIMENSIONS)
        .join(
            previous_members_df.selectExpr(
                *MEMBER_SURROGATE_KEY, "member_id AS stored_id"
            ),
            MEMBER_SURROGATE_KEY,
            "left",
        )
        .join(
            count_member_references(
                loaded_tables[FACT], "fact_rows", LOOKUP_DIMENSIONS
            ),
            MEMBER_SURROGATE_KEY,
            "left",
        )
        .selectExpr(
            "dimension",
            "member",
            "stored_id",
            "member_id",
            "coalesce(fact_rows, 0) AS fact_rows",
        )
    )


def star_load_rollback(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Load the staged extract, roll it back, load the archived extract and summarize each phase.

    Returns one row per phase and table. A row is new if its ID is not in the original table. The first
    and last new IDs show that keys from the rolled-back load are not reused.
    """
    source = open_tables(spark, folder)
    target = Warehouse(spark, warehouse).start_from(source)
    original_tables = target.read()
    with scratch_scope(spark):
        phases = {
            "bad": load_star(target, Extract.from_records(source[STAGING], STAGING))
        }
        phases["restored"] = Warehouse(spark, target.folder.uri).roll_back(
            original_tables.release
        )
        phases["reloaded"] = load_star(
            target, Extract.from_lines(source[FILE_LINES], FILE_LINES)
        )

    def count_by_id(tables: Tables) -> DataFrame:
        members_df = read_stored_members(tables).selectExpr(
            "'dim_' || dimension AS table_name", "member_id AS id"
        )
        return (
            members_df.union(tables[FACT].select(lit(FACT), "emp_id"))
            .groupBy("table_name", "id")
            .count()
        )

    counts_df = union_all(
        count_by_id(tables).withColumn("phase", lit(phase))
        for phase, tables in phases.items()
    )
    joined_df = join_on(
        counts_df,
        count_by_id(original_tables).toDF("table_name", "id", "old"),
        ["table_name", "id"],
        "left",
        null_safe=True,
    )
    phase_tables_df = create_literal_df(
        spark,
        list(product(phases, STAR_TABLES)),
        {"phase": "string", "table_name": "string"},
    )
    grouped = union_all([joined_df, phase_tables_df]).groupBy(*phase_tables_df.columns)
    return grouped.agg(
        expr("coalesce(sum(count), 0) AS row_count"),
        expr("coalesce(sum(count) FILTER (WHERE old IS NULL), 0) AS new_rows"),
        expr("min(id) FILTER (WHERE old IS NULL) AS first_new_id"),
        expr("max(id) FILTER (WHERE old IS NULL) AS last_new_id"),
    )


def star_load_overlapping_runs(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Load the staged extract and the newer archived files concurrently and return both run reports.

    Both runs start from the same release and use separate staging and output folders. The older extract
    is published first. The other run then detects its stale draft and retries the merge, so each release
    reflects exactly one extract and no key is assigned twice.
    """
    source = open_tables(spark, folder)
    target = Warehouse(spark, warehouse).start_from(source)

    def prepare_draft(stage_extract: Callable[[], Extract]) -> tuple[Draft, Extract]:
        draft, extract = target.draft(), stage_extract()
        write_star(draft, extract)
        return draft, extract

    def publish_with_retry(draft: Draft, extract: Extract) -> DataFrame:
        try:
            tables, retried = draft.publish(), False
        except StaleDraftError:
            tables, retried = load_star(target, extract, draft.run_id), True
        report_df = tables.read_parts(LOAD_REPORT, [draft.run_id])
        return report_df.select(
            "release", "extract", lit(retried).alias("merged_again"), *COUNT_COLUMNS
        )

    with archived_files(source) as files:
        runs = run_concurrently(
            spark,
            lambda: prepare_draft(
                lambda: Extract.from_records(source[STAGING], STAGING)
            ),
            lambda: prepare_draft(
                lambda: Extract.from_files(spark, files, FILE_LINES, allow_empty=True)
            ),
        )
        return union_all([publish_with_retry(*run) for run in runs])
