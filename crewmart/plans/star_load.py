"""Full load: refresh all eight dimensions and the fact table from one extract.

An extract is a full snapshot, so the fact table is overwritten with exactly its accepted records.
Only employee IDs are read from the previous fact table. Changes are not visible to readers until
every table has been written and validated.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crewmart.model import (
    ERROR_LOG,
    FACT,
    FACT_COLUMNS,
    FILE_LINES,
    LOAD_REPORT,
    LOOKUP_DIMENSIONS,
    MEMBER_LOG,
    QUARANTINE,
    SITUATION,
)
from crewmart.operators.joins import lookup, sparse_lookup
from crewmart.operators.merge import INSERT, UPDATE, get_post_merge_rows
from crewmart.plans.dimensions import RowCounts, plan_dimensions, write_dimensions
from crewmart.plans.fact import (
    filter_accepted,
    count_changes,
    fact_rows,
    quarantine,
    reject_duplicates,
    reject_unknown_situations,
)
from crewmart.plans.members import (
    to_dimension_table,
    with_normalized_descriptions,
    with_dimension_keys,
)
from crewmart.plans.staging import Extract, archived_files
from crewmart.plans.verify import (
    require_constraints,
    require_deletes_within_limit,
    require_keys_within_limit,
    require_well_formed,
)
from crewmart.session import run_concurrently
from crewmart.sources.frames import create_literal_df
from crewmart.sources.scratch import scratch_scope
from crewmart.sources.warehouse import Draft, Tables, Warehouse, open_tables

MEMBER_LOG_COLUMNS = {
    "extract": "string",
    "dimension": "string",
    "member": "string",
    "member_id": "bigint",
    "action": "string",
}
REPORT_COLUMNS = {
    "release": "int",
    "run_id": "string",
    "extract": "string",
    "table_name": "string",
    **dict.fromkeys(RowCounts._fields, "bigint"),
}


@dataclass(frozen=True)
class LoadRules:
    """Load options that vary by deployment.

    ``key_limit`` fails a load that needs a larger surrogate key, to protect consumers with 16-bit columns.
    ``max_deleted_share`` fails a load that deletes a larger fraction of employees, as a truncated extract would.
    ``max_malformed`` fails a load with more malformed lines or no records, and preserves its error log.
    ``keep_unplaced_positions`` retains an existing position that appears in the extract but never with a
    valid department, as long as its current department still exists.
    ``keep_null_members`` creates a member for null descriptions, which is replaced on every load.
    ``situation_by_description`` requires the situation description, uses it for the lookup and ignores the code.
    """

    key_limit: int | None = None
    max_deleted_share: float | None = None
    max_malformed: int | None = None
    keep_unplaced_positions: bool = True
    keep_null_members: bool = False
    situation_by_description: bool = False


DEFAULT_RULES = LoadRules()
REQUIRE_DEPARTMENT_RULES = LoadRules(keep_unplaced_positions=False)


def load_files(
    spark: SparkSession,
    files: str,
    warehouse: str | None,
    *,
    name: str | None = None,
    encoding: str = "utf-8",
    run_id: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
    allow_empty: bool = False,
) -> Tables:
    """Load a folder of tab-separated employee files into a warehouse folder, creating it if needed.

    The input folder is rejected if it has hidden data files, or if it has no data files and ``allow_empty`` is false.
    """
    target = Warehouse(spark, warehouse)
    if _has_published(target, run_id):
        return target.read()
    with scratch_scope(spark):
        return load_star(
            target,
            Extract.from_files(spark, files, name, encoding, allow_empty),
            run_id,
            rules,
        )


def load_star(
    warehouse: Warehouse,
    extract: Extract,
    run_id: str | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> Tables:
    """Load a staged extract and publish the result.

    A retry with the same ``run_id`` skips completed steps, provided the extract and rules are
    unchanged. If a concurrent load publishes first, the merge is rerun on top of that result.
    """
    if _has_published(warehouse, run_id):
        return warehouse.read()
    if rules.max_malformed is not None:
        warehouse.update(
            lambda draft: draft.put(ERROR_LOG, extract.name, extract.error_log)
        )
        require_well_formed(extract, rules.max_malformed)
    tables, _ = warehouse.update(
        lambda draft: write_star(draft, extract, rules), run_id
    )
    return tables


def write_star(
    draft: Draft, extract: Extract, rules: LoadRules = DEFAULT_RULES
) -> None:
    """Write and validate the nine tables and write the quarantine and load report, without publishing."""
    if draft.progress and draft.progress.get("basis") != _get_input_fingerprint(
        extract, rules
    ):
        draft.start_over()

    def merge_dimensions() -> None:
        if not draft.progress:
            load_dimensions(draft, extract, rules)
            draft.save()

    before = draft.or_empty(FACT)
    rows = (
        extract.without_status_codes if rules.situation_by_description else extract.rows
    )
    _, flagged = run_concurrently(
        draft.spark, merge_dimensions, lambda: reject_duplicates(rows)
    )
    validated = resolve_situations(flagged, draft, rules)
    run_concurrently(
        draft.spark,
        lambda: draft.replace(
            FACT,
            fact_rows(
                with_dimension_keys(
                    filter_accepted(validated), draft, LOOKUP_DIMENSIONS
                )
            ),
        ),
        lambda: quarantine(draft, extract, validated),
    )
    _, employee_counts = run_concurrently(
        draft.spark,
        lambda: require_constraints(draft),
        lambda: count_changes(before, draft[FACT]),
    )
    if rules.max_deleted_share is not None:
        require_deletes_within_limit(employee_counts, rules.max_deleted_share)
    _write_load_report(
        draft, extract, {**draft.progress["counts"], FACT: employee_counts}
    )


def load_dimensions(
    draft: Draft, extract: Extract, rules: LoadRules = DEFAULT_RULES
) -> None:
    """Run the first phase of a load: write the eight dimensions and log each member's merge action."""
    changes = plan_dimensions(
        draft,
        extract.records,
        keep_null=rules.keep_null_members,
        keep_unplaced=rules.keep_unplaced_positions,
    )
    member_log = changes.withColumn("extract", lit(extract.name)).select(
        *MEMBER_LOG_COLUMNS
    )
    fingerprint, counts, _ = run_concurrently(
        draft.spark,
        lambda: _get_input_fingerprint(extract, rules),
        lambda: write_dimensions(draft, changes),
        lambda: draft.put(MEMBER_LOG, f"{draft.run_id}/{extract.name}", member_log),
    )
    if rules.key_limit is not None:
        require_keys_within_limit(draft, rules.key_limit)
    draft.progress = {"basis": fingerprint, "counts": counts}


def resolve_situations(
    df: DataFrame, tables: Tables, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Resolve each record's situation against the refreshed dimension and reject unmatched records."""
    if rules.situation_by_description:
        df = with_dimension_keys(df, tables, [SITUATION]).withColumn(
            "situation_id_value", col("situation_key")
        )
    return reject_unknown_situations(df, tables[SITUATION.table])


def plan_situation_dimension(tables: Tables, extract: Extract) -> DataFrame:
    """Return the situation dimension as it would be after loading the extract."""
    return to_dimension_table(
        get_post_merge_rows(plan_dimensions(tables, extract.records, [SITUATION])),
        SITUATION,
    )


def denormalize_fact(tables: Tables) -> DataFrame:
    """Return the fact table with each lookup dimension's key replaced by its normalized description."""
    description_by_key = {
        dimension.key: dimension.description for dimension in LOOKUP_DIMENSIONS
    }
    enriched = with_normalized_descriptions(tables[FACT], tables, LOOKUP_DIMENSIONS)
    return enriched.select(
        *(description_by_key.get(name, name) for name in FACT_COLUMNS)
    )


def star_load_initial(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Build a new star schema from the archived extract's files and return the denormalized fact table.

    Each lookup dimension's key is replaced by its member's normalized description.
    """
    with archived_files(open_tables(spark, folder)) as files:
        loaded = load_files(spark, files, warehouse, name=FILE_LINES, allow_empty=True)
    return denormalize_fact(loaded)


def star_load_refresh(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the star schema from the archived extract's files and return the denormalized fact table.

    ``action`` is ``UPDATE`` for existing employees and ``INSERT`` for new ones.
    """
    return _get_denormalized_changes(
        *_refresh_star(spark, folder, warehouse, DEFAULT_RULES)
    )


def star_load_by_description(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the star schema, looking up situations by description so invalid codes cause no rejections.

    Returns the denormalized fact table. ``stored_situation_id`` is null where the situation is a new member.
    """
    before, after = _refresh_star(
        spark, folder, warehouse, LoadRules(situation_by_description=True)
    )
    fact = _get_denormalized_changes(before, after)
    existing_ids = before.or_empty(SITUATION.table).selectExpr(
        "situation_id", "situation_id AS stored_situation_id"
    )
    enriched = lookup(
        with_normalized_descriptions(fact, after, [SITUATION]),
        existing_ids.distinct(),
        [SITUATION.key],
    )
    insert_at = fact.columns.index(SITUATION.key) + 1
    return enriched.select(
        *fact.columns[:insert_at],
        "stored_situation_id",
        SITUATION.description,
        *fact.columns[insert_at:],
    )


def star_load_quarantine(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine and return the archived lines that a default load rejects, so they can be fixed upstream.

    ``reason`` is the first match among ``malformed``, ``missing``, ``too_wide``, ``unreadable``,
    ``repeated_emp_id`` and ``unknown_situation``. The fact and dimension tables are not modified.
    """
    source = open_tables(spark, folder)
    with scratch_scope(spark):
        extract = Extract.from_lines(source[FILE_LINES], FILE_LINES)
        validated = reject_unknown_situations(
            reject_duplicates(extract.rows), plan_situation_dimension(source, extract)
        )
        tables, _ = Warehouse(spark, warehouse).update(
            lambda draft: quarantine(draft, extract, validated)
        )
    rejected = tables.read_parts(QUARANTINE, [extract.name])
    return rejected.selectExpr(
        "row_id AS line_id", "file_name", "line_no", "reason", "field_name"
    )


def _refresh_star(
    spark: SparkSession, folder: str, warehouse: str | None, rules: LoadRules
) -> tuple[Tables, Tables]:
    """Refresh the star schema from the archived extract's files and return the tables before and after."""
    source = open_tables(spark, folder)
    target = Warehouse(spark, warehouse).start_from(source)
    with archived_files(source) as files:
        loaded = load_files(
            spark,
            files,
            target.folder.uri,
            name=FILE_LINES,
            rules=rules,
            allow_empty=True,
        )
    return target.read(loaded.release - 1), loaded


def _get_denormalized_changes(before: Tables, after: Tables) -> DataFrame:
    """Return the denormalized fact table with each row's ``action``, looking up only new employee IDs."""
    existing_ids = before.or_empty(FACT).select("emp_id").distinct()
    inserts = (
        after[FACT]
        .select("emp_id")
        .join(existing_ids, "emp_id", "anti")
        .withColumn("action", lit(INSERT))
    )
    fact = denormalize_fact(after)
    return (
        sparse_lookup(fact, inserts, "emp_id")
        .fillna({"action": UPDATE})
        .select("emp_id", "action", *fact.columns[1:])
    )


def _get_input_fingerprint(extract: Extract, rules: LoadRules) -> str:
    """Return a fingerprint of the dimension inputs. Saved dimensions are reused only if it matches."""
    return f"{extract.name} {extract.member_fingerprint()} {rules}"


def _has_published(warehouse: Warehouse, run_id: str | None) -> bool:
    return run_id is not None and run_id in warehouse.read().parts(LOAD_REPORT)


def _write_load_report(
    draft: Draft, extract: Extract, counts: dict[str, RowCounts]
) -> None:
    rows = [
        (draft.release + 1, draft.run_id, extract.name, table, *row_counts)
        for table, row_counts in counts.items()
    ]
    report = create_literal_df(draft.spark, rows, REPORT_COLUMNS).selectExpr(
        "*", "inserted + matched AS rows_after"
    )
    draft.put(LOAD_REPORT, draft.run_id, report.coalesce(1))
