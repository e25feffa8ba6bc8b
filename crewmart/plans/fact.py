"""Convert validated records to typed fact rows and merge them into the fact table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, expr, isnull, lit, when

from crewmart.functions.derived import retention_days
from crewmart.functions.records import (
    CONVERTED_FIELDS,
    is_valid_record,
    concat_fields,
    value,
    with_parsed_values,
)
from crewmart.model import (
    FACT,
    FACT_COLUMNS,
    FIELDS,
    LOOKUP_DIMENSIONS,
    MERGE_LOG,
    QUARANTINE,
    SITUATION,
    STAGING,
)
from crewmart.operators.duplicates import find_duplicate_keys
from crewmart.operators.joins import lookup, sparse_lookup, union_all
from crewmart.operators.merge import INSERT, KEEP, UPDATE, merge_snapshot
from crewmart.plans.dimensions import RowCounts
from crewmart.plans.members import with_dimension_keys
from crewmart.plans.staging import Extract
from crewmart.session import run_concurrently
from crewmart.sources.scratch import scratch_scope
from crewmart.sources.warehouse import DEFAULT_PART, Draft, Warehouse, open_tables

HOLD = "HOLD"

# The part of the merged fact table that stores held rows and the extra duplicates of updated rows.
HELD_AND_COPIED = "held_and_copied"

QUARANTINE_COLUMNS = (
    "extract",
    "row_id",
    "file_name",
    "line_no",
    "reason",
    "field_name",
    "line",
)


def fact_rows(df: DataFrame, *keep: Column | str) -> DataFrame:
    """Select the fact columns from records processed by ``with_parsed_values`` and ``with_dimension_keys``."""
    source_columns = {name: f"{name}_value" for name in CONVERTED_FIELDS}
    source_columns |= {
        dimension.key: f"{dimension.name}_key" for dimension in LOOKUP_DIMENSIONS
    }
    columns = [
        (
            expr(f"{source_columns[name]} AS {name}")
            if name in source_columns
            else value(name)
        )
        for name in FACT_COLUMNS
        if name in source_columns or name in FIELDS
    ]
    return df.select(*keep, *columns).withColumn("retention_days", retention_days())


def reject_rows(df: DataFrame, reason: str, field_name: Column) -> DataFrame:
    """Set the rejection ``reason`` where ``field_name`` is not null, preserving any earlier rejection."""
    return df.withColumns(
        {
            "reason": coalesce("reason", when(field_name.isNotNull(), reason)),
            "field_name": when(isnull("reason"), field_name).otherwise(
                col("field_name")
            ),
        }
    )


def reject_duplicates(df: DataFrame) -> DataFrame:
    """Reject all otherwise valid records that share an employee ID, since the correct one cannot be determined."""
    flagged = sparse_lookup(
        df, find_duplicate_keys(filter_accepted(df), ["emp_id_value"]), "emp_id_value"
    )
    return reject_rows(
        flagged, "repeated_emp_id", expr("if(copies IS NULL, NULL, 'emp_id')")
    ).drop("copies")


def reject_unknown_situations(df: DataFrame, situations: DataFrame) -> DataFrame:
    """Reject records whose status code is not a key in the situation dimension."""
    codes = situations.selectExpr("situation_id AS situation_id_value", "true AS known")
    flagged = lookup(df, codes, ["situation_id_value"])
    return reject_rows(
        flagged, "unknown_situation", expr("if(known, NULL, 'situation_id')")
    ).drop("known")


def filter_accepted(df: DataFrame) -> DataFrame:
    """Return the rows that have no rejection reason."""
    return df.filter("reason IS NULL")


def quarantine(draft: Draft, extract: Extract, df: DataFrame) -> None:
    """Overwrite the extract's quarantine rows with the rejected rows and their source location, reason and text."""
    line = (
        coalesce("line", concat_fields()) if "line" in df.columns else concat_fields()
    )
    rejected = extract.locate(df.filter("reason IS NOT NULL"))
    rows = rejected.withColumns({"extract": lit(extract.name), "line": line}).select(
        *QUARANTINE_COLUMNS
    )
    draft.put(QUARANTINE, extract.name, rows.hint("rebalance", "row_id"))


def count_changes(before: DataFrame, after: DataFrame) -> RowCounts:
    """Count inserted, matched and deleted employee IDs, reading only the ``emp_id`` column."""
    tagged_ids = before.selectExpr("emp_id", "1 AS side").union(
        after.selectExpr("emp_id", "2 AS side")
    )
    employees = tagged_ids.groupBy("emp_id").agg(expr("bit_or(side) AS sides"))
    return RowCounts(
        *employees.selectExpr(
            "count_if(sides = 2)", "count_if(sides = 3)", "count_if(sides = 1)"
        ).first()
    )


def merge_fact(draft: Draft, extract: Extract) -> None:
    """Merge an extract into the fact table on employee ID, leaving the dimensions unchanged.

    An employee whose rows are all rejected is marked ``HOLD``: they are still in the extract, so their
    existing rows are retained. Accepted rows are written directly to the fact table. Merge actions are
    derived from employee IDs alone and recorded in the merge log with each employee's ``stored_rows``.
    """
    validated = reject_unknown_situations(
        reject_duplicates(extract.rows), draft.or_empty(SITUATION.table)
    )
    validated = reject_rows(
        with_dimension_keys(validated, draft, LOOKUP_DIMENSIONS),
        "unknown_member",
        _first_unmatched_description(),
    )
    existing = draft.or_empty(FACT).select(*FACT_COLUMNS)
    run_concurrently(
        draft.spark,
        lambda: draft.replace(FACT, fact_rows(filter_accepted(validated))),
        lambda: quarantine(draft, extract, validated),
    )

    # Aggregate both sides to one row per employee first, so heavily duplicated IDs cannot skew the join.
    written = draft[FACT]
    emp_ids = written.selectExpr("emp_id", "true AS written").union(
        extract.rows.selectExpr("emp_id_value", "false")
    )
    source_ids = emp_ids.groupBy("emp_id").agg(expr("bool_or(written) AS written"))
    existing_counts = existing.groupBy("emp_id").agg(count("*").alias("stored_rows"))
    merged = merge_snapshot(
        existing_counts,
        source_ids,
        ["emp_id"],
        update_when="written",
        source_is_unique=True,
    )
    actions = merged.filter("stored_rows IS NOT NULL OR written").replace(
        KEEP, HOLD, "action"
    )
    draft.replace(MERGE_LOG, actions.select("emp_id", "action", "stored_rows"))

    held_or_duplicated = draft[MERGE_LOG].filter(
        f"action = '{HOLD}' OR action = '{UPDATE}' AND stored_rows > 1"
    )
    held = sparse_lookup(
        existing, held_or_duplicated.filter(f"action = '{HOLD}'"), "emp_id", "inner"
    )
    duplicates = sparse_lookup(
        written, held_or_duplicated, "emp_id", "inner"
    ).selectExpr("*", "explode(sequence(2, stored_rows))")
    draft.put(
        FACT, HELD_AND_COPIED, union_all([held, duplicates]).select(*FACT_COLUMNS)
    )


def fact_employee_conform(spark: SparkSession, folder: str) -> DataFrame:
    """Convert each staged row to a typed fact row using seven dimension lookups and no shuffle.

    No rows are dropped: ``loadable`` indicates whether the row is valid and all its lookups match.
    """
    tables = open_tables(spark, folder)
    keyed = with_dimension_keys(
        with_parsed_values(tables[STAGING]), tables, LOOKUP_DIMENSIONS
    )
    is_loadable = is_valid_record() & _first_unmatched_description().isNull()
    return fact_rows(keyed, "row_id", is_loadable.alias("loadable")).select(
        "row_id", *FACT_COLUMNS, "loadable"
    )


def fact_employee_merge(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Merge the staged extract into the fact table and return the merge action for each employee.

    ``action`` is ``INSERT``, ``UPDATE``, ``DELETE`` or ``HOLD``. Inserts and updates include the values
    written. ``rows_after`` can exceed 1 because existing duplicates are each updated or held.
    """
    source = open_tables(spark, folder)
    with scratch_scope(spark):
        extract = Extract.from_records(source[STAGING], STAGING)
        merged, _ = (
            Warehouse(spark, warehouse)
            .start_from(source)
            .update(lambda draft: merge_fact(draft, extract))
        )
    rows_after = "CASE action WHEN 'INSERT' THEN 1 WHEN 'DELETE' THEN 0 ELSE stored_rows END AS rows_after"
    actions = merged[MERGE_LOG].selectExpr("emp_id", "action", rows_after)
    # Nearly all actions are single-row updates, so look up only inserts and multi-row updates.
    non_default_actions = actions.filter(
        f"action = '{INSERT}' OR action = '{UPDATE}' AND rows_after > 1"
    )
    written = sparse_lookup(
        merged.read_parts(FACT, [DEFAULT_PART]), non_default_actions, "emp_id"
    )
    deleted_or_held = actions.filter(f"action NOT IN ('{INSERT}', '{UPDATE}')")
    return union_all(
        [deleted_or_held, written.fillna({"action": UPDATE, "rows_after": 1})]
    )


def _first_unmatched_description() -> Column:
    cases = " ".join(
        f"WHEN {dim.name}_key IS NULL THEN '{dim.description}'"
        for dim in LOOKUP_DIMENSIONS
    )
    return expr(f"CASE {cases} END")
