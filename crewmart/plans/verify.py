"""Validate the written tables against the star schema's declared constraints before publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from crewmart.functions.derived import map_values
from crewmart.model import DEPARTMENT, DIMENSIONS, FACT, FIELDS, POSITION
from crewmart.operators.constraints import (
    check_foreign_key,
    check_primary_key,
    check_unique,
    check_width,
)
from crewmart.operators.joins import union_all
from crewmart.plans.dimensions import RowCounts
from crewmart.plans.members import (
    MEMBER_SURROGATE_KEY,
    unpivot_foreign_keys,
    read_stored_members,
)
from crewmart.plans.staging import MALFORMED, Extract
from crewmart.sources.frames import create_literal_df
from crewmart.sources.warehouse import LAST_KEYS, Tables, open_tables

FACT_TEXT_COLUMNS = ("employee_name", "sex", "termination_reason")
CONSTRAINT_COUNT_COLUMNS = ("violations", "checked_rows")

# All star schema constraints, as (table, column, rule) tuples.
CONSTRAINTS = (
    *((dim.table, dim.key, "primary_key") for dim in DIMENSIONS),
    *(
        (dim.table, dim.description, rule)
        for dim in DIMENSIONS
        for rule in ("unique", "width")
    ),
    (POSITION.table, DEPARTMENT.key, "foreign_key"),
    (FACT, "emp_id", "unique"),
    *((FACT, dim.key, "foreign_key") for dim in DIMENSIONS),
    *((FACT, name, "width") for name in FACT_TEXT_COLUMNS),
)


class ConstraintError(ValueError):
    """Raised when a load would violate a constraint or limit. The load is not published."""


class MalformedExtractError(ConstraintError):
    """Raised when an extract has no records or too many malformed lines, e.g. due to a wrong export format."""

    def __init__(self, records: int, malformed: int, limit: int):
        super().__init__(
            f"{records} records and {malformed} malformed lines; at least 1 and at most {limit} will do"
        )
        self.records, self.malformed = records, malformed


def count_violations(tables: Tables) -> DataFrame:
    """Return one row per constraint, with its ``violations`` and the table's ``checked_rows``."""
    fact = tables[FACT]
    members = read_stored_members(tables)
    by_dimension = ["dimension"]
    widths = map_values(col("dimension"), {dim.name: dim.width for dim in DIMENSIONS})
    descriptions = members.withColumn("width", widths)
    department_keys = unpivot_foreign_keys(
        tables.or_empty(POSITION.table), [DEPARTMENT]
    )
    stack_args = ", ".join(
        f"'{name}', {name}, {FIELDS[name].width}" for name in FACT_TEXT_COLUMNS
    )
    fact_texts = fact.selectExpr(
        f"stack({len(FACT_TEXT_COLUMNS)}, {stack_args}) AS (name, text, width)"
    )

    # Each check is (result, rule, SQL expression for the table name, SQL expression for the column name).
    table_expr = "'dim_' || dimension"
    key_expr = "dimension || '_id'"
    description_expr = "dimension || '_desc'"
    checks = [
        (
            check_primary_key(members, by_dimension, "member_id"),
            "primary_key",
            table_expr,
            key_expr,
        ),
        (
            check_unique(members, by_dimension, "member"),
            "unique",
            table_expr,
            description_expr,
        ),
        (
            check_width(descriptions, by_dimension, "member_desc", "width"),
            "width",
            table_expr,
            description_expr,
        ),
        (
            check_foreign_key(
                department_keys, by_dimension, members, MEMBER_SURROGATE_KEY
            ),
            "foreign_key",
            repr(POSITION.table),
            key_expr,
        ),
        (
            check_foreign_key(
                unpivot_foreign_keys(fact), by_dimension, members, MEMBER_SURROGATE_KEY
            ),
            "foreign_key",
            repr(FACT),
            key_expr,
        ),
        (check_unique(fact, [], "emp_id"), "unique", repr(FACT), "'emp_id'"),
        (
            check_width(fact_texts, ["name"], "text", "width"),
            "width",
            repr(FACT),
            "name",
        ),
    ]
    results = [
        result.selectExpr(
            f"{table} AS table_name",
            f"{column} AS column_name",
            f"'{rule}' AS rule",
            *CONSTRAINT_COUNT_COLUMNS,
        )
        for result, rule, table, column in checks
    ]
    # Union in the declared constraints so that constraints on empty tables also get a row.
    declared = create_literal_df(
        tables.spark,
        CONSTRAINTS,
        dict.fromkeys(["table_name", "column_name", "rule"], "string"),
    )
    totals = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in CONSTRAINT_COUNT_COLUMNS
    ]
    return union_all([*results, declared]).groupBy(*declared.columns).agg(*totals)


def require_constraints(tables: Tables) -> None:
    """Raise ``ConstraintError`` if a constraint is violated.

    Existing members with the same normalized description are allowed: they keep their keys until repaired.
    """
    violations_df = count_violations(tables).filter(
        f"violations > 0 AND (rule <> 'unique' OR table_name = '{FACT}')"
    )
    if violations := sorted(violations_df.collect()):
        details = (
            f"{row.table_name}.{row.column_name} {row.rule}: {row.violations} rows"
            for row in violations
        )
        raise ConstraintError("; ".join(details))


def require_keys_within_limit(tables: Tables, limit: int) -> None:
    """Raise ``ConstraintError`` if a dimension has allocated a surrogate key above ``limit``."""
    if exhausted := sorted(
        name for name, key in tables.state[LAST_KEYS].items() if key > limit
    ):
        raise ConstraintError(
            f"keys above {limit} are needed for: {', '.join(exhausted)}"
        )


def require_well_formed(extract: Extract, limit: int) -> None:
    """Raise ``MalformedExtractError`` unless an extract has records and at most ``limit`` malformed lines."""
    is_malformed = col("reason").eqNullSafe(MALFORMED)
    record_count, malformed_count = extract.rows.agg(
        count_if(~is_malformed), count_if(is_malformed)
    ).first()
    if not record_count or malformed_count > limit:
        raise MalformedExtractError(record_count, malformed_count, limit)


def require_deletes_within_limit(counts: RowCounts, max_share: float) -> None:
    """Raise ``ConstraintError`` if more than ``max_share`` of the existing employees would be deleted."""
    existing_count = counts.matched + counts.deleted
    if counts.deleted > max_share * existing_count:
        raise ConstraintError(
            f"{counts.deleted} of {existing_count} stored employees would be deleted"
        )


def star_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the star schema rows that violate each primary key, foreign key, uniqueness and width constraint.

    File storage does not enforce these constraints. Each one gets a row, so valid data produces zero
    counts rather than an empty result.
    """
    return count_violations(open_tables(spark, folder))
