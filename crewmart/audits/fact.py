"""Audits that check the fact table for plausibility and reconcile it with the staged extract."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    struct,
    when,
)

from crewmart.functions.derived import (
    AGE_BANDS,
    has_salary,
    is_employed,
    is_real_date,
    whole_years,
)
from crewmart.functions.records import (
    CONVERTED_FIELDS,
    normalize_columns,
    is_valid_record,
    value,
    with_parsed_values,
)
from crewmart.functions.text import fold
from crewmart.model import (
    DEPARTMENT,
    FACT,
    FIELDS,
    FIRED_SITUATION_ID,
    LOOKUP_DIMENSIONS,
    PLACEHOLDER_DATE,
    POSITION,
    SITUATION,
    STAGING,
)
from crewmart.operators.joins import lookup, union_all
from crewmart.plans.members import (
    MEMBER_SURROGATE_KEY,
    unpivot_foreign_keys,
    read_stored_members,
    with_descriptions,
    with_normalized_descriptions,
)
from crewmart.sources.warehouse import open_tables

MIN_AGE = AGE_BANDS[0].low

# Fields loaded into the fact table, directly or through a foreign key, in file order.
LOADED_FIELDS = tuple(
    name
    for name in FIELDS
    if name not in ("emp_id", POSITION.key, SITUATION.description)
)


def fact_plausibility_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find employees whose rows pass every constraint but distort computed columns and reports.

    Returns one row per employee and issue. A check that evaluates to null is not reported.
    """
    tables = open_tables(spark, folder)
    positions_df = tables[POSITION.table].selectExpr(
        "position_id", "department_id AS position_department_id"
    )
    has_hire_date, has_birth_date, has_termination_date = map(
        is_real_date, ("hire_date", "birth_date", "termination_date")
    )
    issue_conditions = {
        "left_before_hire": has_hire_date
        & has_termination_date
        & expr("termination_date < hire_date"),
        "hired_under_15": has_hire_date
        & has_birth_date
        & (whole_years("birth_date", "hire_date") < MIN_AGE),
        "placeholder_date": lit(PLACEHOLDER_DATE).isin(
            col("birth_date"), col("hire_date")
        ),
        "fired_but_employed": is_employed()
        & (col("situation_id") == FIRED_SITUATION_ID),
        "salary_not_positive": expr("salary <= 0"),
        "department_differs": expr("department_id <> position_department_id"),
    }
    issue_col = explode(
        array(
            *(when(condition, issue) for issue, condition in issue_conditions.items())
        )
    )
    issues_df = lookup(tables[FACT], positions_df, ["position_id"]).select(
        "emp_id", issue_col.alias("issue")
    )
    return (
        issues_df.filter("issue IS NOT NULL")
        .groupBy("emp_id", "issue")
        .agg(count("*").alias("row_count"))
    )


def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """List employees whose foreign keys reference a missing dimension member, so they can be corrected."""
    tables = open_tables(spark, folder)
    member_keys_df = read_stored_members(tables).select(*MEMBER_SURROGATE_KEY)
    orphans_df = lookup(
        unpivot_foreign_keys(tables[FACT], keep=["emp_id"]),
        member_keys_df,
        MEMBER_SURROGATE_KEY,
        "anti",
    )
    return orphans_df.groupBy("emp_id", *MEMBER_SURROGATE_KEY).agg(
        count("*").alias("row_count")
    )


def fact_delete_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Count the fact rows a load would delete per department, to catch a truncated extract before loading.

    A row is absent only if no staged row, valid or not, has its employee id. ``absent_employed`` counts absent
    rows for active employees and should be near zero.
    """
    tables = open_tables(spark, folder)
    staged_ids_df = (
        tables[STAGING]
        .select(value("emp_id"))
        .distinct()
        .withColumn("listed", lit(True))
    )
    # Pre-aggregate by employee so that a heavily duplicated id does not skew the join.
    stored_counts_df = (
        tables[FACT]
        .groupBy("emp_id", "department_id", is_employed().alias("employed"))
        .count()
    )
    totals_df = (
        stored_counts_df.join(staged_ids_df, "emp_id", "left")
        .groupBy("department_id")
        .agg(
            expr("sum(count) AS stored_rows"),
            expr("sum(if(listed, 0, count)) AS absent_rows"),
            expr("sum(if(listed IS NULL AND employed, count, 0)) AS absent_employed"),
        )
    )
    return with_descriptions(totals_df, tables, [DEPARTMENT]).selectExpr(
        "department_id",
        "department_desc",
        *totals_df.columns[1:],
        "absent_rows / stored_rows AS absent_share",
    )


def load_control_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts, headcount and payroll per department between the extract and the fact table.

    Duplicate and invalid rows are included. Departments are matched on normalized description, and
    rows without one form a null group, so the totals on each side cover the whole source table.
    """
    tables = open_tables(spark, folder)

    def build_agg_exprs(side: str) -> list[Column]:
        return [
            count("*").alias(f"{side}_rows"),
            count_if(is_employed()).alias(f"{side}_employed"),
            F.sum(when(is_employed() & has_salary(), col("salary"))).alias(
                f"{side}_payroll"
            ),
        ]

    parsed_df = with_parsed_values(tables[STAGING]).select(
        *normalize_columns("department_desc"),
        expr("salary_value AS salary"),
        expr("termination_date_value AS termination_date"),
        is_valid_record().alias("sound"),
    )
    staged_df = parsed_df.groupBy("department_desc").agg(
        *build_agg_exprs("staged"), expr("count_if(NOT sound) AS staged_unsound")
    )
    stored_df = tables[FACT].groupBy("department_id").agg(*build_agg_exprs("stored"))
    stored_df = with_normalized_descriptions(stored_df, tables, [DEPARTMENT])
    metric_cols = [
        f"{side}_{metric}"
        for metric in ("rows", "employed", "payroll")
        for side in ("staged", "stored")
    ]
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in (*metric_cols, "staged_unsound")
    ]
    return union_all([staged_df, stored_df]).groupBy("department_desc").agg(*sum_exprs)


def fact_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """List the employees whose values a load would change, with the changed fields.

    A load rewrites every employee, so its counts do not reflect actual changes. Ids duplicated on either side
    are excluded. Descriptions are compared after normalization, other fields exactly. Comparisons are null-safe.
    """
    tables = open_tables(spark, folder)
    description_cols = {dimension.description for dimension in LOOKUP_DIMENSIONS}

    def build_comparison_col(name: str) -> Column:
        if name in description_cols:
            return fold(name).alias(name)
        return (
            expr(f"{name}_value AS {name}") if name in CONVERTED_FIELDS else value(name)
        )

    # Union and aggregate both sides so that partial aggregation collapses heavily duplicated ids before the shuffle.
    new_df = with_parsed_values(tables[STAGING]).select(
        when(is_valid_record(), col("emp_id_value")).alias("emp_id"),
        struct(*map(build_comparison_col, LOADED_FIELDS)).alias("new"),
    )
    old_df = tables[FACT].selectExpr(
        "emp_id", "struct(* EXCEPT (emp_id, retention_days)) AS old"
    )
    matched_df = (
        union_all([old_df, new_df])
        .groupBy("emp_id")
        .agg(
            *(
                expr(f"if(count({side}) = 1, first({side}, true), NULL) AS {side}")
                for side in ("old", "new")
            )
        )
        .filter("old IS NOT NULL AND new IS NOT NULL")
    )
    changed_fields_sql = ", ".join(
        f"if({name} <=> new.{name}, NULL, '{name}')" for name in LOADED_FIELDS
    )
    return (
        with_normalized_descriptions(
            matched_df.select("emp_id", "old.*", "new"), tables, LOOKUP_DIMENSIONS
        )
        .selectExpr(
            "emp_id",
            f"concat_ws(',', {changed_fields_sql}) AS changed_fields",
            "size(split(changed_fields, ',')) AS changed_count",
            "salary AS old_salary",
            "new.salary AS new_salary",
        )
        .filter("changed_fields <> ''")
    )
