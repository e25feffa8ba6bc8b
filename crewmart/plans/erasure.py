"""Erase former employees' personal data after the retention period, preserving headcount and pay history."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    regexp_extract,
    when,
)

from crewmart.functions.derived import is_real_date
from crewmart.functions.records import split_lines, value
from crewmart.model import FACT, FIELDS, FILE_LINES, SNAPSHOTS, STAGING
from crewmart.operators.joins import lookup, union_all
from crewmart.session import run_concurrently
from crewmart.sources.scratch import materialize
from crewmart.sources.warehouse import Draft, Tables, Warehouse, open_tables

PERSONAL_FIELDS = ("employee_name", "birth_date", "termination_reason")
PERSONAL_TABLES = (FACT, STAGING, SNAPSHOTS, FILE_LINES)

# Seven years before the reporting date.
ERASURE_CUTOFF = date(2018, 6, 30)


def get_employees_to_erase(fact_df: DataFrame, cutoff: date) -> DataFrame:
    """Return the IDs of employees whose fact rows all have a termination date before ``cutoff``."""
    terminated_before_cutoff = (
        is_real_date("termination_date") & (col("termination_date") < cutoff)
    ).eqNullSafe(True)
    by_employee = fact_df.filter("emp_id > 0").groupBy(col("emp_id").alias("number"))
    return by_employee.agg(bool_and(terminated_before_cutoff).alias("due")).filter(
        "due"
    )


def erase_personal_data(
    draft: Draft, source: Tables, erasure_ids_df: DataFrame
) -> None:
    """Rewrite the fact table and retained extracts, clearing personal fields for employees in ``erasure_ids_df``."""

    def write_redacted_table(table: str) -> None:
        df = lookup(
            _read_with_employee_number(source, table), erasure_ids_df, ["number"]
        )
        if table == FILE_LINES:
            fields = (
                lit("") if name in PERSONAL_FIELDS else coalesce(name, lit(""))
                for name in FIELDS
            )
            redacted_line = concat(
                concat_ws("\t", *fields), regexp_extract("original", r"\r\z", 0)
            )
            redacted_cols = {
                "line": when(col("due"), redacted_line).otherwise(col("original"))
            }
        else:
            redacted_cols = {
                name: when(isnull("due"), col(name)) for name in PERSONAL_FIELDS
            }
        draft.replace(
            table, df.withColumns(redacted_cols).select(*source[table].columns)
        )

    run_concurrently(
        draft.spark,
        *(
            partial(write_redacted_table, table)
            for table in PERSONAL_TABLES
            if table in source
        ),
    )


def leaver_data_erasure(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    cutoff: date = ERASURE_CUTOFF,
) -> DataFrame:
    """Erase the names, birth dates and termination reasons of employees who left before ``cutoff``.

    Publishes the redacted fact table and retained extracts, and returns counts of ``erased`` and remaining
    values per table and field. Malformed lines and rows without a valid employee ID are counted as
    ``untraceable`` and left unchanged. Other tables, such as the quarantine, are not modified, and files
    from earlier releases still contain the data until they are deleted.
    """
    source = open_tables(spark, folder)
    erasure_ids_df = materialize(get_employees_to_erase(source[FACT], cutoff), "due")
    redacted_tables, _ = Warehouse(spark, warehouse).update(
        lambda draft: erase_personal_data(draft, source, erasure_ids_df)
    )

    def summarize_erasure(table: str) -> DataFrame:
        non_null_flags = [
            expr(f"kind = 'record' AND {name} IS NOT NULL AS {name}")
            for name in PERSONAL_FIELDS
        ]
        before_df, after_df = (
            _read_with_employee_number(tables, table).select(
                "number", "kind", *non_null_flags
            )
            for tables in (source, redacted_tables)
        )
        combined_df = union_all(
            [
                lookup(before_df, erasure_ids_df, ["number"]),
                after_df.withColumn("written", lit(True)),
            ]
        )
        field_count_exprs = (
            f"'{name}', count_if(due AND {name}), count_if(written AND {name})"
            for name in PERSONAL_FIELDS
        )
        return combined_df.selectExpr(
            f"'{table}' AS table_name",
            "count_if(written AND kind = 'record') AS row_count",
            "count(due) AS due_rows",
            "count_if(written AND kind <> 'header' AND coalesce(number, 0) <= 0) AS untraceable",
            f"stack({len(PERSONAL_FIELDS)}, {', '.join(field_count_exprs)}) AS (field_name, erased, filled_after)",
        )

    summary_df = union_all(
        summarize_erasure(table) for table in PERSONAL_TABLES if table in source
    )
    return summary_df.select(
        "table_name",
        "field_name",
        "row_count",
        "due_rows",
        "erased",
        "filled_after",
        "untraceable",
    )


def _read_with_employee_number(tables: Tables, table: str) -> DataFrame:
    """Read a table, splitting raw lines into fields, and add the row ``kind`` and each record's employee ``number``."""
    df, row_kind = tables[table], lit("record")
    if table == FILE_LINES:
        df = split_lines(df.withColumn("original", col("line")))
        row_kind = expr(
            "CASE WHEN line_no = 1 THEN 'header' WHEN defect IS NULL THEN 'record' ELSE 'malformed' END"
        )
    employee_id = col("emp_id") if table == FACT else value("emp_id")
    return df.withColumns(
        {"kind": row_kind, "number": when(row_kind == "record", employee_id)}
    )
