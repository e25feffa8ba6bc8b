"""Views and a denormalized table that expose the star schema to reporting tools."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, year

from crewmart.functions.derived import with_computed_columns
from crewmart.functions.text import parse_time
from crewmart.model import (
    DEPARTMENT,
    DIMENSIONS,
    FACT,
    PLACEHOLDER_DATE,
    POSITION,
    REPORTING_DAY,
    SHIFT,
)
from crewmart.operators.joins import lookup
from crewmart.sources.warehouse import Tables, Warehouse, open_tables

REPORTING_TABLE = "employee_report"


def register_views(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> list[str]:
    """Register each table in a folder as a temporary view and return the view names.

    The fact view includes the four computed columns. By default, ages are as of the query date.
    Shift times are cast to ``TIME`` if that type is enabled in the session.
    """
    tables = open_tables(spark, folder)
    views = {name: tables[name] for name in tables.entries}
    if FACT in views:
        views[FACT] = with_computed_columns(views[FACT], as_of)
    if (
        SHIFT.table in views
        and spark.conf.get("spark.sql.timeType.enabled", "false") == "true"
    ):
        time_cols = {
            name: parse_time(col(name)).cast("time") for name, _ in SHIFT.attributes
        }
        views[SHIFT.table] = views[SHIFT.table].withColumns(time_cols)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def fact_employee_view(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Return each fact row's age, age group, retention group and bad-hiring flag, with their source columns.

    These are computed at read time, so ages never go stale. ``bad_hiring`` is also set for a dismissal
    whose termination date is still the placeholder.
    """
    fact = open_tables(spark, folder)[FACT]
    return with_computed_columns(
        fact.select(
            "emp_id", "birth_date", "termination_date", "situation_id", "retention_days"
        ),
        as_of,
    )


def flatten(tables: Tables) -> DataFrame:
    """Denormalize the fact table, adding dimension descriptions, attributes and the hire year to each row."""
    denormalized = tables[FACT]
    for dimension in DIMENSIONS:
        dimension_df = tables[dimension.table]
        if dimension == POSITION:
            dimension_df = dimension_df.withColumnRenamed(
                "department_id", "position_department_id"
            )
        denormalized = lookup(denormalized, dimension_df, [dimension.key])
    position_departments = tables[DEPARTMENT.table].toDF(
        "position_department_id", "position_department_desc"
    )
    return lookup(
        denormalized, position_departments, ["position_department_id"]
    ).select(
        "emp_id",
        "employee_name",
        "sex",
        "birth_date",
        "salary",
        "hire_date",
        "termination_date",
        "retention_days",
        *(dimension.description for dimension in DIMENSIONS),
        "shift_start_time",
        "shift_end_time",
        "position_department_desc",
        when(col("hire_date") != PLACEHOLDER_DATE, year("hire_date")).alias(
            "hire_year"
        ),
    )


def star_reporting_table(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Create or replace the denormalized reporting table, partitioned by hire year, and return it.

    Rows with a missing dimension member are kept with a null description. ``position_department_desc``
    is the position's department, which may differ from the employee's.
    """
    # Rebalance to write a few well-sized files per year and split skewed partitions.
    denormalized = flatten(open_tables(spark, folder)).hint("rebalance", "hire_year")
    return Warehouse(spark, warehouse).replace(
        REPORTING_TABLE, denormalized, partition_by=["hire_year"]
    )
