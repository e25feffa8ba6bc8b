"""Current headcount reports by age, demographics and hourly shift coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, rtrim, upper

from crewmart.functions.derived import is_employed, with_age
from crewmart.functions.shares import share_of_group_total
from crewmart.functions.text import parse_time
from crewmart.model import DEPARTMENT, FACT, REPORTING_DAY, SHIFT
from crewmart.plans.members import with_descriptions
from crewmart.sources.warehouse import open_tables


def headcount_by_age_group(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Count active employees by department and age group, with each group's share of the department."""
    tables = open_tables(spark, folder)
    active_employees = with_age(tables[FACT].filter(is_employed()), as_of)
    headcounts = active_employees.groupBy("department_id", "age_group").agg(
        count("*").alias("headcount")
    )
    return with_descriptions(headcounts, tables, [DEPARTMENT]).select(
        "department_id",
        "age_group",
        "department_desc",
        "headcount",
        share_of_group_total("headcount", "department_id").alias("share"),
    )


def workforce_diversity_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count active employees by every combination of department, sex, race and citizenship.

    ``rolled_up`` is a bitmask of the rolled-up columns (8, 4, 2, 1 in the order above), which
    distinguishes a subtotal from an unknown sex.
    """
    cube_cols = ["department_id", "sex", "race_id", "citizenship_id"]
    active_employees = (
        open_tables(spark, folder)[FACT]
        .filter(is_employed())
        .withColumn("sex", upper(rtrim("sex")))
    )
    # Pre-aggregate at the finest grain because the cube expands each input row into 16.
    base_counts = active_employees.groupBy(*cube_cols).count()
    cube = base_counts.cube(*cube_cols).agg(
        expr("int(grouping_id()) AS rolled_up"), expr("sum(count) AS headcount")
    )
    return cube.select(
        "rolled_up",
        *cube_cols,
        "headcount",
        share_of_group_total("headcount", "rolled_up").alias("share"),
    )


def shift_cover_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Count employees on shift per department at the start of each hour of the day.

    A shift whose end time is before its start time spans midnight. A shift without valid, distinct start
    and end times covers no hours, and its employees are counted as ``unscheduled``.
    """
    tables = open_tables(spark, folder)
    shifts = tables[SHIFT.table].select(
        "shift_id",
        parse_time(col("shift_start_time")).alias("starts"),
        parse_time(col("shift_end_time")).alias("ends"),
    )
    shift_headcounts = (
        tables[FACT].filter(is_employed()).groupBy("department_id", "shift_id").count()
    )
    shift_hours = (
        shift_headcounts.join(shifts.filter("starts <> ends"), "shift_id", "left")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day")
        .selectExpr("*", "format_string('%02d:00:00', hour_of_day) AS moment")
    )
    is_on_shift = "if(starts < ends, moment >= starts AND moment < ends, moment >= starts OR moment < ends)"
    return shift_hours.groupBy("department_id", "hour_of_day").agg(
        expr(f"sum(if({is_on_shift}, count, 0)) AS on_shift"),
        expr("sum(if(starts IS NULL, count, 0)) AS unscheduled"),
    )
