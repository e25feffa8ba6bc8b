"""Compensation reports for the current workforce."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from crewmart.functions.shares import share_of_group_total
from crewmart.functions.text import fold
from crewmart.model import FACT, POSITION
from crewmart.operators.joins import lookup
from crewmart.operators.quantiles import (
    low_median,
    quantile,
    add_cumulative_counts,
    value_counts,
)
from crewmart.plans.members import with_descriptions
from crewmart.reports.populations import on_payroll
from crewmart.sources.warehouse import open_tables


def salary_bands_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact salary range, quartiles and mean per position, for setting pay bands.

    Only active employees with a positive salary are included. Quartiles are interpolated and outliers
    are not removed.
    """
    tables = open_tables(spark, folder)
    cumulative_counts = add_cumulative_counts(
        value_counts(on_payroll(tables[FACT]), ["position_id"], "salary"),
        ["position_id"],
    )
    bands = cumulative_counts.groupBy("position_id").agg(
        expr("sum(row_count) AS headcount"),
        expr("min(value) AS min_salary"),
        quantile(0.25).alias("p25"),
        quantile(0.5).alias("p50"),
        quantile(0.75).alias("p75"),
        expr("max(value) AS max_salary"),
        expr("sum(value * row_count) / sum(row_count) AS mean_salary"),
    )
    return with_descriptions(bands, tables, [POSITION]).select(
        "position_id", "position_desc", *bands.columns[1:]
    )


def salary_outliers(
    spark: SparkSession, folder: str, deviations: float = 5, min_headcount: int = 10
) -> DataFrame:
    """Return salaries more than ``deviations`` median absolute deviations (MAD) from their position's median.

    Medians are robust to the outliers themselves, such as a salary with a missing decimal comma.
    """
    position_key = ["position_id"]
    paid_employees = on_payroll(open_tables(spark, folder)[FACT]).select(
        "emp_id", "position_id", "salary"
    )
    salary_counts = value_counts(paid_employees, position_key, "salary")
    medians = (
        add_cumulative_counts(salary_counts, position_key)
        .groupBy(*position_key)
        .agg(low_median().alias("median_salary"))
    )

    # Derive the deviations from the salary counts to avoid another scan of the fact table.
    group_cols = [*position_key, "median_salary"]
    abs_deviation = expr("abs(value - median_salary)")
    deviation_counts = value_counts(
        lookup(salary_counts, medians, position_key),
        group_cols,
        abs_deviation,
        weight="row_count",
    )
    grouped_deviations = (
        add_cumulative_counts(deviation_counts, position_key)
        .filter(col("total") >= min_headcount)
        .groupBy(*group_cols)
    )
    position_stats = grouped_deviations.agg(
        low_median().alias("median_deviation")
    ).filter("median_deviation > 0")
    return (
        lookup(paid_employees, position_stats, position_key, "inner")
        .filter(
            expr("abs(salary - median_salary)") > deviations * col("median_deviation")
        )
        .selectExpr(
            *paid_employees.columns,
            "median_salary",
            "median_deviation",
            "salary / median_salary AS ratio"
        )
    )


def pay_gap_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Compare women's and men's mean salaries per department, both overall and adjusted for position.

    ``adjusted_ratio`` is the headcount-weighted mean ratio across positions held by both sexes.
    """
    paid_employees = (
        on_payroll(open_tables(spark, folder)[FACT])
        .withColumn("sex", fold("sex"))
        .filter("sex IN ('f', 'm')")
    )
    position_totals = paid_employees.groupBy("department_id", "position_id").agg(
        expr("count_if(sex = 'f') AS women"),
        expr("count_if(sex = 'm') AS men"),
        expr("sum(salary) FILTER (WHERE sex = 'f') AS women_pay"),
        expr("sum(salary) FILTER (WHERE sex = 'm') AS men_pay"),
    )
    position_ratios = position_totals.selectExpr(
        "*",
        "try_divide(women_pay, women) / try_divide(men_pay, men) AS ratio",
        "if(women > 0 AND men > 0, women + men, 0) AS weight",
    )
    department_stats = position_ratios.groupBy("department_id").agg(
        expr("sum(women) AS women"),
        expr("sum(men) AS men"),
        expr("try_divide(sum(women_pay), sum(women)) AS women_mean"),
        expr("try_divide(sum(men_pay), sum(men)) AS men_mean"),
        expr("sum(weight) AS comparable_rows"),
        expr("try_divide(sum(ratio * weight), sum(weight)) AS adjusted_ratio"),
    )
    return department_stats.selectExpr(
        "department_id",
        "women",
        "men",
        "women_mean",
        "men_mean",
        "women_mean / men_mean AS raw_ratio",
        "comparable_rows",
        "adjusted_ratio",
    )


def payroll_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up monthly payroll by position, department and grand total, with each row's share of its parent.

    Pay is allocated to the position's department. ``lent_out`` counts employees who work in a different one.
    """
    tables = open_tables(spark, folder)
    position_departments = tables[POSITION.table].selectExpr(
        "position_id", "department_id AS home_id"
    )
    grouped_employees = on_payroll(tables[FACT]).groupBy(
        "position_id", col("department_id").alias("own_id")
    )
    allocated_payroll = (
        grouped_employees.agg(expr("count(*) AS people"), expr("sum(salary) AS pay"))
        .join(position_departments, "position_id", "left")
        .selectExpr("*", "coalesce(home_id, own_id) AS department_id")
    )
    rollup_totals = allocated_payroll.rollup("department_id", "position_id").agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'position' WHEN 1 THEN 'department' ELSE 'total' END AS line_level"
        ),
        expr("sum(people) AS headcount"),
        expr("sum(pay) AS payroll"),
        expr("sum(if(own_id <> home_id, people, 0)) AS lent_out"),
    )
    parent_key = expr("if(line_level = 'position', department_id, NULL)")
    return rollup_totals.select(
        "line_level",
        "department_id",
        "position_id",
        "headcount",
        "payroll",
        "lent_out",
        share_of_group_total("payroll", "line_level", parent_key).alias("parent_share"),
    )
