"""Fact table filters that define the populations used by reports and models."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from crewmart.functions.derived import has_salary, is_employed, is_real_date
from crewmart.operators.duplicates import get_rows_with_unique_key


def on_payroll(fact: DataFrame) -> DataFrame:
    """Return active employees with a valid salary."""
    return fact.filter(is_employed() & has_salary())


def get_employment_periods(fact: DataFrame, as_of: date) -> DataFrame:
    """Return employment periods with valid dates that started on or before ``as_of``.

    Adds ``left_on``, the termination date, which is null for employees still active on ``as_of``.
    """
    has_started = is_real_date("hire_date") & (col("hire_date") <= as_of)
    has_valid_termination = expr("termination_date >= hire_date")
    left_on = when(
        has_valid_termination & (col("termination_date") <= as_of),
        col("termination_date"),
    )
    return fact.filter(
        has_started & (is_employed() | has_valid_termination)
    ).withColumn("left_on", left_on)


def filter_unique_employee_ids(fact: DataFrame) -> DataFrame:
    """Return rows whose employee ID is positive and occurs exactly once."""
    return get_rows_with_unique_key(fact.filter("emp_id > 0"), ["emp_id"])
