"""Reports on retention, turnover, termination reasons and rehires."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    desc,
    explode,
    expr,
    lead,
    lit,
    product,
    row_number,
    substring_index,
    trunc,
    when,
)

from crewmart.functions.derived import (
    STILL_EMPLOYED,
    is_confirmed_bad_hire,
    is_employed,
    is_flagged_bad_hire,
    is_real_date,
    retention_group,
)
from crewmart.functions.shares import share_of_group_total
from crewmart.functions.text import fold
from crewmart.model import DEPARTMENT, FACT, FIRED_SITUATION_ID, POSITION, REPORTING_DAY
from crewmart.operators.ranking import add_running_total_and_lag
from crewmart.plans.members import with_descriptions
from crewmart.reports.populations import (
    get_employment_periods,
    filter_unique_employee_ids,
)
from crewmart.sources.warehouse import open_tables


def retention_bands_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Count employees by department and retention group, with the mean tenure of leavers."""
    tables = open_tables(spark, folder)
    grouped_employees = tables[FACT].groupBy(
        "department_id", retention_group().alias("retention_days_group")
    )
    retention_stats = grouped_employees.agg(
        expr("count(*) AS employees"), expr("avg(retention_days) AS mean_days")
    )
    return with_descriptions(retention_stats, tables, [DEPARTMENT]).select(
        "department_id",
        "retention_days_group",
        "department_desc",
        "employees",
        share_of_group_total("employees", "department_id").alias("share"),
        when(col("retention_days_group") != STILL_EMPLOYED, col("mean_days")).alias(
            "mean_retention_days"
        ),
    )


def bad_hiring_by_position(spark: SparkSession, folder: str) -> DataFrame:
    """Rank positions by confirmed bad-hire rate, reporting both flagged and confirmed counts.

    Placeholder dates produce negative retention, which also sets the flag. A bad hire is confirmed only if
    the employee actually left within 60 days. Equal rates share a rank.
    """
    tables = open_tables(spark, folder)
    by_position = tables[FACT].groupBy("position_id")
    position_stats = by_position.agg(
        count("*").alias("hires"),
        count_if(is_flagged_bad_hire()).alias("flagged"),
        count_if(is_confirmed_bad_hire()).alias("confirmed"),
    ).selectExpr("*", "confirmed / hires AS bad_hiring_rate")
    # An unpartitioned window is safe here: there is one row per position, regardless of workforce size.
    rank = F.rank().over(Window.orderBy(desc("bad_hiring_rate")))
    return with_descriptions(position_stats, tables, [POSITION]).select(
        "position_id",
        "position_desc",
        *position_stats.columns[1:],
        rank.alias("rate_rank")
    )


def monthly_turnover(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Reconstruct monthly headcount, hires, leavers and turnover per department up to ``as_of``.

    Turnover is the month's leavers divided by the mean of its opening and closing headcount. The fact table
    stores only the latest department, so employees are attributed to it from their hire date.
    """
    events = get_employment_periods(open_tables(spark, folder)[FACT], as_of).selectExpr(
        "department_id", "stack(2, hire_date, 1, left_on, -1) AS (day, change)"
    )
    monthly_events = (
        events.filter("day IS NOT NULL")
        .groupBy("department_id", trunc("day", "month").alias("busy_month"))
        .agg(
            expr("count_if(change > 0) AS hires"),
            expr("count_if(change < 0) AS leavers"),
        )
    )
    # Forward-fill the closing headcount through months with no events.
    month_window = Window.partitionBy("department_id").orderBy("busy_month")
    month_ranges = monthly_events.withColumns(
        {
            "closing": F.sum(expr("hires - leavers")).over(month_window),
            "until": coalesce(
                date_sub(lead("busy_month").over(month_window), 1), lit(as_of)
            ),
        }
    )
    all_months = month_ranges.selectExpr(
        "*", "explode(sequence(0, int(months_between(until, busy_month)))) AS later"
    )
    return all_months.selectExpr(
        "department_id",
        "add_months(busy_month, later) AS month_start",
        "if(later = 0, closing - hires + leavers, closing) AS opening",
        "if(later = 0, hires, 0) AS hires",
        "if(later = 0, leavers, 0) AS leavers",
        "closing",
    ).selectExpr("*", "try_divide(2 * leavers, opening + closing) AS turnover_rate")


def hire_cohort_retention(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DAY,
    horizons: Sequence[int] = (60, 365),
) -> DataFrame:
    """Compute the retention rate of eligible hires for each quarterly cohort and horizon.

    A hire is ``eligible`` if the horizon, in days, has elapsed by ``as_of``. Without this condition,
    retention would be overstated for recent cohorts.
    """
    hires = get_employment_periods(open_tables(spark, folder)[FACT], as_of)
    hire_horizons = hires.withColumn("horizon_days", explode(lit(list(horizons))))
    horizon_date = date_add("hire_date", "horizon_days")
    is_eligible = horizon_date <= as_of
    cohort_counts = hire_horizons.groupBy(
        trunc("hire_date", "quarter").alias("cohort"), "horizon_days"
    ).agg(
        count("*").alias("hires"),
        count_if(is_eligible).alias("eligible"),
        count_if(
            is_eligible & (is_employed() | (col("termination_date") >= horizon_date))
        ).alias("stayed"),
    )
    return cohort_counts.selectExpr(
        "*", "try_divide(stayed, eligible) AS retention_rate"
    )


def tenure_survival_curve(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of tenure for each contract type.

    Employees still active on ``as_of`` are right-censored: they count as at risk for their observed tenure.
    """
    tenure = date_diff(coalesce("left_on", lit(as_of)), "hire_date").alias(
        "tenure_days"
    )
    tenure_counts = (
        get_employment_periods(open_tables(spark, folder)[FACT], as_of)
        .groupBy("contract_type_id", tenure)
        .agg(expr("count(*) AS people"), expr("count(left_on) AS leavers"))
    )
    # Each window partition has one row per distinct tenure in days, regardless of workforce size.
    contract_window = Window.partitionBy("contract_type_id")
    at_risk = (
        F.sum("people")
        .over(contract_window.orderBy(desc("tenure_days")))
        .alias("at_risk")
    )
    risk_table = tenure_counts.select(
        "contract_type_id", "tenure_days", at_risk, "leavers"
    ).filter("leavers > 0")
    return risk_table.withColumn(
        "survival",
        product(expr("1 - leavers / at_risk")).over(
            contract_window.orderBy("tenure_days")
        ),
    )


def top_termination_reasons(
    spark: SparkSession, folder: str, top: int = 5
) -> DataFrame:
    """Return the most common termination reasons per department, ignoring notes after a semicolon.

    ``share`` is relative to all of the department's leavers with a recorded reason, and ``fired`` counts
    the dismissals for each reason. Ties are broken by reason text.
    """
    leavers = open_tables(spark, folder)[FACT].filter(is_real_date("termination_date"))
    reason_counts = (
        leavers.withColumn(
            "reason", fold(substring_index("termination_reason", ";", 1))
        )
        .filter("reason <> ''")
        .groupBy("department_id", "reason")
        .agg(
            count("*").alias("leavers"),
            count_if(col("situation_id") == FIRED_SITUATION_ID).alias("fired"),
        )
    )
    # Free text has unbounded cardinality. Compute totals outside the window so each task shuffles only its top N.
    rank = row_number().over(
        Window.partitionBy("department_id").orderBy(desc("leavers"), "reason")
    )
    top_reasons = reason_counts.withColumn("reason_rank", rank).filter(
        col("reason_rank") <= top
    )
    totals = reason_counts.groupBy("department_id").agg(F.sum("leavers").alias("total"))
    return top_reasons.join(totals, "department_id").selectExpr(
        "department_id",
        "reason_rank",
        "reason",
        "leavers",
        "leavers / total AS share",
        "fired",
    )


def rehire_history(spark: SparkSession, folder: str) -> DataFrame:
    """Link each rehire to their previous employment, with the gap in days and the previous bad-hire status.

    Rehires get a new employee ID, so records are matched on normalized name and birth date.
    """
    employees = filter_unique_employee_ids(open_tables(spark, folder)[FACT])
    periods = employees.filter(
        is_real_date("birth_date") & is_real_date("hire_date")
    ).select(
        fold("employee_name").alias("name"),
        "birth_date",
        "hire_date",
        "emp_id",
        when(is_real_date("termination_date"), col("termination_date")).alias(
            "left_on"
        ),
        is_confirmed_bad_hire().alias("bad_hire"),
    )
    history = add_running_total_and_lag(
        periods.filter("name <> ''"), ["name", "birth_date"], ["hire_date", "emp_id"]
    )
    return history.filter("before > 0").selectExpr(
        "emp_id",
        "int(before + 1) AS employment_no",
        "previous.emp_id AS previous_emp_id",
        "hire_date",
        "date_diff(hire_date, previous.left_on) AS gap_days",
        "coalesce(previous.bad_hire, false) AS previous_bad_hire",
    )
