"""Change detection between consecutive snapshots."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    first,
    lag,
    row_number,
    struct,
    when,
)

from crewmart.functions.derived import is_employed
from crewmart.functions.records import normalize_columns, value, values
from crewmart.history.snapshots import (
    employee_history_window,
    get_effective_rows,
    build_timeline,
)
from crewmart.model import SNAPSHOTS
from crewmart.operators.joins import join_on, lookup
from crewmart.operators.quantiles import quantile, add_cumulative_counts
from crewmart.sources.scratch import materialize, scratch_scope
from crewmart.sources.warehouse import Warehouse, open_tables

HISTORY_TABLE = "employee_history"


def job_and_pay_columns() -> list[Column]:
    """Return the tracked attributes, normalized so that formatting differences do not count as changes."""
    return [
        *normalize_columns("position_desc", "department_desc"),
        *values("salary", "termination_date"),
    ]


def snapshot_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count inserted, returned, deleted, changed and unchanged employees per snapshot.

    Changes are detected on position, department, salary, termination date and status code.
    ``returned`` employees are a subset of ``inserted``.
    """
    timeline = build_timeline(
        open_tables(spark, folder)[SNAPSHOTS],
        *job_and_pay_columns(),
        value("situation_id"),
    )
    counts = (
        timeline.withColumn(
            "seen_before", row_number().over(employee_history_window()) > 1
        )
        .groupBy("snapshot_date", "previous_date")
        .agg(
            expr("count(*) AS listed"),
            expr("count_if(previous IS NULL) AS inserted"),
            expr("count_if(previous IS NULL AND seen_before) AS returned"),
            expr("count_if(previous <=> now) AS unchanged"),
        )
    )
    # An unpartitioned window is safe here: the input has one row per snapshot.
    lagged_counts = counts.withColumn(
        "listed_before", lag("listed", default=0).over(Window.orderBy("snapshot_date"))
    )
    return lagged_counts.selectExpr(
        "snapshot_date",
        "previous_date",
        "inserted",
        "returned",
        "listed_before - (listed - inserted) AS deleted",
        "listed - inserted - unchanged AS changed",
        "unchanged",
    )


def build_scd2_versions(snapshots: DataFrame, *tracked_cols: Column | str) -> DataFrame:
    """Build one SCD Type 2 row per employee and run of consecutive snapshots with equal ``tracked_cols``.

    ``valid_to`` is the first snapshot date after the run. ``ended_by`` records whether a change or absence closed it.
    """
    is_new_version = expr("NOT previous <=> now")
    versioned = build_timeline(snapshots, *tracked_cols).withColumns(
        {
            "version_no": count_if(is_new_version)
            .over(employee_history_window())
            .cast("int"),
            "valid_from": F.max(when(is_new_version, col("snapshot_date"))).over(
                employee_history_window()
            ),
        }
    )
    return versioned.filter("NOT next <=> now").selectExpr(
        *("emp_id", "version_no", "now.*", "valid_from"),
        "next_date AS valid_to",
        "CASE WHEN next IS NOT NULL THEN 'change' WHEN next_date IS NOT NULL THEN 'absence' END AS ended_by",
    )


def employee_version_history(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish and return the SCD Type 2 history of each employee's job, pay and status, which loads overwrite."""
    target = Warehouse(spark, warehouse)
    with scratch_scope(spark):
        return target.replace(
            HISTORY_TABLE,
            build_scd2_versions(
                open_tables(spark, folder)[SNAPSHOTS], *job_and_pay_columns()
            ),
        )


def department_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Count department transfers per snapshot. ``same_position`` transfers indicate a reorganization.

    A transfer requires active employment in two consecutive snapshots. ``outflow_share`` is the department
    pair's share of all transfers out of the source department.
    """
    pairs = _get_consecutive_employed_rows(
        open_tables(spark, folder)[SNAPSHOTS],
        *normalize_columns("department_desc", "position_desc"),
    )
    by_department_pair = pairs.filter(
        "previous.department_desc <> now.department_desc"
    ).groupBy(
        "snapshot_date",
        col("previous.department_desc").alias("from_department"),
        col("now.department_desc").alias("to_department"),
    )
    same_position_count = expr(
        "count_if(previous.position_desc = now.position_desc) AS same_position"
    )
    transfers = materialize(
        by_department_pair.agg(expr("count(*) AS employees"), same_position_count),
        "transfers",
    )
    origin_keys = ["snapshot_date", "from_department"]
    outflows = transfers.groupBy(*origin_keys).agg(F.sum("employees").alias("outflow"))
    return lookup(transfers, outflows, origin_keys).selectExpr(
        *transfers.columns, "employees / outflow AS outflow_share"
    )


def salary_growth_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize raises and cuts per snapshot and department, relative to each employee's previous salary.

    Hires and terminations therefore do not affect the metrics. ``payroll_ratio`` is current over previous
    payroll for retained employees. ``median_raise_ratio`` is the exact median among those who got a raise.
    """
    group_keys = ["snapshot_date", "department_desc"]
    salary_pairs = (
        _get_consecutive_employed_rows(
            open_tables(spark, folder)[SNAPSHOTS],
            *normalize_columns("department_desc"),
            value("salary"),
        )
        .selectExpr(
            "snapshot_date",
            "now.department_desc",
            "previous.salary AS earlier",
            "now.salary AS later",
        )
        .filter("earlier > 0 AND later > 0")
    )
    # Pre-aggregate by raise ratio, so one histogram feeds both the totals and the exact median.
    raise_histogram = salary_pairs.groupBy(
        *group_keys, expr("if(later > earlier, later / earlier, NULL) AS value")
    ).agg(
        expr("count(*) AS row_count"),
        expr("count_if(later < earlier) AS cuts"),
        expr("sum(earlier) AS earlier"),
        expr("sum(later) AS later"),
    )
    raise_histogram = materialize(raise_histogram, "raises")
    totals = raise_histogram.groupBy(*group_keys).agg(
        expr("sum(row_count) AS employees"),
        expr("sum(if(value IS NULL, 0, row_count)) AS raised"),
        expr("sum(cuts) AS cut"),
        expr("sum(later) / sum(earlier) AS payroll_ratio"),
    )
    cumulative_counts = add_cumulative_counts(
        raise_histogram.filter("value IS NOT NULL").select(
            *group_keys, "value", "row_count"
        ),
        group_keys,
    )
    medians = cumulative_counts.groupBy(*group_keys).agg(
        quantile(0.5).alias("median_raise_ratio")
    )
    return join_on(totals, medians, group_keys, "left", null_safe=True)


def headcount_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each snapshot's reported headcount with the headcount restated from the latest employee records.

    Hires and terminations are often reported late. ``added`` counts employees the snapshot missed, and
    ``removed`` counts those it included incorrectly.
    """
    rows = get_effective_rows(
        open_tables(spark, folder)[SNAPSHOTS], *values("hire_date", "termination_date")
    )
    latest_first_window = Window.partitionBy("emp_id").orderBy(desc("snapshot_date"))
    rows = rows.withColumn("own", struct("hire_date", "termination_date")).withColumns(
        {
            "final": first("own").over(latest_first_window),
            "is_final": row_number().over(latest_first_window) == 1,
        }
    )

    def is_active_on(struct_col: str, date_col: str) -> Column:
        not_terminated = is_employed(f"{struct_col}.termination_date") | expr(
            f"{struct_col}.termination_date > {date_col}"
        )
        return expr(f"{struct_col}.hire_date <= {date_col}") & not_terminated

    # Avoid comparing each latest record with every snapshot: emit +1 on the hire date and -1 on the
    # termination date, then take a running sum by day to get the headcount.
    ever_active = col("is_final") & is_active_on("own", "hire_date")
    events = rows.select(
        "snapshot_date",
        is_active_on("own", "snapshot_date").alias("reported"),
        is_active_on("final", "snapshot_date").alias("upheld"),
        when(ever_active, col("hire_date")).alias("joins"),
        when(ever_active & ~is_employed(), col("termination_date")).alias("leaves"),
    ).selectExpr(
        "reported",
        "upheld",
        "stack(3, snapshot_date, 0, joins, 1, leaves, -1) AS (day, step)",
    )
    daily_totals = (
        events.filter("day IS NOT NULL")
        .groupBy("day")
        .agg(
            expr("bool_or(step = 0) AS is_snapshot"),
            expr("count_if(step = 0 AND reported) AS reported"),
            expr("count_if(step = 0 AND reported AND upheld) AS in_both"),
            expr("sum(step) AS step"),
        )
    )
    # An unpartitioned window is safe here: the input has one row per calendar day.
    headcounts = daily_totals.withColumn(
        "restated", F.sum("step").over(Window.orderBy("day"))
    )
    return headcounts.filter("is_snapshot").selectExpr(
        "day AS snapshot_date",
        "reported",
        "restated",
        "restated - in_both AS added",
        "reported - in_both AS removed",
    )


def _get_consecutive_employed_rows(snapshots: DataFrame, *columns: Column) -> DataFrame:
    """Return timeline rows for employees who are active in both the current and the previous snapshot."""
    timeline = build_timeline(snapshots, value("termination_date"), *columns)
    return timeline.filter(
        is_employed("previous.termination_date") & is_employed("now.termination_date")
    )
