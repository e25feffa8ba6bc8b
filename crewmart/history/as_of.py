"""Point-in-time (as-of) queries over employee snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_diff,
    isnotnull,
    last,
    lit,
    struct,
    when,
)

from crewmart.functions.derived import is_real_date
from crewmart.functions.records import normalize_columns, value
from crewmart.history.changes import job_and_pay_columns
from crewmart.history.snapshots import (
    ARRIVAL_ORDER,
    get_effective_rows,
    get_rows_with_valid_emp_id,
)
from crewmart.model import FACT, SNAPSHOTS
from crewmart.operators.joins import union_all
from crewmart.sources.warehouse import open_tables

# Default as-of timestamp for audit queries.
AUDIT_MOMENT = datetime(2024, 10, 2, 12)


def workforce_as_of(
    spark: SparkSession, folder: str, moment: datetime = AUDIT_MOMENT
) -> DataFrame:
    """Return each employee's latest record among those received at or before ``moment``.

    ``replaced_later`` is true if another record for the same snapshot arrived after ``moment``.
    """
    raw_cols = ["position_desc", "department_desc", "salary", "termination_date"]
    is_received = col("received_at") <= lit(moment.isoformat(" ")).cast("timestamp_ntz")
    latest_record = F.max(
        when(is_received, struct("snapshot_date", *ARRIVAL_ORDER, *raw_cols))
    )
    # The set only holds snapshot dates, so it stays small regardless of an employee's row count.
    late_arrival_snapshots = collect_set(when(~is_received, col("snapshot_date")))
    by_employee = get_rows_with_valid_emp_id(
        open_tables(spark, folder)[SNAPSHOTS], *raw_cols
    ).groupBy("emp_id")
    return (
        by_employee.agg(
            latest_record.alias("newest"), late_arrival_snapshots.alias("sent_later")
        )
        .filter("newest IS NOT NULL")
        .selectExpr(
            "emp_id",
            "newest.*",
            "array_contains(sent_later, newest.snapshot_date) AS replaced_later",
        )
        .select(
            "emp_id",
            "snapshot_date",
            "record_id",
            *job_and_pay_columns(),
            "replaced_later",
        )
    )


def state_before_termination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each terminated employee's job and pay from their last snapshot before the termination date.

    The as-of join uses a union and a per-employee window to avoid pairing every termination with every snapshot.
    Each window partition has at most one termination and one snapshot row per day.
    """
    tables = open_tables(spark, folder)
    terminations = tables[FACT].filter(
        is_real_date("termination_date") & (col("emp_id") > 0)
    )
    effective_rows = get_effective_rows(
        tables[SNAPSHOTS], "position_desc", "department_desc", "salary"
    )
    events = union_all(
        [
            terminations.selectExpr("emp_id", "termination_date AS day").distinct(),
            effective_rows.select(
                "emp_id",
                col("snapshot_date").alias("day"),
                struct(*effective_rows.columns[1:]).alias("listed"),
            ),
        ]
    )
    # Terminations sort first within a day, which excludes a snapshot taken on the termination date.
    event_window = Window.partitionBy("emp_id").orderBy("day", isnotnull("listed"))
    last_snapshot = last("listed", ignorenulls=True).over(event_window)
    matched = events.withColumn("last_listed", last_snapshot).filter("listed IS NULL")
    return matched.selectExpr(
        "emp_id", "day AS termination_date", "last_listed.*"
    ).select(
        "emp_id",
        "termination_date",
        "snapshot_date",
        date_diff("termination_date", "snapshot_date").alias("days_before"),
        *normalize_columns("position_desc", "department_desc"),
        value("salary"),
    )
