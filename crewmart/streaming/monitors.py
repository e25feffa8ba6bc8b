"""Live metrics and alerts on the record stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, floor, lit, log10, when
from pyspark.sql.streaming import StreamingQuery

from crewmart.functions.derived import (
    is_confirmed_bad_hire,
    is_employed,
    retention_days,
)
from crewmart.functions.records import (
    normalize_columns,
    is_valid_record,
    values,
    with_parsed_values,
)
from crewmart.history.snapshots import ARRIVAL_ORDER, get_rows_with_valid_emp_id
from crewmart.model import DEPARTMENT
from crewmart.plans.members import with_dimension_keys
from crewmart.sources.scratch import materialize
from crewmart.sources.warehouse import Draft, Warehouse, open_tables
from crewmart.streaming.feeds import run_replay
from crewmart.streaming.increments import upsert
from crewmart.streaming.sinks import start_stream, with_state_partitions

QUALITY_TABLE = "feed_quality"
ALERTS_TABLE = "bad_hire_alerts"
HEADCOUNT_TABLE = "live_headcount"
HEADCOUNT_ROWS_TABLE = "live_headcount_rows"
HEADCOUNT_SUBTOTALS_TABLE = "live_headcount_subtotals"

WINDOW_HOURS = 6
LATE_AFTER_DAYS = 7
QUALITY_STATE_PARTITIONS = 2


def start_quality_monitor(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of total, invalid, zero-employee-id and late deliveries per six-hour arrival window.

    State grows by only four small rows per day, so every window stays open for late data.
    """
    delay_days = expr("date_diff(date(received_at), snapshot_date)")
    windows = with_parsed_values(deliveries).groupBy(
        expr("date(received_at) AS window_date"),
        expr(f"hour(received_at) - hour(received_at) % {WINDOW_HOURS} AS start_hour"),
    )
    counts_df = windows.agg(
        count("*").alias("deliveries"),
        count_if(~is_valid_record()).alias("unsound"),
        expr("count_if(emp_id_value = 0) AS unnumbered"),
        count_if(delay_days > LATE_AFTER_DAYS).alias("late"),
        F.max(delay_days).alias("max_delay_days"),
    )

    def overwrite_metrics(draft: Draft, batch_df: DataFrame, _batch_name: str) -> None:
        draft.replace(QUALITY_TABLE, batch_df)

    stream_df = with_state_partitions(counts_df, QUALITY_STATE_PARTITIONS)
    return start_stream(
        stream_df,
        warehouse,
        "quality",
        overwrite_metrics,
        interval,
        output_mode="complete",
    )


def stream_quality_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the deliveries through the quality monitor and return the metrics per window.

    Counts include duplicates. A delivery is ``late`` if it arrives more than seven days after its
    snapshot date.
    """
    return run_replay(start_quality_monitor, folder, Warehouse(spark))[QUALITY_TABLE]


def start_bad_hire_alerts(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain one alert per employee fired within 60 days of hire, using the first record to report it."""
    records_df = get_rows_with_valid_emp_id(
        deliveries,
        *normalize_columns("department_desc"),
        *values("hire_date", "termination_date", "situation_id"),
    )
    bad_hires_df = (
        records_df.withColumn("retention_days", retention_days())
        .filter(is_confirmed_bad_hire())
        .drop("situation_id")
    )

    def upsert_alerts(draft: Draft, batch_df: DataFrame, batch_name: str) -> None:
        upsert(
            draft,
            ALERTS_TABLE,
            batch_name,
            materialize(batch_df, "batch"),
            ["emp_id"],
            ARRIVAL_ORDER,
            keep_first=True,
        )

    return start_stream(bad_hires_df, warehouse, "alerts", upsert_alerts, interval)


def stream_bad_hire_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the deliveries and return each alert with its reporting delay in days."""
    tables = run_replay(start_bad_hire_alerts, folder, Warehouse(spark))
    return tables[ALERTS_TABLE].selectExpr(
        "emp_id",
        "record_id",
        "department_desc",
        "hire_date",
        "termination_date",
        "retention_days",
        "date_diff(date(received_at), termination_date) AS reporting_days",
    )


def start_live_headcount(
    deliveries: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain row count, headcount and payroll per snapshot date and department in the warehouse's star schema.

    Effective rows are stored so that a correction can retract the previous row's contribution. Each batch
    applies only these signed deltas to the subtotals. Salaries are subtotalled by order of magnitude, so an
    extreme outlier that is later corrected leaves no floating-point error in the other subtotals.
    """
    group_cols = ["snapshot_date", "department_id"]
    measure_cols = ["listed", "headcount", "payroll"]
    sum_exprs = [F.sum(name).alias(name) for name in measure_cols]

    def to_deltas(df: DataFrame, sign: int) -> DataFrame:
        magnitude = floor(log10("payroll")).alias("magnitude")
        return df.select(
            *group_cols,
            magnitude,
            *((sign * col(name)).alias(name) for name in measure_cols),
        )

    def update_headcount(draft: Draft, batch_df: DataFrame, batch_name: str) -> None:
        measures_df = with_dimension_keys(
            materialize(batch_df, "batch"), draft, [DEPARTMENT]
        ).select(
            *("emp_id", "snapshot_date", *ARRIVAL_ORDER),
            col("department_key").alias("department_id"),
            lit(1).alias("listed"),
            when(is_employed(), 1).otherwise(0).alias("headcount"),
            when(is_employed() & (col("salary") > 0), col("salary"))
            .otherwise(0.0)
            .alias("payroll"),
        )
        keys = ["emp_id", "snapshot_date"]
        recall_cols = ["department_id", *measure_cols]
        added_df, replaced_df = upsert(
            draft,
            HEADCOUNT_ROWS_TABLE,
            batch_name,
            measures_df,
            keys,
            ARRIVAL_ORDER,
            recall=recall_cols,
        )
        combined_df = to_deltas(added_df, 1).union(to_deltas(replaced_df, -1))
        if HEADCOUNT_SUBTOTALS_TABLE in draft:
            combined_df = combined_df.union(draft[HEADCOUNT_SUBTOTALS_TABLE])
        draft.replace(
            HEADCOUNT_SUBTOTALS_TABLE,
            combined_df.groupBy(*group_cols, "magnitude")
            .agg(*sum_exprs)
            .filter("listed > 0"),
        )
        draft.replace(
            HEADCOUNT_TABLE,
            draft[HEADCOUNT_SUBTOTALS_TABLE].groupBy(*group_cols).agg(*sum_exprs),
        )

    records_df = get_rows_with_valid_emp_id(
        deliveries, "department_desc", *values("salary", "termination_date")
    )
    return start_stream(records_df, warehouse, "headcount", update_headcount, interval)


def stream_snapshot_headcount(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the deliveries and return the final headcount and payroll per snapshot date and department.

    ``listed`` counts all employees in the snapshot and ``headcount`` only active ones. Unknown departments
    are grouped under a null key.
    """
    warehouse = Warehouse(spark).start_from(open_tables(spark, folder))
    return run_replay(start_live_headcount, folder, warehouse)[HEADCOUNT_TABLE]
