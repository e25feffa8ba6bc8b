"""Deduplication of raw historical snapshots to one effective row per snapshot and employee."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, col, expr, lead, struct, when

from crewmart.functions.records import value
from crewmart.operators.duplicates import latest, resolve_duplicates
from crewmart.sources.scratch import materialize

# Corrections supersede records received earlier. The record ID breaks ties.
ARRIVAL_ORDER = ["received_at", "record_id"]


def get_rows_with_valid_emp_id(
    snapshots: DataFrame, *columns: Column | str
) -> DataFrame:
    """Return rows with a valid employee ID, including the parsed ``emp_id`` and the given columns."""
    return snapshots.select(
        value("emp_id"), "snapshot_date", *ARRIVAL_ORDER, *columns
    ).filter("emp_id > 0")


def get_effective_rows(snapshots: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the given columns of the latest row received per ``snapshot_date`` and ``emp_id``."""
    return latest(
        get_rows_with_valid_emp_id(snapshots, *columns),
        ["emp_id", "snapshot_date"],
        ARRIVAL_ORDER,
    ).drop(*ARRIVAL_ORDER)


def get_effective_records(snapshots: DataFrame) -> DataFrame:
    """Return the complete effective rows, with all fields left as raw strings.

    Most employees appear once per snapshot, so only potential corrections and duplicates are shuffled.
    """
    valid_rows = snapshots.withColumn("number", value("emp_id")).filter("number > 0")
    return resolve_duplicates(
        valid_rows, ["number", "snapshot_date"], ARRIVAL_ORDER, latest
    ).drop("number")


def calendar(effective_rows: DataFrame) -> DataFrame:
    """Return each ``snapshot_date`` with its ``previous_date`` and ``next_date``, at most one row per day."""
    dates = effective_rows.select("snapshot_date").distinct()
    sorted_dates = dates.agg(expr("sort_array(collect_list(snapshot_date)) AS days"))
    return sorted_dates.selectExpr(
        "days", "posexplode(days) AS (place, snapshot_date)"
    ).selectExpr(
        "snapshot_date",
        "get(days, place - 1) AS previous_date",
        "get(days, place + 1) AS next_date",
    )


def employee_history_window() -> WindowSpec:
    """Return a per-employee window ordered by date. Each partition has at most one effective row per snapshot."""
    return Window.partitionBy("emp_id").orderBy("snapshot_date")


def build_timeline(snapshots: DataFrame, *columns: Column | str) -> DataFrame:
    """Return effective rows along with their values in the adjacent snapshots.

    ``now`` is a struct of the given columns. ``previous`` and ``next`` hold the same employee's struct from
    the immediately preceding and following snapshots, or null if the employee is absent from that snapshot.
    """
    rows = get_effective_rows(snapshots, *columns)
    # Materialize so the raw snapshots are parsed once and the calendar only scans the date column.
    packed = materialize(
        rows.select("emp_id", "snapshot_date", struct(*rows.columns[2:]).alias("now")),
        "effective",
    )
    # The calendar is safe to broadcast: it has one row per snapshot regardless of workforce size.
    with_calendar = packed.join(broadcast(calendar(packed)), "snapshot_date")

    def get_adjacent_state(offset: int, expected_date_col: str) -> Column:
        is_adjacent = lead("snapshot_date", offset).over(
            employee_history_window()
        ) == col(expected_date_col)
        return when(is_adjacent, lead("now", offset).over(employee_history_window()))

    return with_calendar.withColumns(
        {
            "previous": get_adjacent_state(-1, "previous_date"),
            "next": get_adjacent_state(1, "next_date"),
        }
    )
