"""Approximate aggregations over all snapshots, using fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
)

from crewmart.functions.derived import is_employed
from crewmart.functions.records import normalize_columns, values
from crewmart.history.snapshots import get_effective_rows, get_rows_with_valid_emp_id
from crewmart.model import DIMENSIONS, SNAPSHOTS
from crewmart.operators.frequency import find_frequent_rows
from crewmart.sources.warehouse import Warehouse, open_tables

SKETCH_TABLE = "employee_sketches"

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# Profiled fields whose cardinality grows with the workforce.
HIGH_CARDINALITY_FIELDS = ("emp_id", "employee_name", "termination_reason")
BUCKETS_PER_FREQUENT_VALUE = 10


def approx_distinct_employees(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate each department's distinct employee count, per snapshot and cumulatively.

    Publishes one HyperLogLog sketch per department and snapshot. Cumulative counts come from unions of
    these sketches, and any other date range can be queried the same way without rescanning the snapshots.
    """
    rows = get_rows_with_valid_emp_id(
        open_tables(spark, folder)[SNAPSHOTS], *normalize_columns("department_desc")
    )
    sketches = rows.groupBy("department_desc", "snapshot_date").agg(
        count("*").alias("row_count"),
        hll_sketch_agg("emp_id", SKETCH_BITS).alias("sketch"),
    )
    published_sketches = Warehouse(spark, warehouse).replace(SKETCH_TABLE, sketches)
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("department_desc").orderBy("snapshot_date")
    )
    return published_sketches.select(
        "department_desc",
        "snapshot_date",
        "row_count",
        hll_sketch_estimate("sketch").alias("employees"),
        hll_sketch_estimate(cumulative_sketch).alias("employees_to_date"),
    )


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate salary quantiles of active employees per snapshot and position.

    Each task partially aggregates its own rows, so the salaries of a very common position are never
    shuffled to a single partition. ``headcount`` is exact.
    """
    rows = get_effective_rows(
        open_tables(spark, folder)[SNAPSHOTS],
        *normalize_columns("position_desc"),
        *values("salary", "termination_date"),
    )
    groups = rows.filter(is_employed() & (col("salary") > 0)).groupBy(
        "snapshot_date", "position_desc"
    )
    estimates = percentile_approx("salary", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return groups.agg(
        count("*").alias("headcount"), estimates.alias("estimates")
    ).selectExpr(
        "* EXCEPT (estimates)",
        *(f"estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
    )


def approx_frequent_values(
    spark: SparkSession, folder: str, min_share: float = 0.002
) -> DataFrame:
    """Find field values that occur in at least ``min_share`` of rows, such as placeholder IDs.

    Low-cardinality description fields are counted directly. IDs, names and reasons are nearly all rare,
    so they are prefiltered by hash bucket counts. The returned counts are exact.
    """
    snapshots = open_tables(spark, folder)[SNAPSHOTS]
    total_rows = snapshots.count()
    min_count = math.floor(total_rows * min_share)

    def unpivot_fields(fields: Sequence[str]) -> DataFrame:
        return snapshots.select(*normalize_columns(*fields)).unpivot(
            [], fields, "field_name", "field_value"
        )

    num_buckets = math.ceil(
        BUCKETS_PER_FREQUENT_VALUE * len(HIGH_CARDINALITY_FIELDS) / min_share
    )
    value_counts = find_frequent_rows(
        unpivot_fields(HIGH_CARDINALITY_FIELDS), min_count, num_buckets
    ).unionByName(
        unpivot_fields([dimension.description for dimension in DIMENSIONS])
        .groupBy("field_name", "field_value")
        .count()
    )
    frequent_values = value_counts.filter(
        isnotnull("field_value") & (col("count") / total_rows >= min_share)
    )
    return frequent_values.selectExpr(
        "field_name",
        "field_value",
        "count AS estimated_rows",
        f"{total_rows}L AS total_rows",
    )
