"""Row numbers, running totals and lag for groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from crewmart.operators.joins import fits_one_task, join_on
from crewmart.sources.scratch import materialize


def add_running_total_and_lag(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_col: str | None = None,
    *,
    known_small: bool = False
) -> DataFrame:
    """Add a running total and the previous row within each group. ``order_cols`` must have no ties.

    ``before`` is the sum of ``sum_col`` over the preceding rows (their count by default), and
    ``previous`` is the preceding row as a struct. Spark prunes either column if it is unused.

    A plain window sorts each group in a single task, so large inputs are range-partitioned instead.
    Each partition is processed independently, then adjusted with the results of earlier partitions.
    Spark overestimates join sizes, so callers that have checked the join inputs may set ``known_small``.
    """
    weight = col(sum_col) if sum_col else lit(1)
    row_struct = struct(*df.columns)
    if group_cols and (known_small or fits_one_task(df)):
        return _add_window_columns(df, group_cols, order_cols, weight, row_struct)

    # Range boundaries are resampled on each evaluation, so materialize the partitions before reusing them.
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_slice", spark_partition_id()
        ),
        "slices",
    )
    partition_cols = [*group_cols, "_slice"]
    subtotals_df = partitioned_df.groupBy(*partition_cols).agg(
        F.sum(weight).alias("_sum"),
        max_by(row_struct, struct(*order_cols)).alias("_last"),
    )
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    offsets_df = (
        _add_window_columns(
            subtotals_df, group_cols, ["_slice"], col("_sum"), col("_last")
        )
        .filter("previous IS NOT NULL")
        .select(
            *partition_cols,
            col("before").alias("_before"),
            col("previous").alias("_previous")
        )
    )
    joined_df = join_on(
        _add_window_columns(
            partitioned_df, partition_cols, order_cols, weight, row_struct
        ),
        broadcast(offsets_df),
        partition_cols,
        "left",
        null_safe=True,
    )
    return joined_df.withColumns(
        {
            "before": expr("before + coalesce(_before, 0)"),
            "previous": coalesce("previous", "_previous"),
        }
    ).drop("_slice", "_before", "_previous")


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    *,
    known_small: bool = False
) -> DataFrame:
    """Number the rows of each group 1..n without gaps. Empty ``group_cols`` numbers the whole DataFrame."""
    cumulative_df = add_running_total_and_lag(
        df, group_cols, order_cols, known_small=known_small
    )
    return cumulative_df.withColumn(output_col, col("before") + 1).drop(
        "before", "previous"
    )


def _add_window_columns(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
    row_struct: Column,
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            "before": coalesce(F.sum(weight).over(preceding_window), lit(0)),
            "previous": lag(row_struct).over(window),
        }
    )
