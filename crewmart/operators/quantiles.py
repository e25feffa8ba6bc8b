"""Exact quantiles for groups of any size.

Spark's exact ``percentile`` holds all of a group's values in a single task's memory. This module
counts each distinct value first, then accumulates the counts in parallel across range partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from crewmart.operators.joins import lookup
from crewmart.operators.ranking import add_running_total_and_lag
from crewmart.sources.scratch import materialize


def value_counts(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column | str,
    weight: str | None = None,
) -> DataFrame:
    """Materialize the ``row_count`` per group and non-null ``value``, summing the ``weight`` column if given."""
    row_count = F.sum(weight) if weight else count("*")
    non_null_df = df.withColumn(
        "value", col(value) if isinstance(value, str) else value
    ).filter("value IS NOT NULL")
    return materialize(
        non_null_df.groupBy(*group_cols, "value").agg(row_count.alias("row_count")),
        "value-counts",
    )


def add_cumulative_counts(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the number of rows ``before`` each value and the group ``total`` to the value counts.

    Group the result by the same columns and aggregate it with ``quantile`` or ``low_median``.
    """
    totals_df = counts_df.groupBy(*group_cols).agg(F.sum("row_count").alias("total"))
    cumulative_df = add_running_total_and_lag(
        counts_df, group_cols, ["value"], "row_count"
    ).drop("previous")
    return lookup(cumulative_df, totals_df, group_cols, null_safe=True)


def quantile(fraction: float) -> Column:
    """Return the value at index ``fraction * (n - 1)``, linearly interpolated between adjacent values."""
    index = f"{fraction}D * (total - 1)"
    lower = _value_at(f"floor({index})")
    upper = _value_at(f"ceil({index})")
    return expr(f"{lower} + ({upper} - {lower}) * max({index} - floor({index}))")


def low_median() -> Column:
    """Return the median, using the lower of the two middle values for an even count."""
    return expr(_value_at("(total - 1) DIV 2"))


def _value_at(index: str) -> str:
    return f"max(value) FILTER (WHERE before <= {index})"
