"""Checks for database constraints that Parquet does not enforce.

Each check takes long-format data, with one row per value to test, and grouping columns that identify the
value's source. This validates many columns in one pass. Each returns ``violations`` and ``checked_rows``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit


def check_unique(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows with a duplicate non-null value."""
    return _summarize_violations(
        _count_cells(df, [*by, value_col]), by, f"{value_col} IS NOT NULL AND cells > 1"
    )


def check_primary_key(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Count the rows with a null or duplicate value."""
    return _summarize_violations(
        _count_cells(df, [*by, value_col]), by, f"{value_col} IS NULL OR cells > 1"
    )


def check_foreign_key(
    df: DataFrame, by: Sequence[str], parents: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Count the rows whose key is null or missing from ``parents``. Only distinct keys are joined."""
    parent_keys = parents.select(*on).distinct().withColumn("known", lit(True))
    return _summarize_violations(
        _count_cells(df, [*by, *on]).join(parent_keys, list(on), "left"),
        by,
        "known IS NULL",
    )


def check_width(
    df: DataFrame, by: Sequence[str], text_col: str, width_col: str
) -> DataFrame:
    """Count the rows whose text length, ignoring trailing spaces, exceeds ``width_col``."""
    return _summarize_violations(
        df.withColumn("cells", lit(1)), by, f"length(rtrim({text_col})) > {width_col}"
    )


def _count_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(*dict.fromkeys(columns)).agg(count("*").alias("cells"))


def _summarize_violations(
    counts: DataFrame, by: Sequence[str], violation_condition: str
) -> DataFrame:
    return counts.groupBy(*by).agg(
        expr(f"sum(if({violation_condition}, cells, 0)) AS violations"),
        expr("sum(cells) AS checked_rows"),
    )
