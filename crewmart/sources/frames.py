"""Helpers for building DDL schema strings and small literal DataFrames."""

from collections.abc import Mapping, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Create a small literal DataFrame that has size statistics and needs no Python workers."""
    if not rows:
        null_exprs = (
            f"CAST(NULL AS {sql_type}) AS `{name}`"
            for name, sql_type in columns.items()
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
    return spark.createDataFrame(
        pyarrow.table(dict(zip(columns, zip(*rows)))), to_ddl(columns)
    )
