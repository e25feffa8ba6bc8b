"""Stratified random sampling with an exact sample size per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, shiftright, xxhash64

from crewmart.operators.joins import lookup
from crewmart.operators.ranking import add_row_numbers
from crewmart.sources.scratch import materialize

BUCKET_BITS = 10


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key_col: str,
    rate_denominator: int,
    seed: int,
) -> DataFrame:
    """Sample ``ceil(n / rate_denominator)`` of each group's n rows, adding ``group_rows`` and ``sample_rows``.

    Selects the rows with the smallest seeded hash of the unique ``key_col``, so the result is independent
    of row order and partitioning. A histogram of the hashes identifies the buckets needed to fill each
    group's sample, and only rows in those buckets are shuffled and ranked.
    """
    hashed_df = df.withColumn("_draw", xxhash64(lit(seed).cast("bigint"), key_col))
    hashed_df = hashed_df.withColumn("_bucket", shiftright("_draw", 64 - BUCKET_BITS))
    group_window = Window.partitionBy(*group_cols)
    histogram_df = (
        hashed_df.groupBy(*group_cols, "_bucket")
        .agg(count("*").alias("_rows"))
        .withColumn("group_rows", F.sum("_rows").over(group_window))
        .withColumn(
            "sample_rows",
            expr(f"(group_rows + {rate_denominator - 1}) DIV {rate_denominator}"),
        )
        .withColumn(
            "_earlier",
            F.sum("_rows").over(group_window.orderBy("_bucket")) - col("_rows"),
        )
    )
    buckets_df = histogram_df.filter("_earlier < sample_rows").drop("_rows", "_earlier")
    candidates_df = materialize(
        lookup(
            hashed_df, buckets_df, [*group_cols, "_bucket"], "inner", null_safe=True
        ),
        "candidates",
    )
    ranked_df = add_row_numbers(candidates_df, group_cols, ["_draw", key_col], "_place")
    return ranked_df.filter("_place <= sample_rows").drop("_draw", "_bucket", "_place")
