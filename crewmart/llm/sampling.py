"""Deterministic, size-limited sampling of labelled rows for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, row_number

from crewmart.sources.scratch import materialize


def stratified_hash_sample(df: DataFrame, stratum_col: str, limit: int) -> DataFrame:
    """Sample at most ``limit`` distinct (``stratum_col``, ``hash``) pairs, with an equal quota per stratum.

    Selects the smallest hashes in each stratum. A threshold based on stratum size first prefilters the rows
    to a few times the quota, so that no task has to process all of a large stratum.
    """
    distinct_hashes = materialize(df.select(stratum_col, "hash").distinct(), "hashes")
    sizes = materialize(
        distinct_hashes.groupBy(stratum_col).agg(count("*").alias("stratum_size")),
        "strata",
    )
    num_strata = sizes.count()
    if num_strata > limit:
        raise ValueError(
            f"{limit} examples cannot cover {num_strata} values of {stratum_col}"
        )
    quota = limit // max(num_strata, 1)
    quantile = col("hash") / 2.0**64 + 0.5
    candidates = distinct_hashes.join(broadcast(sizes), stratum_col).filter(
        quantile * col("stratum_size") <= 2 * quota + 100
    )
    ranked = candidates.withColumn(
        "place", row_number().over(Window.partitionBy(stratum_col).orderBy("hash"))
    )
    return materialize(
        ranked.filter(col("place") <= quota).select(stratum_col, "hash"), "sample"
    )
