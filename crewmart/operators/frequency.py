"""Find frequent values (heavy hitters) in high-cardinality data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from crewmart.operators.joins import lookup


def find_frequent_rows(df: DataFrame, min_count: int, num_buckets: int) -> DataFrame:
    """Return the distinct rows that occur at least ``min_count`` times, with their exact ``count``.

    To avoid shuffling every rare value, the first pass counts hash buckets and the second counts only
    the values in buckets that reach ``min_count``. There are no false negatives. Set ``num_buckets``
    high enough that the average bucket count stays well below ``min_count``.
    """
    hashed = df.withColumn("_bucket", pmod(F.hash(*df.columns), lit(num_buckets)))
    frequent_buckets = (
        hashed.groupBy("_bucket").count().filter(col("count") >= min_count)
    )
    candidates = lookup(hashed, frequent_buckets, ["_bucket"], "semi")
    return candidates.groupBy(*df.columns).count().filter(col("count") >= min_count)
