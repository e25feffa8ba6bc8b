"""Write partitioned tables without sorting their rows."""

from pyspark.sql import DataFrame

from crewmart.session import with_isolated_session

MAX_OPEN_FILES = 32

# Each open file buffers one row group. Small row groups also let multiple tasks read one file in parallel.
ROW_GROUP_BYTES = 8 * 1024 * 1024


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write a DataFrame as Parquet, partitioned by ``partition_col``.

    By default, each task first sorts by the partition column, which can spill to disk. With concurrent writers,
    it keeps one file open per value and sorts only the rows remaining after it reaches ``MAX_OPEN_FILES`` values.
    """
    writer = with_isolated_session(
        df, {"spark.sql.maxConcurrentOutputFileWriters": MAX_OPEN_FILES}
    ).write
    writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, partitionBy=partition_col
    )
