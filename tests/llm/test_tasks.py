from unittest import mock

import numpy as np
import pytest

from crewmart.llm.tasks import VECTOR_FAN_IN, sum_over_partitions


def sum_across_partitions(spark, values: list[float]) -> list[float]:
    """Return the sum and count of ``values``, placing each value in its own partition."""
    literals = ", ".join(f"'{value}'" for value in values)
    range_df = spark.range(len(values), numPartitions=max(1, len(values)))
    text_df = range_df.selectExpr(f"string(array({literals})[int(id)]) AS text")

    def aggregate_partition(batches):
        partition_values = [
            float(text) for batch in batches for text in batch["text"].to_pylist()
        ]
        return np.array([sum(partition_values), len(partition_values)])

    return sum_over_partitions(text_df, aggregate_partition, 2).tolist()


@pytest.mark.parametrize("partitions", [0, 1, VECTOR_FAN_IN + 1, VECTOR_FAN_IN**2 + 1])
def test_sums_each_partition_once_and_limits_collected_rows(spark, partitions):
    df_class = type(spark.range(0))
    collected_tables = []
    original_to_arrow = df_class.toArrow

    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    with mock.patch.object(df_class, "toArrow", to_arrow_spy):
        assert sum_across_partitions(spark, list(range(partitions))) == [
            sum(range(partitions)),
            partitions,
        ]
    assert len(collected_tables) == 1 and len(collected_tables[0]) <= VECTOR_FAN_IN


def test_sums_floats_in_partition_order(spark):
    # Each 1.0 is lost to floating-point rounding unless it is added after the large values cancel out.
    values = [1e17, *[1.0] * (VECTOR_FAN_IN - 3), -1e17, 1.0, 1.0, 1.0]
    assert sum_across_partitions(spark, values) == [3.0, len(values)]
