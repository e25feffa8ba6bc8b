"""A Bloom filter on join keys, used to avoid shuffling rows that cannot match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from crewmart.sources.scratch import materialize

FILTER_WORDS_SETTING = "spark.crewmart.keyFilterWords"
FILTER_WORDS = 1 << 21


class KeyBloomFilter:
    """A Bloom filter over one column that sets three bits per key in a fixed-size table of 64-bit words.

    The table has at most one row per word regardless of key count, so it can always be broadcast.
    There are no false negatives. At the default size, the false positive rate is about 1% for
    10 million keys and rises with more keys. A null key matches nothing.
    """

    def __init__(self, table: DataFrame, column: str):
        self._column = column
        self._words = int(
            table.sparkSession.conf.get(FILTER_WORDS_SETTING, str(FILTER_WORDS))
        )
        self._hash = xxhash64(col(column).cast(table.schema[column].dataType))
        bitset = table.groupBy(self._word().alias("_filter_word")).agg(
            bit_or(self._bits()).alias("_filter_bits")
        )
        self._table = broadcast(materialize(bitset, "key-filter"))

    def flag(self, df: DataFrame, name: str) -> DataFrame:
        """Add a boolean column that is false only when the row's key is definitely not in the filter."""
        probed = df.join(self._table, self._word() == col("_filter_word"), "left")
        bits_set = col("_filter_bits").bitwiseAND(self._bits()).eqNullSafe(self._bits())
        return probed.withColumn(name, bits_set & col(self._column).isNotNull()).drop(
            "_filter_word", "_filter_bits"
        )

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.flag(df, "_may_match").filter("_may_match").drop("_may_match")

    def _word(self) -> Column:
        return pmod(self._hash, lit(self._words))

    def _bits(self) -> Column:
        first_bit, second_bit, third_bit = (
            call_function(
                "shiftleft",
                lit(1).cast("bigint"),
                shiftright(self._hash, shift).bitwiseAND(63),
            )
            for shift in (40, 46, 52)
        )
        return first_bit.bitwiseOR(second_bit).bitwiseOR(third_bit)
