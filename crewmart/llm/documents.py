"""Shared input and output helpers for document operators.

An operator returns its input rows with result columns added, replacing any existing columns of the same
name. Intermediate steps use a narrow projection to avoid conflicts with other input columns.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    struct,
    unhex,
    xxhash64,
)

from crewmart.operators.joins import fits_broadcast
from crewmart.operators.key_filter import KeyBloomFilter
from crewmart.sources.scratch import materialize


def sanitize_utf8(column: str) -> Column:
    """Return a text column as valid UTF-8, replacing invalid byte sequences with U+FFFD and nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def row_key(id_col: str, text_col: str) -> Column:
    """Build a 16-byte hash key that distinguishes rows even when IDs are null or duplicated.

    Rows share a key only if they have the same ID and text, in which case every operator gives them
    the same result. Unlike a row number, the key is deterministic across task retries.
    """
    return unhex(
        concat(*(lpad(F.hex(xxhash64(name)), 16, "0") for name in (id_col, text_col)))
    )


def select_keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select the ``key`` and sanitized ``text`` of each row."""
    return docs.select(
        row_key(id_col, text_col).alias("key"), sanitize_utf8(text_col).alias("text")
    )


def with_texts(keyed_rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``text`` onto a materialized table with one row per ``key``, using a Bloom filter to reduce the shuffle."""
    return (
        KeyBloomFilter(keyed_rows, "key")
        .keep(texts)
        .dropDuplicates(["key"])
        .join(keyed_rows, "key")
    )


def join_results(df: DataFrame, key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``key``. Unmatched rows get nulls."""
    temp_key_col = _temp_column_name()
    keyed_results = results.withColumnRenamed("key", temp_key_col)
    return (
        df.withColumn(temp_key_col, key)
        .drop(*keyed_results.drop(temp_key_col).columns)
        .join(keyed_results, temp_key_col, "left")
        .drop(temp_key_col)
    )


def exclude_keys(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Anti join ``df`` against the ``key`` column of ``keys``, returning the remaining rows unchanged.

    Small key sets are broadcast. For larger ones, only rows that pass a Bloom filter on the keys are shuffled.
    """
    excluded_keys = materialize(keys.select("key"), "keys")
    packed = _pack_rows(df, key)
    if fits_broadcast(excluded_keys):
        return packed.join(broadcast(excluded_keys), "key", "anti").select("row.*")
    flagged = KeyBloomFilter(excluded_keys, "key").flag(packed, "suspect")
    false_positives = flagged.filter("suspect").join(excluded_keys, "key", "anti")
    return flagged.filter("NOT suspect").unionByName(false_positives).select("row.*")


def select_one_row_per_key(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return one unchanged row per ``key`` value in ``keys``, using a Bloom filter to reduce the shuffle."""
    candidates = KeyBloomFilter(keys, "key").keep(_pack_rows(df, key))
    return candidates.dropDuplicates(["key"]).join(keys, "key", "semi").select("row.*")


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_col = _temp_column_name()
    staged = df.withColumn(temp_col, struct_col)
    return staged.withColumns(
        {name: col(temp_col)[name] for name in staged.schema[temp_col].dataType.names}
    ).drop(temp_col)


def _pack_rows(df: DataFrame, key: Column) -> DataFrame:
    return df.select(key.alias("key"), struct("*").alias("row"))


def _temp_column_name() -> str:
    return f"slot_{uuid.uuid4().hex}"
