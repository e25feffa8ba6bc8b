"""Deduplicate dimension members that have the same normalized description."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from crewmart.model import DEPARTMENT, DIMENSIONS, FACT, POSITION, Dimension
from crewmart.operators.joins import lookup
from crewmart.plans.dimensions import last_keys
from crewmart.plans.members import (
    MEMBER_NATURAL_KEY,
    lookup_ids,
    read_stored_members,
    count_member_references,
)
from crewmart.session import run_concurrently
from crewmart.sources.scratch import materialize
from crewmart.sources.warehouse import LAST_KEYS, Draft, Warehouse, open_tables


def repair_duplicates(draft: Draft) -> DataFrame:
    """Keep the smallest key for each normalized description and remap foreign keys from the duplicates to it.

    Returns each ``dropped_id`` with its ``kept_id``. Dropped keys are never reused.
    """
    members = read_stored_members(draft)
    duplicates = members.join(lookup_ids(members), MEMBER_NATURAL_KEY).filter(
        "member_id <> lookup_id"
    )
    key_mapping, draft.state[LAST_KEYS] = run_concurrently(
        draft.spark,
        lambda: materialize(
            duplicates.selectExpr(
                *MEMBER_NATURAL_KEY, "member_id AS dropped_id", "lookup_id AS kept_id"
            ),
            "moves",
        ),
        lambda: last_keys(draft),
    )
    affected_dimensions = {
        row.dimension for row in key_mapping.select("dimension").distinct().collect()
    }

    def get_key_mapping(dimension: Dimension) -> DataFrame:
        return key_mapping.filter(col("dimension") == dimension.name).selectExpr(
            f"dropped_id AS {dimension.key}", "kept_id"
        )

    def remap_foreign_keys(df: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
        for dimension in (dim for dim in dimensions if dim.name in affected_dimensions):
            joined = lookup(df, get_key_mapping(dimension), [dimension.key])
            df = joined.withColumn(
                dimension.key, coalesce("kept_id", dimension.key)
            ).select(*df.columns)
        return df

    def repair_dimension(dimension: Dimension) -> None:
        df = draft.or_empty(dimension.table)
        if dimension.name in affected_dimensions:
            df = lookup(df, get_key_mapping(dimension), [dimension.key], "anti")
        draft.replace(
            dimension.table,
            remap_foreign_keys(df, [DEPARTMENT]) if dimension == POSITION else df,
        )

    run_concurrently(
        draft.spark,
        lambda: draft.replace(FACT, remap_foreign_keys(draft[FACT], DIMENSIONS)),
        *(partial(repair_dimension, dimension) for dimension in DIMENSIONS),
    )
    return key_mapping


def dim_duplicate_repair(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish a copy of the star schema with deduplicated dimensions and return each dropped member.

    ``fact_rows_moved`` counts the fact rows that referenced the dropped key, and ``fact_rows_after``
    counts those that now reference the surviving key.
    """
    target = Warehouse(spark, warehouse).start_from(open_tables(spark, folder))
    repaired, key_mapping = target.update(repair_duplicates)
    counts_before = count_member_references(
        target.read(repaired.release - 1)[FACT], "fact_rows_moved"
    )
    counts_after = count_member_references(repaired[FACT], "fact_rows_after")
    return (
        key_mapping.join(
            counts_before.withColumnRenamed("member_id", "dropped_id"),
            ["dimension", "dropped_id"],
            "left",
        )
        .join(
            counts_after.withColumnRenamed("member_id", "kept_id"),
            ["dimension", "kept_id"],
            "left",
        )
        .fillna(0, ["fact_rows_moved", "fact_rows_after"])
        .select(
            "dimension",
            "dropped_id",
            "kept_id",
            "member",
            "fact_rows_moved",
            "fact_rows_after",
        )
    )
