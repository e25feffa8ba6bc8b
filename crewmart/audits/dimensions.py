"""Audits that preview the impact of the staged extract on the dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, rtrim

from crewmart.model import DEPARTMENT, DIMENSIONS, FACT, POSITION, SMALLINT_MAX, STAGING
from crewmart.operators.duplicates import earliest, most_frequent
from crewmart.operators.joins import union_all
from crewmart.operators.similarity import edit_distance_join
from crewmart.plans.members import (
    MEMBER_NATURAL_KEY,
    MEMBER_SURROGATE_KEY,
    lookup_ids,
    count_raw_descriptions,
    read_stored_members,
    count_member_references,
)
from crewmart.sources.frames import create_literal_df
from crewmart.sources.scratch import materialize
from crewmart.sources.warehouse import LAST_KEYS, open_tables


def dim_member_discovery(spark: SparkSession, folder: str) -> DataFrame:
    """List the members of every dimension found in the extract, with their spellings and existing keys.

    Missing and overlong descriptions are included with ``usable`` set to false, so each dimension's row counts
    sum to the extract's row count. A member without a ``lookup_id`` is not stored yet.
    """
    tables = open_tables(spark, folder)
    grouped_by_member = count_raw_descriptions(tables[STAGING]).groupBy(
        *MEMBER_NATURAL_KEY
    )
    staged_members_df = grouped_by_member.agg(
        expr("sum(row_count) AS row_count"),
        expr("count(text) AS spellings"),
        most_frequent("text", "row_count").alias("usual_spelling"),
        expr("bool_or(usable) AS usable"),
    )
    return staged_members_df.join(
        lookup_ids(read_stored_members(tables)), MEMBER_NATURAL_KEY, "left"
    )


def lookup_case_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Show which spellings would resolve to a different key, or none, with a case-sensitive lookup.

    ``lookup_id`` is the key a load resolves to, and ``exact_id`` is the key of the case-sensitive match.
    """
    tables = open_tables(spark, folder)
    members_df = read_stored_members(tables)
    usable_df = count_raw_descriptions(tables[STAGING]).filter("usable")
    staged_df = usable_df.groupBy(
        *MEMBER_NATURAL_KEY, rtrim("text").alias("spelling")
    ).agg(expr("sum(row_count) AS row_count"))
    grouped_by_spelling = members_df.groupBy(
        "dimension", rtrim("member_desc").alias("spelling")
    )
    exact_ids_df = grouped_by_spelling.agg(F.min("member_id").alias("exact_id"))
    effect_expr = """
        CASE WHEN lookup_id IS NULL THEN 'new_either_way'
             WHEN exact_id IS NULL THEN 'match_lost'
             ELSE if(exact_id = lookup_id, 'same', 'other_member')
        END AS effect"""
    joined_df = staged_df.join(lookup_ids(members_df), MEMBER_NATURAL_KEY, "left").join(
        exact_ids_df, ["dimension", "spelling"], "left"
    )
    return joined_df.selectExpr(
        "dimension", "spelling", "row_count", "lookup_id", "exact_id", effect_expr
    )


def dim_spelling_suggestions(
    spark: SparkSession, folder: str, max_distance: int = 2
) -> DataFrame:
    """Suggest the closest dimension member by edit distance for each unmatched description.

    A description with no member within ``max_distance`` edits has no suggestion and is probably new.
    """
    tables = open_tables(spark, folder)
    members_df = read_stored_members(tables).filter("member IS NOT NULL")
    grouped_by_member = (
        count_raw_descriptions(tables[STAGING])
        .filter("member IS NOT NULL")
        .groupBy(*MEMBER_NATURAL_KEY)
    )
    unmatched_df = grouped_by_member.agg(expr("sum(row_count) AS row_count")).join(
        members_df, MEMBER_NATURAL_KEY, "anti"
    )
    unmatched_df = materialize(
        unmatched_df.withColumnRenamed("member", "probe"), "unknown"
    )
    candidates_df = members_df.selectExpr(
        "dimension", "member AS entry", "member_id", "member_desc"
    )
    fuzzy_matches_df = edit_distance_join(
        unmatched_df.drop("row_count"), candidates_df, ["dimension"], max_distance
    )
    best_matches_df = earliest(
        fuzzy_matches_df, ["dimension", "probe"], ["distance", "member_id"]
    )
    return unmatched_df.join(
        best_matches_df, ["dimension", "probe"], "left"
    ).selectExpr(
        "dimension",
        "probe AS description",
        "row_count",
        "member_id AS suggested_id",
        "member_desc AS suggested_desc",
        "distance",
    )


def dim_blocked_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """List the members the extract would delete, with counts of the stored rows that still reference them.

    A database that prunes dimensions before refreshing the fact table would fail on each ``blocked`` member.
    """
    tables = open_tables(spark, folder)
    pending_deletes_df = read_stored_members(tables).join(
        count_raw_descriptions(tables[STAGING]).filter("usable"),
        MEMBER_NATURAL_KEY,
        "anti",
    )
    return (
        pending_deletes_df.join(
            count_member_references(tables[FACT], "fact_rows"),
            MEMBER_SURROGATE_KEY,
            "left",
        )
        .join(
            count_member_references(
                tables[POSITION.table], "position_rows", [DEPARTMENT]
            ),
            MEMBER_SURROGATE_KEY,
            "left",
        )
        .fillna(0, ["fact_rows", "position_rows"])
        .selectExpr(*MEMBER_SURROGATE_KEY, "member_desc", "fact_rows", "position_rows")
        .withColumn("blocked", expr("fact_rows + position_rows > 0"))
    )


def dim_key_headroom(
    spark: SparkSession, folder: str, key_limit: int = SMALLINT_MAX
) -> DataFrame:
    """Report the surrogate keys left per dimension after this extract, and how many similar loads they would cover.

    Keys of deleted members are never reused, so misspellings alone can exhaust a 16-bit key column.
    """
    tables = open_tables(spark, folder)
    members_df = read_stored_members(tables)
    new_members_df = (
        count_raw_descriptions(tables[STAGING])
        .filter("usable")
        .select(*MEMBER_NATURAL_KEY)
        .distinct()
        .join(members_df, MEMBER_NATURAL_KEY, "anti")
    )
    last_keys = tables.state.get(LAST_KEYS, {})
    dimensions_df = create_literal_df(
        spark,
        [(dimension.name, last_keys.get(dimension.name)) for dimension in DIMENSIONS],
        {"dimension": "string", "last_key": "bigint"},
    )
    key_usage_df = (
        union_all(
            [dimensions_df, members_df.select(*MEMBER_SURROGATE_KEY), new_members_df]
        )
        .groupBy("dimension")
        .agg(
            expr("count(member_id) AS members"),
            expr("coalesce(max(greatest(member_id, last_key)), 0) AS largest_id"),
            expr("count(member) AS new_members"),
        )
    )
    return key_usage_df.selectExpr(
        "*",
        "largest_id + new_members AS largest_after",
        f"{key_limit} - largest_after AS ids_left",
        "ids_left < 0 AS overflows",
        "CASE WHEN overflows THEN 0 WHEN new_members > 0 THEN ids_left DIV new_members END AS loads_left",
    )
