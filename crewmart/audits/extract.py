"""Data quality audits to run on the staged extract before loading it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, expr

from crewmart.functions.records import (
    VALIDATION_RULES,
    normalize_columns,
    value,
    with_parsed_values,
)
from crewmart.functions.text import fold
from crewmart.model import FACT, FIELDS, PINNED_POSITIONS, SITUATION, STAGING
from crewmart.operators.duplicates import most_frequent, find_duplicate_keys
from crewmart.operators.joins import lookup
from crewmart.operators.sampling import sample_per_group
from crewmart.plans.members import lookup_ids, read_stored_members
from crewmart.sources.frames import create_literal_df
from crewmart.sources.warehouse import open_tables


def staging_field_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List every staged field that is missing, too long or unparseable, with its raw value.

    Each row appears once per invalid field. Valid rows are omitted.
    """
    violations_sql = ", ".join(
        f"if({condition}, '{name}:{error_type}', NULL)"
        for error_type, conditions in VALIDATION_RULES.items()
        for name, condition in conditions.items()
    )
    raw_value_cases = " ".join(f"WHEN '{name}' THEN {name}" for name in FIELDS)
    return (
        with_parsed_values(open_tables(spark, folder)[STAGING])
        .selectExpr("*", f"concat_ws(',', {violations_sql}) AS findings")
        .selectExpr("*", "explode(split(nullif(findings, ''), ',')) AS finding")
        .selectExpr(
            "row_id",
            "substring_index(finding, ':', 1) AS field_name",
            "substring_index(finding, ':', -1) AS problem",
            f"CASE field_name {raw_value_cases} END AS raw_value",
        )
    )


def staging_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the raw text of all 18 fields in one scan: nulls, blanks, cardinality, length and top value.

    The counts are exact. Where ``folded_count`` is below ``distinct_count``, some values differ only in
    case or trailing spaces.
    """
    unpivoted_df = open_tables(spark, folder)[STAGING].unpivot(
        [], list(FIELDS), "field_name", "text"
    )
    value_counts_df = unpivoted_df.groupBy("field_name", "text").count()
    profile_df = value_counts_df.groupBy("field_name").agg(
        expr("sum(count) AS row_count"),
        expr("sum(if(text IS NULL, count, 0)) AS null_count"),
        expr("sum(if(rtrim(text) = '', count, 0)) AS blank_count"),
        expr("count(text) AS distinct_count"),
        count_distinct(fold("text")).alias("folded_count"),
        expr("max(length(rtrim(text))) AS max_length"),
        most_frequent("text", "count").alias("top_value"),
        expr("max(if(text IS NULL, 0, count)) AS top_count"),
    )
    # Left join from the field list so that an empty extract still produces 18 rows.
    fields_df = create_literal_df(
        spark, [(name,) for name in FIELDS], {"field_name": "string"}
    )
    count_cols = [name for name in profile_df.columns if name.endswith("_count")]
    return fields_df.join(profile_df, "field_name", "left").fillna(0, count_cols)


def staging_repeated_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate employee ids in staging and report their effect on a plain SQL MERGE.

    ``versions`` is 1 for exact duplicates. Only rows with duplicate ids are shuffled with all their columns.
    """
    tables = open_tables(spark, folder)
    staged_df = tables[STAGING].withColumn("emp_id", value("emp_id"))
    duplicates_df = (
        lookup(
            staged_df, find_duplicate_keys(staged_df, ["emp_id"]), ["emp_id"], "semi"
        )
        .groupBy(*FIELDS)
        .agg(
            expr("count(*) AS copies"),
            expr("min(row_id) AS first_id"),
            expr("max(row_id) AS last_id"),
        )
        .groupBy("emp_id")
        .agg(
            expr("sum(copies) AS staged_rows"),
            expr("count(*) AS versions"),
            expr("min(first_id) AS first_row_id"),
            expr("max(last_id) AS last_row_id"),
        )
    )
    stored_counts_df = tables.or_empty(FACT).groupBy("emp_id").count()
    return duplicates_df.join(stored_counts_df, "emp_id", "left").selectExpr(
        "* EXCEPT (count)",
        "coalesce(count, 0) AS stored_rows",
        "if(count > 0, 'aborts_merge', 'inserts_copies') AS effect",
    )


def position_department_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find job titles staged under multiple departments and flag the department a load would choose.

    Pinned titles are excluded, since their department does not depend on the extract.
    """
    normalized_df = (
        open_tables(spark, folder)[STAGING]
        .select(*normalize_columns("position_desc", "department_desc"))
        .dropna()
    )
    pair_counts_df = (
        normalized_df.filter(~col("position_desc").isin(*PINNED_POSITIONS))
        .groupBy("position_desc", "department_desc")
        .agg(count("*").alias("row_count"))
    )
    title_stats_df = pair_counts_df.groupBy("position_desc").agg(
        expr("sum(row_count) AS title_rows"),
        expr("count(*) AS departments"),
        most_frequent("department_desc", "row_count").alias("main"),
    )
    return lookup(
        pair_counts_df,
        title_stats_df.filter("departments > 1"),
        ["position_desc"],
        "inner",
    ).selectExpr(
        "position_desc",
        "department_desc",
        "row_count",
        "row_count / title_rows AS share",
        "departments",
        "department_desc = main AS is_main",
    )


def situation_code_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each staged status code and its description with the situation dimension.

    The fact table uses the code as a foreign key, so a code with a different meaning in the dimension distorts reports.
    """
    tables = open_tables(spark, folder)
    members_df = read_stored_members(tables, [SITUATION])
    code_lookup_df = members_df.selectExpr(
        "member_id AS situation_id",
        "member_desc AS stored_desc",
        "member",
        "true AS known",
    )
    desc_lookup_df = lookup_ids(members_df).selectExpr(
        "member AS situation_desc", "lookup_id"
    )
    staged_df = (
        tables[STAGING]
        .groupBy(value("situation_id"), *normalize_columns("situation_desc"))
        .count()
    )
    verdict_expr = """
        CASE WHEN situation_id IS NULL THEN 'no_code'
             WHEN known IS NULL THEN 'unknown_code'
             WHEN member = situation_desc THEN 'agrees'
             WHEN lookup_id IS NOT NULL THEN 'other_member'
             ELSE 'unknown_description'
        END AS verdict"""
    joined_df = staged_df.join(code_lookup_df, "situation_id", "left").join(
        desc_lookup_df, "situation_desc", "left"
    )
    return joined_df.selectExpr(
        "situation_id",
        "situation_desc",
        "count AS row_count",
        "stored_desc",
        "lookup_id",
        verdict_expr,
    )


def stratified_audit_sample(
    spark: SparkSession, folder: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` staged rows, stratified by department, for manual review.

    The sample is deterministic for a given seed. ``weight`` is the number of rows each sampled row represents.
    """
    staged_df = open_tables(spark, folder)[STAGING].select(
        "row_id", "emp_id", *normalize_columns("department_desc")
    )
    return sample_per_group(
        staged_df, ["department_desc"], "row_id", one_in, seed
    ).selectExpr(
        "row_id",
        "emp_id",
        "department_desc",
        "group_rows AS stratum_rows",
        "group_rows / sample_rows AS weight",
    )
