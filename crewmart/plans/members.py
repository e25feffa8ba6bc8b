"""All dimensions as one long-format table, and lookups between descriptions and surrogate keys.

Storing the dimension name in a column lets all eight dimensions share one scan and one shuffle.
Throughout, ``member`` is the normalized description and ``member_desc`` is the stored spelling.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from crewmart.functions.text import fold
from crewmart.model import DEPARTMENT, DIMENSIONS, POSITION, SITUATION, Dimension
from crewmart.operators.joins import lookup, coalesce_if_small
from crewmart.sources.warehouse import Tables

MEMBER_NATURAL_KEY = ["dimension", "member"]
MEMBER_SURROGATE_KEY = ["dimension", "member_id"]

ATTRIBUTES = dict(
    attribute for dimension in DIMENSIONS for attribute in dimension.attributes
)

# The additional source field that describes a dimension's member, besides its description.
COMPANION_FIELDS = {POSITION: DEPARTMENT.description, SITUATION: SITUATION.key}


def read_stored_members(
    tables: Tables, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Read the dimension tables into one long-format DataFrame, treating missing tables as empty."""
    columns = {
        name: sql_type for dim in dimensions for name, sql_type in dim.columns.items()
    } | ATTRIBUTES
    df = coalesce_if_small(
        tables.read_together([dim.table for dim in dimensions], columns)
    )
    cases = " ".join(
        f"""WHEN '{dim.table}'
            THEN struct('{dim.name}' AS dimension, {dim.key} AS member_id, {dim.description} AS member_desc)"""
        for dim in dimensions
    )
    members = df.selectExpr(f"CASE table_name {cases} END AS own", *ATTRIBUTES)
    return members.select("own.*", *ATTRIBUTES, fold("own.member_desc").alias("member"))


def to_dimension_table(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Select one dimension's rows from the long-format table, using that dimension's schema."""
    dimension_members = members.filter(f"dimension = '{dimension.name}'")
    return dimension_members.selectExpr(
        f"member_id AS {dimension.key}",
        f"member_desc AS {dimension.description}",
        *dict(dimension.attributes),
    )


def lookup_ids(members: DataFrame) -> DataFrame:
    """Return the smallest surrogate key for each dimension and normalized description as ``lookup_id``."""
    return (
        members.filter("member IS NOT NULL")
        .groupBy(*MEMBER_NATURAL_KEY)
        .agg(F.min("member_id").alias("lookup_id"))
    )


def unpivot_descriptions(
    records: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per record and dimension, with the raw ``text``, max ``width`` and ``companion`` field."""
    stack_args = ", ".join(
        f"'{dim.name}', {dim.description}, {dim.width}, {COMPANION_FIELDS.get(dim, 'string(NULL)')}"
        for dim in dimensions
    )
    return records.selectExpr(
        *keep,
        f"stack({len(dimensions)}, {stack_args}) AS (dimension, text, width, companion)",
    )


def count_raw_descriptions(records: DataFrame) -> DataFrame:
    """Return each dimension's distinct raw descriptions with their ``row_count``, ``member`` and ``usable`` flag."""
    counts = (
        unpivot_descriptions(records)
        .groupBy("dimension", "text", "width")
        .agg(count("*").alias("row_count"))
    )
    return counts.withColumns(
        {"member": fold("text"), "usable": is_valid_description()}
    )


def is_valid_description(text_col: str = "text", width: str | int = "width") -> Column:
    """Return whether a description is non-null and fits its column width, ignoring trailing spaces."""
    return expr(f"{text_col} IS NOT NULL AND length(rtrim({text_col})) <= {width}")


def unpivot_foreign_keys(
    df: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and dimension, with the referenced ``member_id``."""
    stack_args = ", ".join(
        f"'{dimension.name}', {dimension.key}" for dimension in dimensions
    )
    return df.selectExpr(
        *keep, f"stack({len(dimensions)}, {stack_args}) AS (dimension, member_id)"
    )


def count_member_references(
    df: DataFrame, count_col: str, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Count the rows that reference each member, in a column named by ``count_col``."""
    return (
        unpivot_foreign_keys(df, dimensions)
        .groupBy(*MEMBER_SURROGATE_KEY)
        .agg(count("*").alias(count_col))
    )


def with_dimension_keys(
    records: DataFrame, tables: Tables, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add each description's lookup ID as ``<dimension>_key``, or null if no member matches."""
    for dimension in dimensions:
        join_key = f"{dimension.name}_member"
        normalized = fold(dimension.description).alias(join_key)
        members = coalesce_if_small(tables.or_empty(dimension.table))
        keys = members.groupBy(normalized).agg(
            expr(f"min({dimension.key}) AS {dimension.name}_key")
        )
        records = lookup(records.select("*", normalized), keys, [join_key])
    return records.drop(*(f"{dimension.name}_member" for dimension in dimensions))


def with_descriptions(
    df: DataFrame, tables: Tables, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add the member description for each foreign key, or null if no member matches."""
    for dimension in dimensions:
        df = lookup(
            df,
            tables[dimension.table].select(dimension.key, dimension.description),
            [dimension.key],
        )
    return df


def with_normalized_descriptions(
    df: DataFrame, tables: Tables, dimensions: Sequence[Dimension]
) -> DataFrame:
    """Add descriptions as ``with_descriptions`` does, normalized for comparison."""
    enriched = with_descriptions(df, tables, dimensions)
    return enriched.withColumns(
        {dim.description: fold(dim.description) for dim in dimensions}
    )
