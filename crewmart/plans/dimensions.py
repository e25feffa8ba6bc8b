"""Refresh dimensions from an extract: preserve existing keys, assign new ones and delete missing members."""

import logging
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    when,
)

from crewmart.functions.derived import map_values
from crewmart.functions.text import fold, parse_integer
from crewmart.model import (
    CITIZENSHIP,
    CONTRACT_TYPE,
    DEPARTMENT,
    DIMENSIONS,
    MARITAL_STATUS,
    NEW_MEMBERS,
    PINNED_POSITIONS,
    POSITION,
    RACE,
    SHIFT,
    SHIFT_TIMES,
    SITUATION,
    SNAPSHOTS,
    STAGING,
    Dimension,
)
from crewmart.operators.duplicates import most_frequent
from crewmart.operators.joins import fits_one_task, lookup, union_all, coalesce_if_small
from crewmart.operators.merge import (
    DELETE,
    INSERT,
    any_column_differs,
    merge_snapshot,
    get_post_merge_rows,
)
from crewmart.operators.ranking import add_row_numbers
from crewmart.plans.members import (
    ATTRIBUTES,
    MEMBER_NATURAL_KEY,
    to_dimension_table,
    is_valid_description,
    lookup_ids,
    unpivot_descriptions,
    read_stored_members,
)
from crewmart.session import run_concurrently
from crewmart.sources.frames import create_literal_df
from crewmart.sources.scratch import materialize
from crewmart.sources.warehouse import LAST_KEYS, Draft, Tables, Warehouse, open_tables

KEY_COLUMNS = {"dimension": "string", "member": "string", "member_id": "bigint"}

# Maps dimension -> member -> preassigned surrogate key.
PreassignedKeys = dict[str, dict[str, int]]

log = logging.getLogger(__name__)


class RowCounts(NamedTuple):
    """Row counts for one table load. ``matched`` counts retained rows, whether updated or not."""

    inserted: int = 0
    matched: int = 0
    deleted: int = 0


def discover_members(
    records_df: DataFrame, dimensions: Sequence[Dimension], keep_null: bool = False
) -> DataFrame:
    """Extract the distinct members of all the given dimensions in a single scan of the records.

    Each member has a representative spelling, a ``row_count``, its most frequent normalized ``companion``
    and a ``conflict`` flag for multiple companions. Position rows count only if their department is valid;
    a position with no valid department has a null companion. ``keep_null`` treats null descriptions as a member.
    """
    counts_df = (
        unpivot_descriptions(records_df, dimensions)
        .groupBy("dimension", "text", "width", "companion")
        .count()
    )
    is_member = is_valid_description() | (isnull("text") & lit(keep_null))
    is_countable = (col("dimension") != POSITION.name) | is_valid_description(
        "companion", DEPARTMENT.width
    )
    pairs_df = (
        counts_df.filter(is_member)
        .withColumns(
            {
                "companion": when(is_countable, col("companion")),
                "count": col("count") * is_countable.cast("int"),
            }
        )
        .groupBy(
            "dimension",
            fold("text").alias("member"),
            fold("companion").alias("companion"),
        )
        .agg(
            F.sum("count").alias("row_count"),
            most_frequent("left(text, width)", "count").alias("member_desc"),
        )
    )
    return pairs_df.groupBy(*MEMBER_NATURAL_KEY).agg(
        most_frequent("member_desc", "row_count").alias("member_desc"),
        most_frequent("companion", "row_count").alias("companion"),
        expr("count(companion) > 1 AS conflict"),
        expr("sum(row_count) AS row_count"),
    )


def last_keys(
    tables: Tables, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[str, int]:
    """Return the highest surrogate key ever assigned in each dimension.

    The warehouse state tracks this high-water mark because the member that held it may have been
    deleted. Externally created tables fall back to their highest stored key.
    """
    tracked_keys = tables.state.get(LAST_KEYS, {})
    max_keys = {
        dimension.name: tracked_keys.get(dimension.name, 0) for dimension in dimensions
    }
    if untracked_dims := [
        dim
        for dim in dimensions
        if dim.name not in tracked_keys and dim.table in tables
    ]:
        max_keys.update(
            read_stored_members(tables, untracked_dims)
            .groupBy("dimension")
            .max("member_id")
            .collect()
        )
    return max_keys


def plan_dimensions(
    tables: Tables,
    records_df: DataFrame,
    dimensions: Sequence[Dimension] = DIMENSIONS,
    *,
    insert_only: Sequence[Dimension] = (),
    keep_null: bool = False,
    keep_unplaced: bool = False,
) -> DataFrame:
    """Compute the dimension changes for the given records without modifying any table.

    Returns all existing and new members with their ``action`` and ``member_id``. Dimensions in
    ``insert_only`` get no updates or deletes, which suits partial extracts.
    Positions reference department keys, so they must be planned together with departments.

    A position that never appears with a valid department is not inserted. If it already exists, it
    is deleted unless ``keep_unplaced`` is set and its existing department is retained.
    """
    if POSITION in dimensions and DEPARTMENT not in dimensions:
        raise ValueError("positions can only be merged together with departments")
    members_df, max_keys = run_concurrently(
        tables.spark,
        lambda: coalesce_if_small(
            materialize(discover_members(records_df, dimensions, keep_null), "members")
        ),
        lambda: last_keys(tables, dimensions),
    )
    preassigned_keys = _get_preassigned_keys(
        members_df,
        [name for name in (DEPARTMENT.name, SITUATION.name) if max_keys.get(name) == 0],
    )
    merge = partial(
        _merge_members,
        tables,
        used=max_keys,
        claims=preassigned_keys,
        insert_only=insert_only,
        few=fits_one_task(members_df),
    )
    is_position = col("dimension") == POSITION.name

    source_df = _with_shift_times(members_df.filter(~is_position))
    stored_df = read_stored_members(
        tables, [dim for dim in dimensions if dim != POSITION]
    )
    changes_df = merge(
        stored_df,
        source_df,
        update_when=any_column_differs(["shift_start_time", "shift_end_time"]),
    )
    if POSITION not in dimensions:
        return changes_df

    departments_df = get_post_merge_rows(coalesce_if_small(changes_df)).filter(
        col("dimension") == DEPARTMENT.name
    )
    positions_df = _with_departments(
        members_df.filter(is_position & isnotnull("companion")), departments_df
    )
    stored_df = read_stored_members(tables, [POSITION])
    no_department_df = members_df.filter(is_position & isnull("companion"))
    retained_df = (
        _get_positions_with_retained_department(
            stored_df, no_department_df, departments_df
        )
        if keep_unplaced and not no_department_df.isEmpty()
        else None
    )
    # A newly assigned department key counts as a change, even if an orphaned position already referenced it.
    department_changed = f"{any_column_differs(['department_id'])} OR source.department_id > {max_keys[DEPARTMENT.name]}"
    return union_all(
        [
            changes_df,
            merge(
                stored_df,
                positions_df,
                update_when=department_changed,
                spared=retained_df,
            ),
        ]
    )


def write_dimensions(
    draft: Draft, changes_df: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[str, RowCounts]:
    """Write planned changes to the dimension tables, update the key high-water marks and return row counts."""
    changes_df = coalesce_if_small(changes_df)
    members_df = get_post_merge_rows(changes_df)
    summary_df = changes_df.groupBy("dimension").agg(
        F.max("member_id"),
        expr(f"count_if(action = '{INSERT}')"),
        expr(f"count_if(action NOT IN ('{INSERT}', '{DELETE}'))"),
        expr(f"count_if(action = '{DELETE}')"),
    )

    def write_dimension(dimension: Dimension) -> None:
        draft.replace(dimension.table, to_dimension_table(members_df, dimension))

    summary_rows, *_ = run_concurrently(
        draft.spark,
        summary_df.collect,
        *(partial(write_dimension, dim) for dim in dimensions),
    )
    max_keys = {name: key for name, key, *_ in summary_rows}
    counts = {
        name: RowCounts(*action_counts) for name, _, *action_counts in summary_rows
    }
    tracked_keys = draft.state.setdefault(LAST_KEYS, {})
    tracked_keys.update(
        {
            dim.name: max(tracked_keys.get(dim.name, 0), max_keys.get(dim.name, 0))
            for dim in dimensions
        }
    )
    return {
        dimension.table: counts.get(dimension.name, RowCounts())
        for dimension in dimensions
    }


def dim_department_merge(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the department dimension from the staged extract and return each member's merge action.

    Existing members are marked ``KEEP`` or ``DELETE``. New descriptions are marked ``INSERT`` and have
    a null ``stored_id``. Existing spellings are never updated.
    """
    return _refresh_dimensions(spark, folder, warehouse, [DEPARTMENT]).selectExpr(
        "member",
        "stored_id",
        "action",
        "member_id AS department_id",
        "member_desc AS department_desc",
    )


def dim_position_merge(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the positions, assigning each to its most frequent department, and return the changes.

    Pinned titles keep their fixed department. New departments are inserted first, and none are deleted.
    """
    changes_df = _refresh_dimensions(
        spark, folder, warehouse, [DEPARTMENT, POSITION], insert_only=[DEPARTMENT]
    )
    return changes_df.filter(col("dimension") == POSITION.name).selectExpr(
        "member",
        "stored_id",
        "action",
        "companion AS department",
        "conflict",
        "member_id AS position_id",
    )


def dim_shift_merge(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the shift dimension, deriving times from shift names, and return the changes.

    Times are updated only when non-null values differ, so irregular shifts keep their stored times.
    """
    return _refresh_dimensions(spark, folder, warehouse, [SHIFT]).selectExpr(
        "member",
        "stored_id",
        "action",
        "shift_start_time",
        "shift_end_time",
        "member_id AS shift_id",
    )


def dim_situation_merge(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the situation dimension using standard SQL null semantics and return the changes.

    A null description is a member that never matches, so each load deletes and reinserts it with a new key.
    """
    changes_df = _refresh_dimensions(
        spark, folder, warehouse, [SITUATION], keep_null=True
    )
    return changes_df.selectExpr(
        "member", "stored_id", "action", "member_id AS situation_id"
    )


def dim_attribute_merge(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh marital status, race, citizenship and contract type in one scan and return the changes.

    All valid descriptions are included, even from rows that the fact load would reject. Null
    descriptions do not create members.
    """
    changes_df = _refresh_dimensions(
        spark, folder, warehouse, [MARITAL_STATUS, RACE, CITIZENSHIP, CONTRACT_TYPE]
    )
    return changes_df.select("dimension", "member", "stored_id", "action", "member_id")


def surrogate_key_assignment(
    spark: SparkSession, folder: str, field: str = "employee_name"
) -> DataFrame:
    """Assign deterministic, gapless surrogate keys to a dimension as large as the workforce.

    Members are ordered by first snapshot date, then text, so later extracts never change earlier keys.
    """
    normalized_df = open_tables(spark, folder)[SNAPSHOTS].select(
        fold(field).alias("member"), "snapshot_date"
    )
    members_df = (
        normalized_df.filter("member <> ''")
        .groupBy("member")
        .agg(F.min("snapshot_date").alias("first_snapshot"))
    )
    return add_row_numbers(members_df, [], ["first_snapshot", "member"], "member_id")


def _refresh_dimensions(
    spark: SparkSession,
    folder: str,
    warehouse: str | None,
    dimensions: Sequence[Dimension],
    **options,
) -> DataFrame:
    source = open_tables(spark, folder)

    def refresh(draft: Draft) -> DataFrame:
        planned_df = plan_dimensions(draft, source[STAGING], dimensions, **options)
        write_dimensions(draft, planned_df, dimensions)
        return planned_df

    _, changes_df = Warehouse(spark, warehouse).start_from(source).update(refresh)
    return changes_df


def _merge_members(
    tables: Tables,
    stored: DataFrame,
    listed: DataFrame,
    update_when: str,
    used: dict[str, int],
    claims: PreassignedKeys,
    insert_only: Sequence[Dimension],
    few: bool,
    spared: DataFrame | None = None,
) -> DataFrame:
    """Merge the ``listed`` source members into ``stored``, never deleting a ``member_id`` in ``spared``.

    New members use the key preassigned in ``claims`` or reserved by a stream, if any. The rest are
    numbered in text order after the high-water mark in ``used``, skipping preassigned keys.
    """
    is_small = few and fits_one_task(stored)
    is_full_refresh = delete_when = (
        " AND ".join(f"dimension <> '{dimension.name}'" for dimension in insert_only)
        or "true"
    )
    if spared is not None:
        stored = lookup(
            stored, spared.selectExpr("member_id", "true AS spared"), ["member_id"]
        )
        delete_when += " AND spared IS NULL"
    merged_df = merge_snapshot(
        stored.withColumnRenamed("member_id", "stored_id"),
        listed,
        MEMBER_NATURAL_KEY,
        [name for name in listed.columns if name in ATTRIBUTES],
        update_when=f"{is_full_refresh} AND ({update_when})",
        delete_when=delete_when,
        source_is_unique=True,
    )
    preassigned_rows = [
        (dimension, *assignment)
        for dimension, member_keys in claims.items()
        for assignment in member_keys.items()
    ]
    reserved_keys_df = tables.or_empty(NEW_MEMBERS, KEY_COLUMNS).union(
        create_literal_df(tables.spark, preassigned_rows, KEY_COLUMNS)
    )
    keyed_df = lookup(merged_df, reserved_keys_df, MEMBER_NATURAL_KEY).withColumn(
        "member_id", coalesce("stored_id", "member_id")
    )
    flagged_df = keyed_df.withColumn("waiting", isnull("member_id"))
    numbered_df = add_row_numbers(
        flagged_df,
        ["dimension", "waiting"],
        ["member", "stored_id"],
        "place",
        known_small=is_small,
    )
    next_key = (
        map_values(col("dimension"), used) + col("place") + _count_skipped_keys(claims)
    )
    changes_df = numbered_df.withColumn("member_id", coalesce("member_id", next_key))
    return materialize(changes_df.drop("place", "waiting", "spared"), "changes")


def _count_skipped_keys(claims: PreassignedKeys) -> Column:
    """Count the preassigned keys below the ``place``-th available key in each row's dimension."""
    skipped_count = lit(0)
    for dimension, member_keys in claims.items():
        free_key_counts = lit(
            [key - rank for rank, key in enumerate(sorted(member_keys.values()), 1)]
        )
        count_below = size(
            F.filter(free_key_counts, lambda free_count: free_count < col("place"))
        )
        skipped_count = when(col("dimension") == dimension, count_below).otherwise(
            skipped_count
        )
    return skipped_count


def _get_preassigned_keys(
    members_df: DataFrame, new_dimensions: Sequence[str]
) -> PreassignedKeys:
    """Return the keys that an initial load must assign to specific members because other data references them.

    The fact table takes 16-bit status codes from the extract, so each code is assigned to its most frequent
    description. A pinned title's department ID is assigned to that title's most frequent department.
    Keys must be gapless and each member has only one, so some assignments are impossible. These are logged.
    """
    if not new_dimensions:
        return {}
    situations_df = members_df.filter(col("dimension") == SITUATION.name).select(
        *MEMBER_NATURAL_KEY,
        "row_count",
        parse_integer(col("companion"), "smallint").alias("claimed_key"),
    )
    departments_df = members_df.filter(col("dimension") == POSITION.name).select(
        lit(DEPARTMENT.name),
        "companion",
        "row_count",
        map_values(col("member"), PINNED_POSITIONS),
    )
    candidates_df = situations_df.union(departments_df).filter(
        (col("claimed_key") > 0) & col("dimension").isin(*new_dimensions)
    )
    assignments_df = candidates_df.groupBy("dimension", "claimed_key").agg(
        most_frequent("member", "row_count").alias("member")
    )
    member_counts_df = members_df.groupBy("dimension").count()
    preassigned_keys: PreassignedKeys = {}
    rejected_assignments = []
    for dimension, key, member, member_count in sorted(
        assignments_df.dropna().join(member_counts_df, "dimension").collect()
    ):
        if key <= member_count and member not in preassigned_keys.get(dimension, ()):
            preassigned_keys.setdefault(dimension, {})[member] = key
        else:
            rejected_assignments.append(f"{dimension} {key} ({member})")
    if rejected_assignments:
        log.warning(
            "these keys could not go to the members that the extract uses them for: %s",
            ", ".join(rejected_assignments),
        )
    return preassigned_keys


def _get_positions_with_retained_department(
    stored: DataFrame, source_df: DataFrame, departments_df: DataFrame
) -> DataFrame:
    """Return the ``member_id`` of each stored position in ``source_df`` whose stored department is retained."""
    retained_ids_df = departments_df.selectExpr("stored_id AS department_id")
    return (
        stored.join(source_df, MEMBER_NATURAL_KEY, "semi")
        .join(retained_ids_df, "department_id", "semi")
        .select("member_id")
        .distinct()
    )


def _with_shift_times(members_df: DataFrame) -> DataFrame:
    shift_name = expr(f"if(dimension = '{SHIFT.name}', member, NULL)")
    return members_df.withColumns(
        {
            "shift_start_time": map_values(
                shift_name, {name: start for name, (start, _) in SHIFT_TIMES.items()}
            ),
            "shift_end_time": map_values(
                shift_name, {name: end for name, (_, end) in SHIFT_TIMES.items()}
            ),
        }
    )


def _with_departments(positions_df: DataFrame, departments_df: DataFrame) -> DataFrame:
    """Add ``department_id`` to each position. A pinned department applies only if it is stored and retained."""
    stored_departments_df = departments_df.filter("stored_id IS NOT NULL").selectExpr(
        "stored_id AS pinned_id", "member AS home"
    )
    pinned_df = positions_df.withColumn(
        "pinned_id", map_values(col("member"), PINNED_POSITIONS)
    )
    resolved_df = lookup(pinned_df, stored_departments_df, ["pinned_id"]).withColumns(
        {
            "companion": coalesce("home", "companion"),
            "conflict": expr("conflict AND home IS NULL"),
        }
    )
    department_keys_df = lookup_ids(departments_df).selectExpr(
        "member AS companion", "lookup_id AS department_id"
    )
    return lookup(
        resolved_df.drop("pinned_id", "home"), department_keys_df, ["companion"]
    )
