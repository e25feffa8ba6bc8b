"""Merge a full snapshot into a table stored as plain files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crewmart.operators.duplicates import find_duplicate_keys

INSERT = "INSERT"
UPDATE = "UPDATE"
KEEP = "KEEP"
DELETE = "DELETE"


class DuplicateKeyError(ValueError):
    """Raised when multiple source rows share a key, making the merge ambiguous."""


def merge_snapshot(
    target: DataFrame,
    source: DataFrame,
    key_cols: Sequence[str],
    update_cols: Sequence[str] = (),
    *,
    update_when: str | None = None,
    delete_when: str = "true",
    source_is_unique: bool = False,
) -> DataFrame:
    """Merge ``source`` into ``target`` and label each resulting row with an ``action``.

    * ``INSERT``: an unmatched source row, with its source values.
    * ``UPDATE``: a matched target row that satisfies ``update_when``. Its ``update_cols`` take the
      source values, including nulls. The condition defaults to ``any_column_differs(update_cols)``.
    * ``DELETE``: an unmatched target row that satisfies ``delete_when``, with its values unchanged.
    * ``KEEP``: any other target row, with its values unchanged.

    Conditions are SQL expressions using the aliases ``target`` and ``source``. Null keys never match.
    Columns present on only one side are passed through.

    Duplicate keys in ``source`` raise ``DuplicateKeyError``, since they would update a row twice.
    Set ``source_is_unique`` to skip this check if the source is already grouped by the key.
    """
    if not source_is_unique and (
        duplicate := find_duplicate_keys(source, key_cols).first()
    ):
        raise DuplicateKeyError(
            f"the source of a merge repeats keys, such as {duplicate.asDict()}"
        )
    joined_df = (
        target.selectExpr("*", "true AS _stored")
        .alias("target")
        .join(
            source.selectExpr("*", "true AS _listed").alias("source"),
            list(key_cols),
            "full_outer",
        )
    )
    action_expr = f"""
        CASE WHEN _stored IS NULL THEN '{INSERT}'
             WHEN _listed IS NULL THEN if({delete_when}, '{DELETE}', '{KEEP}')
             ELSE if({update_when or any_column_differs(update_cols)}, '{UPDATE}', '{KEEP}')
        END"""
    target_cols = target.columns
    source_cols = source.columns

    def build_column_expr(name: str) -> str:
        if name in key_cols or name not in target_cols or name not in source_cols:
            return f"`{name}`"
        use_source = (
            f"{action_expr} IN ('{INSERT}', '{UPDATE}')"
            if name in update_cols
            else "_stored IS NULL"
        )
        return f"if({use_source}, source.`{name}`, target.`{name}`) AS `{name}`"

    return joined_df.selectExpr(
        *map(build_column_expr, dict.fromkeys(target_cols + source_cols)),
        f"{action_expr} AS action",
    )


def any_column_differs(columns: Sequence[str]) -> str:
    """Build a SQL condition that is true if any column differs. A null on either side is not a difference."""
    return (
        "("
        + (
            " OR ".join(f"target.`{name}` <> source.`{name}`" for name in columns)
            or "false"
        )
        + ")"
    )


def get_post_merge_rows(merged_df: DataFrame) -> DataFrame:
    """Return the rows that remain in the table after the merge."""
    return merged_df.filter(f"action <> '{DELETE}'")
