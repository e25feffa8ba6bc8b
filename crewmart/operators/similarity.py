"""Fuzzy string matching by edit distance, without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein


def edit_distance_join(
    probes_df: DataFrame,
    entries_df: DataFrame,
    group_cols: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Match each ``probe`` to every ``entry`` in its group within a Levenshtein distance of ``max_distance``.

    Returns the distinct pairs, with the columns of both sides and their ``distance``.

    Each entry is split into ``max_distance + 1`` segments. In any match, at least one segment is unchanged
    and near its original position, so an equi-join on segments finds every pair. Candidate positions follow
    Li et al., "Pass-Join: A Partition-based Method for Similarity Joins" (2011).
    """
    num_segments = max_distance + 1
    segment_numbers = f"explode(sequence(0, {max_distance})) AS piece_no"
    segment_start = f"int(entry_length * piece_no DIV {num_segments})"
    segment_length = (
        f"(int(entry_length * (piece_no + 1) DIV {num_segments}) - {segment_start})"
    )
    offsets = f"sequence(-{max_distance}, {max_distance})"

    entry_segments_df = entries_df.selectExpr(
        "*", "length(entry) AS entry_length", segment_numbers
    ).selectExpr(
        "*", f"substring(entry, {segment_start} + 1, {segment_length}) AS piece"
    )
    probe_segments_df = (
        probes_df.selectExpr("*", segment_numbers)
        .selectExpr("*", f"explode({offsets}) AS growth")
        .selectExpr(
            "*",
            "length(probe) - growth AS entry_length",
            f"explode({offsets}) AS shift",
        )
        .filter(
            f"abs(shift) <= piece_no AND abs(growth - shift) <= {max_distance} - piece_no"
        )
        .filter(f"entry_length >= 0 AND {segment_start} + shift >= 0")
        .selectExpr(
            "*",
            f"substring(probe, {segment_start} + shift + 1, {segment_length}) AS piece",
        )
    )
    candidates_df = probe_segments_df.join(
        entry_segments_df, [*group_cols, "entry_length", "piece_no", "piece"]
    )
    distance = levenshtein("probe", "entry", max_distance).alias("distance")
    scored_df = candidates_df.select(
        *dict.fromkeys(probes_df.columns + entries_df.columns), distance
    )
    return scored_df.filter("distance >= 0").distinct()
