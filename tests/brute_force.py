"""Brute-force reference implementations used to verify the algorithms in tests."""

from collections import defaultdict
from collections.abc import Iterable


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right, 1):
            current_row.append(
                min(
                    prev_row[j] + 1,
                    current_row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
        prev_row = current_row
    return prev_row[-1]


def shortest_path_lengths(
    edges: Iterable[tuple[int, int]],
) -> dict[tuple[int, int], int]:
    """Return the shortest path length for each pair of distinct, connected nodes, using breadth-first search."""
    neighbours = defaultdict(set)
    for origin, destination in edges:
        neighbours[origin].add(destination)
    distances = {}
    for start in list(neighbours):
        visited, frontier, distance = {start}, {start}, 0
        while (
            frontier := {
                neighbour for node in frontier for neighbour in neighbours[node]
            }
            - visited
        ):
            distance += 1
            visited |= frontier
            distances |= {(start, node): distance for node in frontier}
    return distances
