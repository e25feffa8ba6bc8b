"""Suffix array construction for a batch of text, and the run-length index built from it."""

import math
from dataclasses import dataclass

import numpy as np

from crewmart.llm.kernels.arrays import is_run_start
from crewmart.llm.kernels.texts import byte_windows

INITIAL_DEPTH = 5


def build_suffix_array(data: np.ndarray, depth: float = math.inf) -> np.ndarray:
    """Return all suffix positions, sorted by at least their first ``depth`` bytes. ``data`` must not end in 0.

    Uses prefix doubling (Larsson and Sadakane, 2007): each pass sorts only the suffixes that are still tied.
    """
    size = len(data)
    rows = suffixes = np.arange(size)
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    keys = (byte_windows(data, ">u8")[:size] >> 8 * (8 - INITIAL_DEPTH)).astype(
        np.int64
    )
    sorted_depth = INITIAL_DEPTH
    while len(rows):
        keys, order = sort_with_indices(keys)
        suffix_array[rows] = suffixes = suffixes[order]
        if sorted_depth >= depth:
            break
        is_group_start = is_run_start(keys)
        ranks[suffixes] = group_ranks = np.maximum.accumulate(rows * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = group_ranks[tied] << size.bit_length() | ranks.take(
            suffixes + sorted_depth, mode="clip"
        )
        sorted_depth *= 2
    return suffix_array


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stable-sort non-negative keys and return them with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    # Sorting packed (key, index) integers is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & (1 << index_bits) - 1


def search_lower_bounds(
    data: np.ndarray, suffixes: np.ndarray, patterns: np.ndarray
) -> np.ndarray:
    """Count the suffixes that sort before each fixed-width byte pattern, using a vectorized binary search."""
    windows = byte_windows(data, patterns.dtype.str)
    lower_bounds = np.zeros(len(patterns), np.int64)
    for bit in reversed(range(len(suffixes).bit_length())):
        candidates = np.minimum(lower_bounds + (1 << bit), len(suffixes))
        lower_bounds = np.where(
            windows[suffixes[candidates - 1]] < patterns, candidates, lower_bounds
        )
    return lower_bounds


def common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, of the suffixes at each pair of positions."""
    windows = byte_windows(data, "<u8")
    max_lengths = len(data) - np.maximum(left, right)
    lcp = np.zeros(len(left), np.int64)
    pairs, offset = np.arange(len(left)), 0
    while len(pairs):
        difference = windows[left[pairs] + offset] ^ windows[right[pairs] + offset]
        lcp[pairs] += np.bitwise_count(~difference & (difference - 1)) >> 3
        offset += 8
        pairs = pairs[(difference == 0) & (max_lengths[pairs] > offset)]
    return np.minimum(lcp, max_lengths)


@dataclass(frozen=True)
class RunLengthIndex:
    """A run-length encoded Burrows-Wheeler transform, with the suffix array sampled only at run boundaries.

    Repetitive text has few runs (Gagie, Navarro and Prezza, 2018). Run ``i`` is ``lengths[i]`` copies of
    the byte ``heads[i]``, where -1 marks the start of the text. Its first and last rows are the
    suffixes at ``first[i]`` and ``last[i]``.
    """

    heads: np.ndarray
    lengths: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray) -> "RunLengthIndex":
        suffixes = build_suffix_array(data)
        bwt = np.concatenate([[-1], data], dtype=np.int16)[suffixes]
        starts = np.flatnonzero(is_run_start(bwt))
        lengths = np.diff(starts, append=len(data))
        return cls(
            bwt[starts], lengths, suffixes[starts], suffixes[starts + lengths - 1]
        )

    def matching_statistics(self, data: np.ndarray) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position of the indexed text.

        A suffix's longest match is in an adjacent row. Within a run, adjacent suffixes are preceded by the same
        byte, so their match is one byte shorter than the previous position's. Text is therefore compared only
        across run boundaries, and one left-to-right pass propagates each match until a longer one begins.
        """
        prev_suffixes = self.last[:-1]
        next_suffixes = self.first[1:]
        lcp = common_prefix_lengths(data, prev_suffixes, next_suffixes)
        match_ends = np.arange(self.lengths.sum())
        match_ends[prev_suffixes] += lcp
        match_ends[next_suffixes] = np.maximum(
            match_ends[next_suffixes], next_suffixes + lcp
        )
        return np.maximum.accumulate(match_ends) - np.arange(len(match_ends))
