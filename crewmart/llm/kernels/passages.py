"""Split texts into passages so that identical windows can be grouped together, and find the duplicates.

A *window* is a fixed-length byte string, identified by its start position.
"""

from collections.abc import Iterator

import numpy as np

from crewmart.llm.kernels.arrays import GOLDEN_GAMMA, is_run_start, concat_ranges
from crewmart.llm.kernels.suffixes import RunLengthIndex
from crewmart.llm.kernels.texts import Texts, byte_windows

# Number of windows processed per batch, regardless of text length.
WINDOW_BATCH_SIZE = 1 << 16

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def iter_anchored_runs(
    texts: Texts, window_size: int, anchor_bytes: int
) -> Iterator[tuple[Runs, np.ndarray]]:
    """Yield batches of window runs that share an anchor, as (text, first window, count), with the anchor hashes.

    A window's anchor is its substring of length ``anchor_bytes`` with the lowest prefix hash, leftmost on ties
    (winnowing: Schleimer, Wilkerson and Aiken, 2003). It depends only on the window's content, so identical
    windows have identical anchors, and adjacent windows usually share one.
    """
    is_full_window = _full_window_mask(texts, window_size)
    num_candidates = window_size - anchor_bytes + 1
    prefix_mask = (1 << 8 * min(8, anchor_bytes)) - 1
    for offset in range(0, len(texts.data) - window_size + 1, WINDOW_BATCH_SIZE):
        chunk = texts.data[offset : offset + WINDOW_BATCH_SIZE + window_size - 1]
        prefixes = (
            byte_windows(chunk, "<u8")[: len(chunk) - anchor_bytes + 1] & prefix_mask
        )
        min_keys = (prefixes ^ prefixes >> 29) * GOLDEN_GAMMA >> 32 << 32 | np.arange(
            len(prefixes), dtype=np.uint64
        )
        num_compared = 1
        while num_compared < num_candidates:
            step = min(num_compared, num_candidates - num_compared)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            num_compared = num_compared + step
        anchors = np.where(
            is_full_window[offset : offset + len(min_keys)],
            min_keys.view(np.int64) & 0xFFFFFFFF,
            -1,
        )
        starts, counts = _find_masked_runs(anchors, anchors >= 0)
        hashes = Texts(chunk, np.array([0, len(chunk)])).hash_spans(
            anchors[starts], np.full(len(starts), anchor_bytes)
        )
        yield _locate_runs(texts, offset + starts, counts), hashes.view(np.int64)


def find_repeated_runs(
    passages: Texts, copy_counts: np.ndarray, window_size: int
) -> Runs:
    """Return the runs (passage, first window, count) of windows that occur more than once among the passages.

    A passage with ``copy_counts`` above 1 is indexed once, and all of its windows count as repeated.
    """
    text = passages.terminated()
    match_lengths = RunLengthIndex.build(text.data).matching_statistics(text.data)
    repeated = (
        (match_lengths >= window_size) | np.repeat(copy_counts > 1, text.lengths)
    ) & _full_window_mask(text, window_size + 1)
    return _locate_runs(text, *_find_masked_runs(repeated, repeated))


def _full_window_mask(texts: Texts, window_size: int) -> np.ndarray:
    """Return a mask of the positions with at least ``window_size`` bytes remaining in the same text."""
    mask = np.ones(len(texts.data), bool)
    tail_lengths = np.minimum(texts.lengths, window_size - 1)
    mask[concat_ranges(texts.offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def _find_masked_runs(
    values: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of the runs of equal values that begin where ``mask`` is true."""
    starts = np.flatnonzero(is_run_start(values))
    return starts[mask[starts]], np.diff(starts, append=len(values))[mask[starts]]


def _locate_runs(texts: Texts, positions: np.ndarray, counts: np.ndarray) -> Runs:
    rows = np.searchsorted(texts.offsets, positions, side="right") - 1
    return (
        rows,
        (positions - texts.offsets[rows]).astype(np.int32),
        counts.astype(np.int32),
    )
