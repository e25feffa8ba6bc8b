"""Utilities for hashing and flattened ragged arrays."""

from dataclasses import dataclass

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def generate_seeds(count: int) -> np.ndarray:
    """Generate deterministic, odd, pseudorandom seeds."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_GAMMA) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset in the flattened array, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the elements of each row, returning 0 for empty rows."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], axis=0
    )
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(is_run_start(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def select_leftmost_longest(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the indices of the non-overlapping spans chosen by greedy leftmost-longest matching."""
    order = np.lexsort((-stops, starts))
    successors = np.append(np.searchsorted(starts[order], stops[order]), len(order))
    is_selected = np.arange(len(successors)) == 0
    # Pointer jumping: each iteration doubles the resolved prefix of the scan.
    while not is_selected[-1]:
        is_selected[successors[is_selected]] = True
        successors = successors[successors]
    return order[is_selected[:-1]]


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors in a CSR-like layout, where row ``i`` has ``lengths[i]`` (column, value) entries."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.lengths)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        entry_indices = concat_ranges(
            lengths_to_offsets(self.lengths)[row_indices], self.lengths[row_indices]
        )
        return SparseRows(
            self.lengths[row_indices],
            self.columns[entry_indices],
            self.values[entry_indices],
        )

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert counts to ``(1 + ln count) * idf`` weights and L2-normalize each row."""
        weights = (1 + np.log(self.values.astype(idf.dtype))) * idf[self.columns]
        norms = np.sqrt(row_sums(weights * weights, self.lengths))
        return SparseRows(
            self.lengths, self.columns, weights / np.repeat(norms, self.lengths)
        )


def inverse_document_frequency(doc_freqs: np.ndarray, num_docs: float) -> np.ndarray:
    """Compute smoothed IDF, which is finite and at least 1 for every term."""
    return 1 + np.log((1 + num_docs) / (1 + doc_freqs))
