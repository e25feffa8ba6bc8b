"""Word shingle sets and similarity sketches for a chunk of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from crewmart.llm.kernels.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    row_sums,
    generate_seeds,
    unique_counts,
)
from crewmart.llm.kernels.texts import ROW_BITS, hash_whitespace_tokens

HASH_BITS = 64 - ROW_BITS
EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets stored as sorted keys, with the row index in the high bits and a shingle hash in the low bits."""

    keys: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build each text's set of ``width``-word shingles. A shorter text has one, or none if it has no words."""
        word_hashes, lengths = hash_whitespace_tokens(texts)
        # Zero-pad each text so that short texts still produce a full shingle.
        starts = lengths_to_offsets(lengths + width - 1)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], lengths)] = word_hashes
        ngrams = sum(
            padded[offset : offset + starts[-1]] * seed
            for offset, seed in enumerate(generate_seeds(width))
        )
        counts = np.maximum(lengths - width + 1, lengths > 0)
        hashes = mix64(ngrams[concat_ranges(starts[:-1], counts)]) >> ROW_BITS
        keys, _ = unique_counts(
            lengths_to_row_indices(counts).view(np.uint64) << HASH_BITS | hashes
        )
        return cls(keys, _count_keys_per_row(keys, len(texts)))

    @property
    def hashes(self) -> np.ndarray:
        return self.keys & (1 << HASH_BITS) - 1

    def overlaps(self, other: "ShingleSets") -> np.ndarray:
        """Return the size of each set's intersection with the set in the same row of ``other``."""
        return _count_keys_per_row(
            np.intersect1d(self.keys, other.keys, assume_unique=True), len(self.sizes)
        )

    def fingerprints(self) -> pa.Array:
        """Return a 16-byte fingerprint per row. Equal sets have equal fingerprints."""
        sums = np.stack(
            [
                row_sums(mix64(self.hashes ^ seed), self.sizes)
                for seed in generate_seeds(2)
            ],
            axis=1,
        )
        return pa.Array.from_buffers(
            pa.binary(16), len(sums), [None, pa.py_buffer(sums)]
        ).cast(pa.binary())

    def sketches(self, num_bins: int) -> np.ndarray:
        """Compute fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017), one row per set.

        In each of the first ``num_bins`` rounds, every shingle is hashed to a bin and a value. Each of the next
        ``num_bins`` rounds assigns all shingles to one fixed bin, so no bin of a non-empty set stays empty.
        A bin keeps its minimum (round, value) pair, and a set is done once all its bins are filled. Two sketches
        match in a bin with probability equal to the sets' Jaccard similarity, and the number of matches
        satisfies Chernoff bounds.
        """
        sketches = np.full((len(self.sizes), num_bins), EMPTY_BIN)
        all_hashes = self.hashes
        starts = lengths_to_offsets(self.sizes)
        round_seeds = generate_seeds(2 * num_bins)
        rows = np.flatnonzero(self.sizes)
        for round_index in range(num_bins):
            if not len(rows):
                break
            hashes = mix64(
                all_hashes[concat_ranges(starts[rows], self.sizes[rows])]
                + round_seeds[round_index]
            )
            indices = np.repeat(rows * num_bins, self.sizes[rows]) + (
                (hashes >> 32) * num_bins >> 32
            ).view(np.int64)
            np.minimum.at(
                sketches.reshape(-1),
                indices,
                hashes & (1 << 48) - 1 | round_index << 48,
            )
            rows = rows[sketches[rows].max(axis=1) == EMPTY_BIN]
        for row in rows:
            for bin_index in np.flatnonzero(sketches[row] == EMPTY_BIN).tolist():
                hashes = mix64(
                    all_hashes[starts[row] : starts[row + 1]]
                    + round_seeds[num_bins + bin_index]
                )
                sketches[row, bin_index] = (
                    hashes & (1 << 48) - 1
                ).min() | num_bins + bin_index << 48
        return sketches


def band_hashes(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one hash per LSH band of consecutive bins. Bands are seeded separately so they do not share hashes."""
    num_bins = sketches.shape[1]
    return (
        mix64(sketches + generate_seeds(num_bins))
        .reshape(-1, num_bands, num_bins // num_bands)
        .sum(axis=2)
        .view(np.int64)
    )


def _count_keys_per_row(keys: np.ndarray, num_rows: int) -> np.ndarray:
    return np.diff(
        np.searchsorted(keys, np.arange(num_rows, dtype=np.uint64) << HASH_BITS),
        append=len(keys),
    )
