"""Exact top-k cosine search over a block-max inverted index (Ding and Suel, 2011)."""

import math
import pickle
from itertools import pairwise

import numpy as np
import pyarrow as pa

from crewmart.llm.kernels.arrays import (
    SparseRows,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    unique_counts,
)

BLOCK_SIZE = 64

# Weights are fixed-point, so sums and bounds have no rounding error and a score can be packed into one
# sort key with its example index.
WEIGHT_BITS = 21
EXAMPLE_BITS = 20
MAX_EXAMPLES = (1 << EXAMPLE_BITS) - 1

# A term is common if it occurs in more than this fraction of examples. This affects storage only, not scoring.
COMMON_TERM_FRACTION = 1 / 12

# Approximate limit on the number of scores and weights per query batch.
GROUP_CELLS = 1 << 21


class BlockMaxIndex:
    """Inverted index that stores common-term weights in blocks of consecutive examples, with per-block maxima.

    Rare terms use short posting lists that are always scored in full, since block maxima summed over a text's
    hundreds of rare terms are too loose a bound. All vectors must have unit norm and positive weights. Pruning
    works best when similar examples are adjacent. Index size scales with the postings, not terms times examples.
    """

    def __init__(self, examples: SparseRows, num_terms: int):
        if len(examples) > MAX_EXAMPLES:
            raise ValueError(f"an index holds at most {MAX_EXAMPLES} examples")
        self.blocks = max(1, math.ceil(len(examples) / BLOCK_SIZE))
        doc_freqs = np.bincount(examples.columns, minlength=num_terms)
        self.is_common = doc_freqs > COMMON_TERM_FRACTION * self.blocks * BLOCK_SIZE
        self.common = np.flatnonzero(self.is_common)
        self.block_weights = np.zeros(
            (self.blocks, len(self.common), BLOCK_SIZE), np.float32
        )
        for block, weights in enumerate(self.block_weights):
            example_indices = np.arange(
                block * BLOCK_SIZE, min((block + 1) * BLOCK_SIZE, len(examples))
            )
            weights[:, : len(example_indices)] = self._common_weights(
                examples.take(example_indices)
            ).T
        self.maxima = self.block_weights.max(axis=2).T

        rare_entries = np.flatnonzero(~self.is_common[examples.columns])
        rare_entries = rare_entries[
            np.argsort(examples.columns[rare_entries], kind="stable")
        ]
        self.holders = lengths_to_row_indices(examples.lengths).astype(
            np.min_scalar_type(len(examples))
        )[rare_entries]
        self.weights = _to_fixed_point(examples.values[rare_entries]).astype(np.float32)
        self.offsets = lengths_to_offsets(np.where(self.is_common, 0, doc_freqs))

    def __getstate__(self) -> tuple[bytes, int]:
        """Compress the pickled index, since every worker stores a copy of the broadcast on disk."""
        serialized = pickle.dumps(vars(self), pickle.HIGHEST_PROTOCOL)
        return pa.compress(serialized, "zstd", asbytes=True), len(serialized)

    def __setstate__(self, state: tuple[bytes, int]) -> None:
        vars(self).update(pickle.loads(pa.decompress(*state, "zstd")))

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and cosine similarities of each query's ``k`` nearest examples, most similar first.

        Ties go to the lower index. Examples that share no terms with the query are excluded. Results are padded
        with index -1 and similarity 0.
        """
        top_keys = np.empty((len(queries), k), np.int64)
        batch_size = max(
            1, GROUP_CELLS // (self.blocks * BLOCK_SIZE + len(self.common))
        )
        for start in range(0, len(queries), batch_size):
            batch_indices = np.arange(start, min(start + batch_size, len(queries)))
            top_keys[batch_indices] = self._best(queries.take(batch_indices), k)
        scores = top_keys >> EXAMPLE_BITS
        return (
            np.where(scores > 0, MAX_EXAMPLES - (top_keys & MAX_EXAMPLES), -1),
            scores / 4.0**WEIGHT_BITS,
        )

    def _best(self, queries: SparseRows, k: int) -> np.ndarray:
        """Return each query's top-k packed sort keys.

        Scores the block with the highest upper bound first, then every block that can reach the k-th best score.
        """
        scores = self._rare_scores(queries)
        common_weights = self._common_weights(queries)
        block_scores = scores.reshape(len(queries), self.blocks, BLOCK_SIZE)
        block_max_scores = block_scores.max(axis=2)
        upper_bounds = block_max_scores + common_weights @ self.maxima
        is_top_block = np.arange(self.blocks) == upper_bounds.argmax(axis=1)[:, None]

        def score_blocks(block_mask: np.ndarray) -> np.ndarray:
            """Fully score the selected blocks in place and return each query's top-k pruning threshold."""
            block_query_pairs = np.argwhere(block_mask.T)
            indices = block_query_pairs[:, 1], block_query_pairs[:, 0]
            full_scores = self._score(common_weights, block_query_pairs)
            full_scores += block_scores[indices]
            block_scores[indices], block_max_scores[indices] = (
                full_scores,
                full_scores.max(axis=1),
            )
            lower_bounds = np.hstack(
                [
                    block_scores[is_top_block],
                    block_max_scores * ~is_top_block,
                    np.ones((len(queries), k)),
                ]
            )
            return np.partition(lower_bounds, -k, axis=1)[:, [-k]]

        thresholds = score_blocks(is_top_block)
        thresholds = score_blocks((upper_bounds >= thresholds) & ~is_top_block)

        query_indices, example_indices = np.divmod(
            np.flatnonzero(scores >= thresholds), scores.shape[1]
        )
        keys = _pack_sort_keys(
            scores[query_indices, example_indices].astype(np.int64), example_indices
        )
        keys = keys[np.lexsort((-keys, query_indices))]
        ranks = concat_ranges(0, np.bincount(query_indices))
        top_keys = np.full((len(queries), k), MAX_EXAMPLES, np.int64)
        top_keys[query_indices[ranks < k], ranks[ranks < k]] = keys[ranks < k]
        return top_keys

    def _common_weights(self, vectors: SparseRows) -> np.ndarray:
        """Return a dense matrix of each vector's fixed-point weights for the common terms."""
        is_common = self.is_common[vectors.columns]
        weights = np.zeros((len(vectors), len(self.common)))
        column_indices = np.searchsorted(self.common, vectors.columns[is_common])
        weights[lengths_to_row_indices(vectors.lengths)[is_common], column_indices] = (
            _to_fixed_point(vectors.values[is_common])
        )
        return weights

    def _rare_scores(self, queries: SparseRows) -> np.ndarray:
        """Score each query against every example using only the rare terms."""
        posting_starts = self.offsets[queries.columns]
        posting_stops = self.offsets[queries.columns + 1]
        posting_slices = list(
            map(slice, posting_starts.tolist(), posting_stops.tolist())
        )
        query_weights = _to_fixed_point(queries.values)
        posting_lengths = posting_stops - posting_starts
        scores = np.zeros((len(queries), self.blocks * BLOCK_SIZE))
        # Process one query at a time so its postings stay in the CPU cache.
        for query_scores, (start, stop) in zip(
            scores, pairwise(lengths_to_offsets(queries.lengths))
        ):
            products = np.repeat(query_weights[start:stop], posting_lengths[start:stop])
            products *= _concat_slices(self.weights, posting_slices[start:stop])
            query_scores[:] = np.bincount(
                _concat_slices(self.holders, posting_slices[start:stop]),
                products,
                len(query_scores),
            )
        return scores

    def _score(
        self, common_weights: np.ndarray, block_query_pairs: np.ndarray
    ) -> np.ndarray:
        """Compute per-example common-term scores for each (block, query) pair. Pairs must be sorted by block."""
        scores = np.empty((len(block_query_pairs), BLOCK_SIZE))
        blocks, query_counts = unique_counts(block_query_pairs[:, 0])
        for block, (start, stop) in zip(
            blocks, pairwise(lengths_to_offsets(query_counts))
        ):
            scores[start:stop] = common_weights[
                block_query_pairs[start:stop, 1]
            ] @ self.block_weights[block].astype(np.float64)
        return scores


def _concat_slices(values: np.ndarray, slices: list[slice]) -> np.ndarray:
    return np.frombuffer(b"".join(map(values.data.__getitem__, slices)), values.dtype)


def _to_fixed_point(weights: np.ndarray) -> np.ndarray:
    """Quantize weights to integer-valued doubles, so products and cosine sums are exact. No weight rounds to 0."""
    return np.maximum(1, np.rint(weights * 2.0**WEIGHT_BITS), dtype=np.float64)


def _pack_sort_keys(scores: np.ndarray, example_indices: np.ndarray) -> np.ndarray:
    return scores << EXAMPLE_BITS | MAX_EXAMPLES - example_indices
