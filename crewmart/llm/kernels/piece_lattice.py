"""Batch word segmentation: build a lattice of piece matches with a suffix array, then pick a path by relaxation."""

import math
from itertools import pairwise

import numpy as np

from crewmart.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    select_leftmost_longest,
    lengths_to_offsets,
    concat_ranges,
)
from crewmart.llm.kernels.piece_model import BPE, PieceModel
from crewmart.llm.kernels.suffixes import (
    search_lower_bounds,
    sort_with_indices,
    build_suffix_array,
)
from crewmart.llm.kernels.texts import SEPARATOR, Texts

CACHE_BITS = 19


class Segmenter:
    """Segments words into pieces using a SentencePiece model."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.merges = MergeOrder(model) if model.algorithm == BPE else None
        self.user_defined = np.array(list(model.user_defined), np.int64)
        self.pieces = np.append(
            self.merges.reachable if self.merges else model.matchable, self.user_defined
        )
        surfaces = [model.surfaces[piece] for piece in self.pieces]
        # A fallback piece for an unknown byte has length 1.
        self.sizes = np.ones(len(model.surfaces), np.int64)
        self.sizes[self.pieces] = [len(surface) for surface in surfaces]
        # Suffixes that start with a piece sort between that piece and a copy with its last byte incremented.
        self.bounds = np.array(
            [
                *surfaces,
                *(surface[:-1] + bytes([surface[-1] + 1]) for surface in surfaces),
            ]
        )

    def segment(self, words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of all words and the number of pieces per word."""
        text = words.terminated()
        starts, pieces = self._occurrences(text.data)
        if self.merges and len(self.user_defined):
            starts, pieces = self._isolate_user_defined(starts, pieces, len(text.data))
        block_bounds = _find_block_bounds(
            starts, starts + self.sizes[pieces], len(text.data)
        )
        last_pieces = self._relax(text.data, starts, pieces, block_bounds)
        ends = self._trace_back(last_pieces, block_bounds)
        ids = last_pieces[ends]
        is_separator = text.data[ends - 1] == SEPARATOR
        is_unknown = (ids == self.model.unknown) & ~is_separator
        # Without byte fallback, consecutive unknown characters collapse into one piece.
        keep_mask = ~is_separator & ~(is_unknown & np.append(False, is_unknown[:-1]))
        return ids[keep_mask], np.diff(np.searchsorted(ends[keep_mask], text.offsets))

    def _occurrences(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lattice edges as start positions and piece ids."""
        suffixes = build_suffix_array(data, self.bounds.itemsize)
        lower, upper = search_lower_bounds(data, suffixes, self.bounds).reshape(2, -1)
        return suffixes[concat_ranges(lower, upper - lower)], np.repeat(
            self.pieces, upper - lower
        )

    def _isolate_user_defined(
        self, starts: np.ndarray, pieces: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop edges that overlap a selected user-defined piece, since BPE extracts those pieces before merging."""
        ends = starts + self.sizes[pieces]
        user_edges = np.flatnonzero(np.isin(pieces, self.user_defined))
        user_edges = user_edges[
            select_leftmost_longest(starts[user_edges], ends[user_edges])
        ]
        cum_coverage = lengths_to_offsets(
            np.bincount(
                concat_ranges(
                    starts[user_edges], ends[user_edges] - starts[user_edges]
                ),
                minlength=size,
            )
        )
        valid_edges = np.append(
            user_edges, np.flatnonzero(cum_coverage[starts] == cum_coverage[ends])
        )
        return starts[valid_edges], pieces[valid_edges]

    def _relax(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        pieces: np.ndarray,
        block_bounds: np.ndarray,
    ) -> np.ndarray:
        """Return the last piece of the best path to each position.

        Edges are sorted by their offset within their block, so that one step advances all blocks. A unigram
        model selects edges by path score. BPE selects the edge that can validly follow the path's last piece.
        """
        depths, order = sort_with_indices(
            concat_ranges(0, np.diff(block_bounds))[starts]
        )
        last_pieces = np.append(np.int32(0), self.model.fallback[data])
        best_scores = np.full(len(last_pieces), -np.inf)
        for depth, (lower, upper) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(depths)).tolist())
        ):
            start = starts[order[lower:upper]]
            piece = pieces[order[lower:upper]]
            end = start + self.sizes[piece]
            if self.merges:
                selected = (
                    self.merges.stay_apart(last_pieces[start], piece)
                    if depth
                    else slice(None)
                )
            else:
                score = self.model.scores[piece] + (best_scores[start] if depth else 0)
                selected = score > best_scores[end]
                best_scores[end[selected]] = score[selected]
            last_pieces[end[selected]] = piece[selected]
        return last_pieces

    def _trace_back(
        self, last_pieces: np.ndarray, block_bounds: np.ndarray
    ) -> np.ndarray:
        """Backtrack along the best paths and return the end position of each piece."""
        is_boundary = np.zeros(len(last_pieces), bool)
        is_boundary[block_bounds] = True
        positions = block_bounds[1:]
        while len(positions):
            positions = positions - self.sizes[last_pieces[positions]]
            positions = positions[~is_boundary[positions]]
            is_boundary[positions] = True
        return np.flatnonzero(is_boundary)[1:]


def _find_block_bounds(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return the positions no edge crosses. Every path visits them, so the blocks between them are independent."""
    max_ends = np.zeros(size + 1, np.int64)
    np.maximum.at(max_ends, starts + 1, ends)
    return np.flatnonzero(np.maximum.accumulate(max_ends) <= np.arange(size + 1))


class MergeOrder:
    """Determines which pieces can be adjacent in a BPE encoding.

    A sequence of pieces is the BPE encoding of its text if and only if each adjacent pair, encoded alone,
    yields that same pair. Until the first merge across a boundary, the merges on either side happen
    in the same order with or without the rest of the text. Exactly one edge into each position therefore
    passes this check, and using it for edge relaxation gives the same ids as applying the merges.
    """

    def __init__(self, model: PieceModel):
        ids = {
            model.surfaces[piece].decode(): piece for piece in model.matchable.tolist()
        }
        ranks = dict(zip(ids, (-model.scores[model.matchable]).tolist()))
        self.count = len(model.surfaces)

        # For each step in each piece's merge history, store the next merge's rank and the first and last parts.
        shape = (self.count, max(map(len, ids)))
        self.next_rank = np.full(shape, np.inf, np.float32)
        self.first_part = np.zeros(shape, np.int32)
        self.last_part = np.zeros(shape, np.int32)
        reachable = []
        for text, piece in ids.items():
            if not all(character in ids for character in text):
                raise ValueError(f"the piece {text!r} has a character that is no piece")
            history = _merge_history(text, ranks)
            for step, (parts, rank) in enumerate(history):
                self.next_rank[piece, step] = rank
                self.first_part[piece, step], self.last_part[piece, step] = (
                    ids[parts[0]],
                    ids[parts[-1]],
                )
            if history[-1][0] == [text]:
                reachable.append(piece)
        self.reachable = np.array(reachable)

        merges = sorted(
            (ids[text[:split]] * self.count + ids[text[split:]], ranks[text])
            for text in ids
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        )
        self.join_pairs = np.array(
            [*(pair_key for pair_key, _ in merges), self.count**2]
        )
        self.join_ranks = np.array([*(rank for _, rank in merges), np.inf], np.float32)
        # Direct-mapped cache of recent results, each packed as 2 * pair key + result.
        self.cache = np.full(1 << CACHE_BITS, -1, np.int64)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE encodes the text of each pair of pieces as that same pair."""
        pair_keys = left.astype(np.int64) * self.count + right
        slots = (pair_keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - CACHE_BITS).view(
            np.int64
        )
        entries = self.cache[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            self.cache[slots[misses]] = entries[misses] = (
                2 * unique_keys + self._replay(unique_keys)
            )[inverse]
        return (entries & 1).astype(bool)

    def _replay(self, pair_keys: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in order and return True where no merge across their boundary occurs."""
        is_valid = np.ones(len(pair_keys), bool)
        rows = np.arange(len(pair_keys))
        left_step = right_step = np.zeros(len(pair_keys), np.int64)
        while len(rows):
            left, right = np.divmod(pair_keys[rows], self.count)
            left_rank = self.next_rank[left, left_step]
            right_rank = self.next_rank[right, right_step]
            boundary_key = (
                self.last_part[left, left_step] * np.int64(self.count)
                + self.first_part[right, right_step]
            )
            indices = np.searchsorted(self.join_pairs, boundary_key)
            boundary_rank = np.where(
                self.join_pairs[indices] == boundary_key,
                self.join_ranks[indices],
                np.inf,
            )
            # Break rank ties in favor of the leftmost merge.
            merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_valid[rows[merged]] = False
            active = ~merged & (np.minimum(left_rank, right_rank) < np.inf)
            left_first = left_rank <= right_rank
            rows = rows[active]
            left_step = (left_step + left_first)[active]
            right_step = (right_step + ~left_first)[active]
        return is_valid


def _merge_history(text: str, ranks: dict[str, float]) -> list[tuple[list[str], float]]:
    """Return (parts, merge rank) before each BPE merge of ``text``, then the final parts with infinite rank."""
    parts, history = list(text), []
    while True:
        merges = [
            (ranks.get(left + right, math.inf), index)
            for index, (left, right) in enumerate(pairwise(parts))
        ]
        rank, index = min(merges, default=(math.inf, 0))
        history.append((parts, rank))
        if rank == math.inf:
            return history
        parts = [*parts[:index], parts[index] + parts[index + 1], *parts[index + 2 :]]
