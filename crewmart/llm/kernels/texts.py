"""Vectorized tokenization and span hashing over a batch of texts stored in a single byte buffer."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewmart.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
    row_sums,
)

# Small enough for the working arrays to stay in the CPU cache.
CHUNK_BYTES = 1 << 19

# Row indices within a chunk fit in this many bits, so they can be packed into a sort key with a hash.
ROW_BITS = 12

# This byte never occurs in valid UTF-8.
SEPARATOR = 0xFF

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def chunk_slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a text column into row slices of about ``chunk_bytes`` bytes and at most ``2**ROW_BITS`` rows."""
    for row_slice in weighted_slices(
        pc.binary_length(column).fill_null(0).to_numpy(), chunk_bytes
    ):
        for start in range(row_slice.start, row_slice.stop, 1 << ROW_BITS):
            yield slice(start, min(row_slice.stop, start + (1 << ROW_BITS)))


def weighted_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total weight, excluding the last row, is below ``limit``."""
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def byte_windows(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value at each byte offset from 0 to ``len(data)`` inclusive, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


class Texts:
    """A batch of texts in one byte buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets
        self.lengths = np.diff(offsets)

    def __len__(self) -> int:
        return len(self.lengths)

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty."""
        filled = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def terminated(self) -> "Texts":
        """Return a copy with ``SEPARATOR`` appended to each text."""
        return Texts(
            np.insert(self.data, self.offsets[1:], SEPARATOR),
            lengths_to_offsets(self.lengths + 1),
        )

    def lower_ascii(self) -> "Texts":
        return Texts(
            self.data + ((self.data - ord("A")) < 26).view(np.uint8) * 32, self.offsets
        )

    def hash_spans(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span of the buffer. Each hash depends only on the span's bytes."""
        windows = byte_windows(self.data, "<u8")

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            blocks = windows[positions] & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
            return mix64(blocks + remaining.view(np.uint64) * GOLDEN_GAMMA)

        hashes = hash_blocks(starts, lengths)
        long_spans = np.flatnonzero(lengths > 8)
        n_tail = (lengths[long_spans] - 1) >> 3
        offsets = 8 * concat_ranges(1, n_tail)
        tail_hashes = hash_blocks(
            np.repeat(starts[long_spans], n_tail) + offsets,
            np.repeat(lengths[long_spans], n_tail) - offsets,
        )
        hashes[long_spans] += row_sums(tail_hashes, n_tail)
        return hashes

    def hash_words(self, word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's hash and each text's word count. A word is a run of bytes set in ``word_mask``."""
        is_continuation = np.zeros(len(word_mask) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[self.offsets] = False
        starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        stops = np.flatnonzero(word_mask & ~is_continuation[1:]) + 1
        return self.hash_spans(starts, stops - starts), np.diff(
            np.searchsorted(starts, self.offsets)
        )


def hash_whitespace_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return the token hashes and per-text token counts."""
    texts = Texts.of(column).lower_ascii()
    return texts.hash_words(
        (texts.data != ord(" ")) & ((texts.data - ord("\t")) > ord("\r") - ord("\t"))
    )
