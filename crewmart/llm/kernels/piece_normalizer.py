"""Normalize a batch of texts to the form that a SentencePiece model was trained on."""

from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crewmart.llm.kernels.arrays import select_leftmost_longest, concat_ranges
from crewmart.llm.kernels.piece_model import SPACE_MARK, PieceModel
from crewmart.llm.kernels.texts import SEPARATOR, Texts, byte_windows

# Bit masks for a unit of the double-array trie that stores a model's character map.
LABEL_BITS = 0x800000FF
ENDS_RULE_BIT = 0x100
VALUE_BITS = 0x7FFFFFFF


class Normalizer:
    """Applies a model's character map and whitespace rules. U+2581 is treated as a word separator, like a space."""

    def __init__(self, model: PieceModel):
        self.squeeze_spaces = model.squeeze_spaces
        self.dummy_prefix = model.dummy_prefix
        protected_strings = list(model.user_defined.values())
        self.character_map = (
            CharacterMap(model.character_map, protected_strings)
            if model.character_map
            else None
        )

    def __call__(self, column: pa.Array) -> pa.Array:
        texts = (
            self.character_map.rewrite(Texts.of(column)).to_arrow()
            if self.character_map
            else column
        ).cast("utf8")
        if self.squeeze_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                " " + SPACE_MARK,
            )
        if self.dummy_prefix:
            # A text emptied by the character map still gets the prefix, unless trailing spaces are trimmed.
            is_empty = pc.equal(texts if self.squeeze_spaces else column, "")
            texts = pc.binary_join_element_wise(
                pc.if_else(is_empty, "", " "), texts, ""
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")


class CharacterMap:
    """Compiled normalization rules, such as NFKC. Strings in ``spared`` are protected from rewriting.

    ``content`` holds the trie size, a trie of the rules' patterns, and their null-terminated replacements.
    """

    def __init__(self, content: bytes, spared: list[bytes]):
        trie_bytes = int.from_bytes(content[:4], "little")
        self.units = np.frombuffer(content, "<u4", trie_bytes // 4, 4).astype(np.int64)
        self.children = np.arange(len(self.units)) ^ (self.units >> 10) << (
            self.units >> 6 & 8
        )
        self.replacements = np.frombuffer(content, np.uint8, offset=4 + trie_bytes)
        self.replacement_ends = np.flatnonzero(self.replacements == 0)
        self.spared_by_size = [
            np.array(list(group)) for _, group in groupby(sorted(spared, key=len), len)
        ]
        self.opens_spared = np.isin(np.arange(256), [text[0] for text in spared])

    def rewrite(self, texts: Texts) -> Texts:
        """Scan each text from left to right, applying the longest matching rule at each position."""
        data = texts.terminated().data
        match_sizes, replacement_offsets = self._longest_rules(data)
        protected_sizes = self._longest_spared(data)
        starts = np.flatnonzero(match_sizes | protected_sizes)
        starts = starts[
            select_leftmost_longest(
                starts,
                starts
                + np.where(protected_sizes, protected_sizes, match_sizes)[starts],
            )
        ]
        starts = starts[protected_sizes[starts] == 0]

        # The output alternates between unchanged spans and replacements, both gathered from one buffer.
        span_starts, span_ends = np.empty((2, 2 * len(starts) + 1), np.int64)
        span_starts[::2], span_ends[::2] = np.append(
            0, starts + match_sizes[starts]
        ), np.append(starts, len(data))
        span_starts[1::2] = len(data) + replacement_offsets[starts]
        span_ends[1::2] = (
            len(data)
            + self.replacement_ends[
                np.searchsorted(self.replacement_ends, replacement_offsets[starts])
            ]
        )
        rewritten = np.concatenate([data, self.replacements])[
            concat_ranges(span_starts, span_ends - span_starts)
        ]
        ends = np.flatnonzero(rewritten == SEPARATOR)
        return Texts(
            np.delete(rewritten, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _longest_rules(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the trie from all positions at once and return each longest match's size and replacement offset."""
        match_sizes, replacement_offsets = np.zeros((2, len(data)), np.int64)
        starts = np.arange(len(data))
        nodes = self.children[0]
        depth = 0
        while len(starts):
            labels = data[starts + depth]
            nodes = nodes ^ labels
            active = self.units[nodes] & LABEL_BITS == labels
            starts = starts[active]
            nodes = nodes[active]
            depth = depth + 1
            is_terminal = self.units[nodes] & ENDS_RULE_BIT > 0
            nodes = self.children[nodes]
            match_sizes[starts[is_terminal]] = depth
            replacement_offsets[starts[is_terminal]] = (
                self.units[nodes[is_terminal]] & VALUE_BITS
            )
        return match_sizes, replacement_offsets

    def _longest_spared(self, data: np.ndarray) -> np.ndarray:
        """Return the size of the longest protected string starting at each position, or 0 if there is none."""
        sizes = np.zeros(len(data), np.int64)
        starts = np.flatnonzero(self.opens_spared[data])
        for strings in self.spared_by_size:
            sizes[
                starts[np.isin(byte_windows(data, strings.dtype.str)[starts], strings)]
            ] = strings.itemsize
        return sizes
