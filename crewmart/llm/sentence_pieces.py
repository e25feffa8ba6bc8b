"""SentencePiece encoding and decoding by suffix-array matching.

Each task concatenates the distinct words in a batch and builds a suffix array over them.
Binary search finds the range of occurrences of each vocabulary piece. These form the edges of a
lattice, which are sorted by position and relaxed. No shuffle is needed, and only the model is broadcast.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, regexp_replace

from crewmart.llm.documents import sanitize_utf8, with_struct_fields
from crewmart.llm.kernels.arrays import lengths_to_offsets
from crewmart.llm.kernels.piece_lattice import Segmenter
from crewmart.llm.kernels.piece_model import PieceModel
from crewmart.llm.kernels.piece_normalizer import Normalizer
from crewmart.llm.kernels.texts import CHUNK_BYTES, Texts, chunk_slices, weighted_slices
from crewmart.llm.tasks import apply_to_texts, broadcast_model

# Larger batches contain more repeated words, making deduplication more effective.
BATCH_BYTES = 1 << 24


def load_piece_model(spark: SparkSession, path: str) -> PieceModel:
    """Read a ``.model`` file from any file system accessible to Spark."""
    return PieceModel.parse(
        bytes(spark.read.format("binaryFile").load(str(path)).first().content)
    )


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text, adding ``piece_ids``, their count ``n_pieces`` and a ``lossless`` flag.

    The ids match those of the SentencePiece library, without BOS and EOS tokens. ``lossless`` indicates
    whether decoding reproduces the normalized text, which fails only for unknown characters when the
    model has no byte fallback. Null and empty texts have no pieces, texts are never truncated,
    and rows are encoded independently. Ties are broken by the leftmost merge or, for a unigram model,
    by the longer last piece.
    """
    text = sanitize_utf8(text_col)
    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    return with_struct_fields(
        docs,
        apply_to_texts(
            docs.sparkSession, _BatchEncoder(model), text, schema, BATCH_BYTES
        ),
    )


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_col: str = "piece_ids"
) -> DataFrame:
    """Decode each list of piece ids into a ``decoded`` text column.

    A null list decodes to null. Control pieces are skipped, null or out-of-vocabulary ids decode to the
    model's unknown token, and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    get_vocab = broadcast_model(
        df.sparkSession, (pa.array(model.surfaces), model.unknown)
    )

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        surfaces, unknown_id = get_vocab()
        return (_decode_to_bytes(batch, surfaces, unknown_id) for batch in batches)

    text = make_valid_utf8(
        decode_udf(col(ids_col).cast("array<bigint>")).cast("string")
    )
    return df.withColumn(
        "decoded", regexp_replace(text, r"\A ", "") if model.dummy_prefix else text
    )


def _decode_to_bytes(
    ids: pa.ListArray, surfaces: pa.Array, unknown_id: int
) -> pa.Array:
    """Decode each list of piece ids to bytes."""
    flat_ids = ids.values.fill_null(unknown_id).to_numpy()
    pieces = surfaces.take(
        np.where((flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, unknown_id)
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets.to_numpy(), pieces, mask=ids.is_null()),
        b"",
    )


class _BatchEncoder:
    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(model.surfaces)
        self.unknown = model.unknown
        self.normalize = Normalizer(model)
        self.segmenter = Segmenter(model)
        self.pieces_span_words = any(
            re.search(b"[^ ] ", model.surfaces[piece])
            for piece in self.segmenter.pieces
        )

    def __call__(self, batch: pa.Array) -> dict:
        """Encode a batch of texts. Words are deduplicated across the batch; all other steps run per chunk."""
        chunks = [
            self.normalize(batch[chunk_slice]) for chunk_slice in chunk_slices(batch)
        ]
        words, word_offsets = zip(*(self._words(Texts.of(chunk)) for chunk in chunks))
        dict_encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        segmented = self._segment(dict_encoded.dictionary)
        chunk_start = 0
        ids, lossless = [], []
        for chunk, offsets in zip(chunks, word_offsets):
            ids_by_word = segmented.take(
                dict_encoded.indices[chunk_start : chunk_start + offsets[-1]]
            )
            ids.append(
                pa.ListArray.from_arrays(
                    ids_by_word.offsets.take(offsets), ids_by_word.values
                )
            )
            lossless.append(
                pc.equal(
                    _decode_to_bytes(ids[-1], self.surfaces, self.unknown),
                    chunk.cast(pa.binary()),
                )
            )
            chunk_start += offsets[-1]
        piece_ids = pa.concat_arrays(ids)
        counts = piece_ids.value_lengths().cast(pa.int64())
        return {
            "piece_ids": piece_ids,
            "n_pieces": counts,
            "lossless": pa.concat_arrays(lossless),
        }

    def _words(self, texts: Texts) -> tuple[pa.Array, np.ndarray]:
        """Split texts before each run of spaces and return the words and each text's word offset.

        Texts are left unsplit if a piece can span a word boundary.
        """
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if not self.pieces_span_words:
            is_space = texts.data == ord(" ")
            is_boundary[1:-1] = is_space[1:] > is_space[:-1]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Texts(texts.data, boundaries).to_arrow().cast(
            pa.binary()
        ), np.searchsorted(boundaries, texts.offsets)

    def _segment(self, words: pa.Array) -> pa.ListArray:
        slices = weighted_slices(pc.binary_length(words).to_numpy(), CHUNK_BYTES)
        segmented = (
            self.segmenter.segment(Texts.of(words[chunk_slice]))
            for chunk_slice in slices
        )
        id_lists = [
            pa.ListArray.from_arrays(lengths_to_offsets(counts), ids)
            for ids, counts in segmented
        ]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *id_lists])
