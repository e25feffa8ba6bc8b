import os
import random
import struct
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from crewmart.llm.kernels.piece_model import PieceModel
from crewmart.llm.kernels.piece_normalizer import Normalizer
from crewmart.llm.queries import read_table, sentence_piece_ids
from crewmart.llm.sentence_pieces import decode_pieces, encode_pieces
from tests.llm.corpora import collect_and_verify, make_corpus_df, make_edge_case_rows

# Later protobuf fields override earlier ones, so appending these bytes creates model variants.
UNIGRAM_OVERRIDE = b"\x12\x02\x18\x01"
REMOVE_EXTRA_WHITESPACE_OVERRIDE = b"\x1a\x02\x20\x01"
NO_DUMMY_PREFIX_OVERRIDE = b"\x1a\x02\x18\x00"
KEEP_WHITESPACE_OVERRIDE = b"\x1a\x02\x20\x00"
WHITESPACE_AS_SUFFIX_OVERRIDE = b"\x12\x03\xc0\x01\x01"

# Pieces that overlap, span word boundaries, contain an out-of-vocabulary character or would be rewritten by NFKC.
USER_PIECES = ["<turn>", "<turn><turn>", "n><q", "\n\n", "\n\n\n", "of▁the", "①②", "x𝔘"]

# Ligatures, full-width and combining forms, composable Hangul jamo, unusual whitespace and control characters.
UNNORMALIZED = [
    "ﬁ",
    "Ａ",
    "e\u0301",
    "\u0323",
    "ｶﾞ",
    "㍿",
    "\u1100\u1161",
    "\u11a8",
    "¨",
    "①",
    "É",
]
UNNORMALIZED += ["\u00a0", "\t", "\x01"]


@pytest.fixture(scope="module")
def content() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def concat_random_pieces(
    model: PieceModel, count: int, extra_pieces: list[str]
) -> list[str]:
    """Build texts from random pieces, ignoring word boundaries to produce many competing merges."""
    rng = random.Random(0)
    pieces = [
        model.surfaces[piece_id].decode().strip(" ") for piece_id in model.matchable
    ] + 1000 * extra_pieces
    return ["".join(rng.choices(pieces, k=rng.randint(1, 12))) for _ in range(count)]


def character_map(rule_name: str) -> bytes:
    """Serialize a built-in SentencePiece character map, with a dummy prefix and extra whitespace removal enabled."""
    whitespace_options = {
        "add_dummy_prefix": True,
        "escape_whitespaces": True,
        "remove_extra_whitespaces": True,
    }
    return SentencePieceNormalizer(
        rule_name=rule_name, **whitespace_options
    ).serialized_model_proto()


def user_defined(texts: list[str]) -> bytes:
    """Return the protobuf fields that add ``texts`` to a model as user-defined pieces."""
    pieces = (
        b"\x0a%c%b\x18\x04" % (len(text), text) for text in map(str.encode, texts)
    )
    return b"".join(b"\x0a%c%b" % (len(piece), piece) for piece in pieces)


def to_unigram_model(proto: bytes) -> bytes:
    # SentencePiece sums scores in float32, where adding the whitespace pieces' -1e9 would round away all other scores.
    return (
        proto.replace(struct.pack("<f", -1e9), struct.pack("<f", -99))
        + UNIGRAM_OVERRIDE
    )


@pytest.mark.parametrize(
    "variant",
    [b"", REMOVE_EXTRA_WHITESPACE_OVERRIDE + NO_DUMMY_PREFIX_OVERRIDE],
    ids=["plain", "squeezed"],
)
def test_piece_ids_match_sentencepiece(spark, content, variant):
    model = PieceModel.parse(content + variant)
    reference = SentencePieceProcessor(model_proto=content + variant)
    texts = [
        *concat_random_pieces(model, 1500, [" ", "  ", "\n", "𝔘", "▁"]),
        *(" " * n_spaces + "a" for n_spaces in range(40)),
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    for row in collect_and_verify(
        decode_pieces(encode_pieces(make_corpus_df(spark, rows), model), model), rows
    ):
        assert row.piece_ids == reference.encode(row.text or "")
        assert (row.n_pieces, row.lossless) == (len(row.piece_ids), True)
        assert variant or row.decoded == (row.text or "").replace("▁", " ")


def test_unigram_segmentation_matches_sentencepiece(spark, content):
    proto = to_unigram_model(content)
    model = PieceModel.parse(proto)
    reference = SentencePieceProcessor(model_proto=proto)
    rows = list(
        enumerate(
            f"a{text}" for text in concat_random_pieces(model, 500, [" the", "𝔘"])
        )
    )
    for row in collect_and_verify(
        encode_pieces(make_corpus_df(spark, rows), model), rows
    ):
        assert row.lossless and row.piece_ids == reference.encode(row.text)


@pytest.mark.parametrize(
    ("unigram", "rules"), [(False, None), (False, "nmt_nfkc"), (True, "nmt_nfkc_cf")]
)
def test_user_defined_pieces_and_character_maps(spark, content, unigram, rules):
    proto = (to_unigram_model(content) if unigram else content) + user_defined(
        USER_PIECES
    )
    proto += character_map(rules) if rules else b""
    model = PieceModel.parse(proto)
    reference = SentencePieceProcessor(model_proto=proto)
    texts = [
        *concat_random_pieces(
            model, 1500, [*USER_PIECES, *UNNORMALIZED, " of the", "<q", " "]
        ),
        "\n" * 1001,
        None,
        "\x01",
    ]
    rows = list(enumerate(texts))
    for row in collect_and_verify(
        decode_pieces(encode_pieces(make_corpus_df(spark, rows), model), model), rows
    ):
        assert row.lossless and row.piece_ids == reference.encode(row.text or "")
        assert row.decoded == reference.decode(row.piece_ids)


@pytest.mark.parametrize(
    ("rules", "spaces"), [("nmt_nfkc", b""), ("nmt_nfkc_cf", KEEP_WHITESPACE_OVERRIDE)]
)
def test_character_normalization_matches_sentencepiece(content, rules, spaces):
    proto = content + character_map(rules) + spaces
    normalize = Normalizer(PieceModel.parse(proto))
    reference = SentencePieceProcessor(model_proto=proto)
    characters = [
        chr(code_point)
        for code_point in range(0x30000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "",
        *characters,
        unicodedata.normalize("NFD", "".join(characters)),
        "e",
        "\u0301",
        " \x01 a  b ",
    ]
    assert normalize(pa.array(texts)).to_pylist() == [
        reference.normalize(text).replace("▁", " ") for text in texts
    ]


def test_decodes_null_special_and_invalid_ids(spark, content):
    model = PieceModel.parse(content)
    word_id = model.surfaces.index(b" the")
    lead_byte_id = int(model.fallback[0xC3])
    id_sequences = [
        None,
        [],
        [1, word_id, word_id, 2],
        [word_id, None, -1, 1 << 40],
        [word_id, lead_byte_id],
    ]
    decoded_df = decode_pieces(
        make_corpus_df(
            spark, list(enumerate(id_sequences)), "n int, piece_ids array<bigint>"
        ),
        model,
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        None,
        "",
        "the the",
        "the" + 3 * " ⁇ ",
        "the�",
    ]


def test_rejects_unsupported_models(content):
    with pytest.raises(ValueError, match="spaces as suffixes"):
        PieceModel.parse(content + WHITESPACE_AS_SUFFIX_OVERRIDE)


def test_empty_corpus(spark, content):
    assert (
        encode_pieces(make_corpus_df(spark, []), PieceModel.parse(content)).collect()
        == []
    )


def test_job_encodes_every_document(spark, folders, content):
    reference = SentencePieceProcessor(model_proto=content)
    folder = folders["sf0.001"]
    expected = {
        row.doc_id: reference.encode(row.text)
        for row in read_table(spark, folder, "documents").collect()
    }
    assert {
        row.doc_id: row.piece_ids for row in sentence_piece_ids(spark, folder).collect()
    } == expected
