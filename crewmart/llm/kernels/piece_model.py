"""Parser for SentencePiece model files."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPACE_MARK = "▁"

# Field numbers and enum values from the model file's protobuf schema.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_KIND = 1, 2, 3
ALGORITHM = 3
SPACE_AS_SUFFIX = 24
UNKNOWN_SURFACE = 44
CHARACTER_MAP = 2
DUMMY_PREFIX = 3
SQUEEZE_SPACES = 4
ESCAPE_SPACES = 5
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
BYTE = 6
UNIGRAM, BPE = 1, 2

# Unigram models give user-defined pieces a probability close to 1.
USER_DEFINED_SCORE = -0.1


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its tokenization settings.

    ``surfaces`` holds the bytes that each id decodes to, with plain spaces. ``matchable`` lists the ids
    that are matched against text. ``fallback`` gives the id for each byte that no piece covers.
    ``user_defined`` maps ids to the raw text of pieces that are also matched but never normalized or merged.
    """

    algorithm: int
    surfaces: list[bytes]
    scores: np.ndarray
    matchable: np.ndarray
    user_defined: dict[int, bytes]
    fallback: np.ndarray
    unknown: int
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a BPE or unigram model. Raise ``ValueError`` if it uses unsupported features."""
        fields = list(_fields(content))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == PIECES
        ]
        trainer, normalizer = (
            dict(
                _fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (TRAINER, NORMALIZER)
        )
        kinds = np.array([piece.get(PIECE_KIND, NORMAL) for piece in pieces])
        user_defined = {
            piece: pieces[piece][PIECE_TEXT]
            for piece in np.flatnonzero(kinds == USER_DEFINED).tolist()
        }
        _check_supported_features(kinds, user_defined, trainer, normalizer)

        unknown_surface = trainer.get(UNKNOWN_SURFACE, " ⁇ ".encode())
        surfaces = [
            _get_surface_bytes(piece[PIECE_TEXT], kind, unknown_surface)
            for piece, kind in zip(pieces, kinds)
        ]
        unknown_id = int(np.argmax(kinds == UNKNOWN))
        fallback = np.full(256, unknown_id, np.int32)
        for piece in np.flatnonzero(kinds == BYTE):
            fallback[surfaces[piece][0]] = piece
        scores = [
            struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0] for piece in pieces
        ]
        return cls(
            algorithm=trainer.get(ALGORITHM, UNIGRAM),
            surfaces=surfaces,
            scores=np.where(kinds == USER_DEFINED, USER_DEFINED_SCORE, scores),
            matchable=np.flatnonzero(kinds == NORMAL),
            user_defined=user_defined,
            fallback=fallback,
            unknown=unknown_id,
            character_map=normalizer.get(CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(SQUEEZE_SPACES, True)),
        )


def _check_supported_features(
    kinds: np.ndarray, user_defined: dict[int, bytes], trainer: dict, normalizer: dict
) -> None:
    unsupported = {
        "no piece for unknown text": UNKNOWN not in kinds,
        "an algorithm other than BPE and unigram": trainer.get(ALGORITHM, UNIGRAM)
        not in (UNIGRAM, BPE),
        "pieces marked as unused": not np.isin(
            kinds, (NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE)
        ).all(),
        "a user-defined piece with a plain space": any(
            b" " in text for text in user_defined.values()
        ),
        "unescaped spaces": not normalizer.get(ESCAPE_SPACES, True),
        "spaces as suffixes": trainer.get(SPACE_AS_SUFFIX),
    }
    if violations := [feature for feature, used in unsupported.items() if used]:
        raise ValueError(
            f"the SentencePiece model cannot be used: it has {', '.join(violations)}"
        )


def _get_surface_bytes(text: bytes, kind: int, unknown_surface: bytes) -> bytes:
    if kind in (NORMAL, USER_DEFINED):
        return text.replace(SPACE_MARK.encode(), b" ")
    if kind == BYTE:
        return bytes([int(text.strip(b"<>"), 16)])
    return unknown_surface if kind == UNKNOWN else b""


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, raw value) for each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else (4 if wire_type == 5 else 8, position)
            )
            value = message[position : position + size]
            position = position + size
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
