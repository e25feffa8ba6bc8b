"""Encoding and decoding of text in UTF-8 or a single-byte code page such as Windows-1252.

Spark supports only a few character sets. A single-byte code page is Latin-1 with some characters
remapped, so conversion combines Latin-1 with a character translation and runs entirely in the JVM.
"""

import codecs

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    encode,
    length,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    translate,
    when,
)

LATIN_1 = "ISO-8859-1"
REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Patterns match this first as a fast check, because Java scans long character classes linearly.
NON_ASCII_PATTERN = r"[^\x00-\x7f]"


def get_code_page(encoding: str) -> str:
    """Return the characters for bytes 0 to 255, with ``REPLACEMENT_CHAR`` for unmapped bytes."""
    decoder = codecs.getincrementaldecoder(encoding)
    characters = "".join(
        decoder("replace").decode(bytes([byte])) for byte in range(256)
    )
    if len(characters) != 256 or characters[:128] != bytes(range(128)).decode("ascii"):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    return characters


def decode_line(raw: Column, encoding: str) -> Column:
    """Decode the raw bytes of a line read by Spark's text source."""
    if _is_utf_8(encoding):
        return make_valid_utf8(raw)
    return _translate_code_page(
        decode(raw.cast("binary"), LATIN_1),
        get_code_page(LATIN_1),
        get_code_page(encoding),
    )


def encode_line(text: Column, encoding: str) -> Column:
    """Encode a line for Spark's text sink, replacing characters missing from the code page with '?'."""
    if _is_utf_8(encoding):
        return text
    code_page = get_code_page(encoding)
    encodable = regexp_replace(
        text,
        f"{NON_ASCII_PATTERN}(?<![{code_page[128:].replace(REPLACEMENT_CHAR, '')}])",
        "?",
    )
    encoded = encode(
        _translate_code_page(encodable, code_page, get_code_page(LATIN_1)), LATIN_1
    ).cast("string")
    return when(octet_length(text) == length(text), text).otherwise(encoded)


def _is_utf_8(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "utf-8"


def _translate_code_page(text: Column, source_page: str, target_page: str) -> Column:
    """Translate text between two code pages. Translation is slow, so unaffected lines are skipped."""
    char_map = {
        source: target
        for source, target in zip(source_page, target_page)
        if source != target
    }
    if not char_map:
        return text
    source_chars = "".join(char_map)
    translated = translate(text, source_chars, "".join(char_map.values()))
    return when(
        text.rlike(f"{NON_ASCII_PATTERN}(?<=[{source_chars}])"), translated
    ).otherwise(text)
