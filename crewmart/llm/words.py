"""Column expressions for words and n-grams, for operators that avoid Python UDFs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import get, lit, sequence, size, translate, when


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ngram_starts(words: Column, n: int | Column) -> Column:
    """Return the zero-based start index of each n-gram, or null if there are fewer than ``n`` words."""
    return when(size(words) >= n, sequence(lit(0), size(words) - n))


def ngram_words(words: Column, start: Column, n: int) -> list[Column]:
    """Return the ``n`` words beginning at ``start``. Out-of-bounds positions are null."""
    return [get(words, start + offset) for offset in range(n)]
